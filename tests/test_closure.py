from stackmine.operators import closure, packed_graph, reports, traversal
from tests.brute_force.data import group_by_key
from tests.brute_force.graph import build_adjacency_list, distances
from tests.compare import assert_same_rows
from tests.plans import count_shuffled_rows
from tests.project_graph import EDGE_PAIRS, ROOTS, is_valid, package, walk_inputs

EXPECTED_CLOSURE = [
    (project, *package(node), hops, is_valid(node))
    for project, roots in group_by_key(ROOTS).items()
    for node, hops in distances(build_adjacency_list(EDGE_PAIRS), roots).items()
]


def test_dependency_closure_shuffles_only_project_roots(spark):
    closure_df = closure.dependency_closure(*walk_inputs(spark))
    assert_same_rows(closure_df, EXPECTED_CLOSURE)
    assert count_shuffled_rows(closure_df) == len(ROOTS)


def test_oversized_projects_fall_back_to_per_root_traversal(spark, monkeypatch):
    monkeypatch.setattr(packed_graph, "MAX_SHARED_BYTES", 1500)
    monkeypatch.setattr(traversal, "MAX_EDGES_PER_TASK", 25)
    fallback_roots = []
    original_by_project = closure.by_project
    monkeypatch.setattr(
        closure,
        "by_project",
        lambda roots, traversals: fallback_roots.append(roots)
        or original_by_project(roots, traversals),
    )
    assert_same_rows(closure.dependency_closure(*walk_inputs(spark)), EXPECTED_CLOSURE)
    assert 0 < fallback_roots[0].count() < len(ROOTS)


def _expected_environments():
    labels_by_project = group_by_key(
        (project, f"{system}:{key}")
        for project, system, key, _, valid in EXPECTED_CLOSURE
        if valid
    )
    projects_by_env = group_by_key(
        (tuple(sorted(labels)), project)
        for project, labels in labels_by_project.items()
    )
    return [
        (min(projects), environment, len(projects))
        for environment, projects in projects_by_env.items()
    ]


def test_shared_environments_shuffles_once_without_regrouping_packages(spark):
    inputs = walk_inputs(spark)
    environments_df = reports.shared_environments(
        closure.dependency_closure(*inputs, nested=True)
    )
    assert_same_rows(environments_df, _expected_environments())
    assert count_shuffled_rows(environments_df) <= len(ROOTS) + len(group_by_key(ROOTS))
    assert_same_rows(
        reports.shared_environments(closure.dependency_closure(*inputs)),
        _expected_environments(),
    )


def test_shared_environments_includes_oversized_projects(spark, monkeypatch):
    monkeypatch.setattr(packed_graph, "MAX_SHARED_EDGES", 0)
    monkeypatch.setattr(traversal, "MAX_EDGES_PER_TASK", 25)
    nested_df = closure.dependency_closure(*walk_inputs(spark), nested=True)
    assert_same_rows(reports.shared_environments(nested_df), _expected_environments())
