import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, lit

from stackmine.operators import (
    closure,
    components,
    depth_first,
    graph,
    packed_graph,
    reports,
    traversal,
)
from stackmine.operators.graph import EDGE_COLUMNS
from stackmine.operators.topology import Topology
from stackmine.queries.graph import association_edges
from stackmine.sources.scratch import materialize, task_count
from stackmine.sources.tables import Tables
from tests import brute_force
from tests.brute_force.data import InputTables, group_by_key
from tests.brute_force.graph import (
    build_adjacency_list,
    count_association_pairs,
    distances,
    count_resource_pairs,
)
from tests.compare import assert_same_rows, collect_rows
from tests.plans import partition_sizes
from tests.tables import create_input_df, write_tables


def _table(spark, **columns):
    return materialize(
        spark.createDataFrame(
            pa.table({name: list(values) for name, values in columns.items()})
        )
    )


def _random_edges(n_nodes, n_edges, seed):
    rng = random.Random(seed)
    return sorted({tuple(rng.sample(range(n_nodes), 2)) for _ in range(n_edges)})


def _build_named_graph(spark, pairs):
    named_pairs = [(f"n{src}", f"n{dst}") for src, dst in pairs]
    return build_adjacency_list(named_pairs), _table(
        spark, src=(src for src, _ in named_pairs), dst=(dst for _, dst in named_pairs)
    )


def _build_topology(spark, folder, pairs):
    """Build the input tables and topology for apt packages whose associations all have confidence and lift 1.0."""
    rows = {
        "packages": [
            (node, "apt", f"n{node}") for node in range(max(map(max, pairs)) + 2)
        ],
        "associations": [
            (association_id, *pair, 1.0, 1.0)
            for association_id, pair in enumerate(pairs)
        ],
    }
    tables = Tables(spark, write_tables(folder, rows))
    return InputTables(folder), Topology.build(
        tables.read("packages"), association_edges(spark, tables.folder)
    )


@pytest.fixture
def in_lots(monkeypatch):
    """Force batched traversal by treating every graph as too large to broadcast to the executors."""
    monkeypatch.setattr(packed_graph, "MAX_SHARED_BYTES", 0)


@pytest.fixture
def by_joins(monkeypatch, in_lots):
    """Force join-based traversal by also treating every batch as too large to search in a single task."""
    monkeypatch.setattr(traversal, "MAX_EDGES_PER_TASK", 0)


@pytest.fixture(params=["shared", "in_lots", "by_joins"])
def either_way(request):
    if request.param != "shared":
        request.getfixturevalue(request.param)


@pytest.mark.usefixtures("by_joins")
def test_graph_too_large_to_broadcast_is_traversed_with_shuffle_joins(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(traversal, "_MAX_OPEN_PASSES", 2)
    adjacency, edges = _build_named_graph(
        spark, _random_edges(30, 50, seed=1) + [(n, n + 1) for n in range(29, 45)]
    )
    roots = ["n29", "n1", "unknown"]
    result = traversal.reachable(_table(spark, root=roots * 2), edges)
    assert_same_rows(
        result,
        [
            (root, *row)
            for root in roots
            for row in distances(adjacency, [root]).items()
        ],
    )


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("max_rows", [10_000, 12])
def test_path_doubling_preserves_shortest_paths(spark, monkeypatch, max_rows):
    monkeypatch.setattr(traversal, "_max_rows_per_root", lambda n_tasks: max_rows)
    monkeypatch.setattr(traversal, "_JUMPS_PER_PASS", 2)
    monkeypatch.setattr(traversal, "_PASSES_BEFORE_DOUBLING", 1)
    pairs = [(n, n + step) for n in range(100) for step in (1, 2)] + [(60, 5)]
    adjacency, edges = _build_named_graph(spark, pairs)
    paths = {"n3": ["n3"]}
    for node in distances(adjacency, ["n3"]):
        for neighbor in adjacency.get(node, ()):
            paths.setdefault(neighbor, [*paths[node], neighbor])
    result = traversal.reachable(
        _table(spark, root=["n3"]), edges, label=lambda node: node
    )
    assert_same_rows(
        result, [("n3", node, len(path) - 1, path) for node, path in paths.items()]
    )


@pytest.mark.usefixtures("either_way")
def test_distances_are_correct_for_high_and_low_fan_out_roots(spark, monkeypatch):
    """Some roots exceed the per-root row limit immediately, some only after a pass along the chain, and some never."""
    monkeypatch.setattr(traversal, "_max_rows_per_root", lambda n_tasks: 20)
    monkeypatch.setattr(traversal, "_JUMPS_PER_PASS", 3)
    hub = [(0, n) for n in range(1, 30)]
    chain = [(n + 1, n) for n in range(39, 44)]
    adjacency, edges = _build_named_graph(
        spark,
        _random_edges(40, 160, seed=5) + hub + chain + [(39, 50), (50, 51), (51, 50)],
    )
    roots = [f"n{n}" for n in range(53)]
    result = traversal.reachable(_table(spark, root=roots), edges)
    assert_same_rows(
        result,
        [
            (root, *row)
            for root in roots
            for row in distances(adjacency, [root]).items()
        ],
    )


@pytest.mark.usefixtures("either_way")
def test_large_closure_of_one_project_is_spread_across_partitions(
    spark, settings, monkeypatch
):
    pairs = (
        [(0, n) for n in range(1, 20_001)]
        + [(n, n + 20_000) for n in range(1, 10_001)]
        + [(-1, -2)]
    )
    src, dst = zip(*((f"all\0apt\0n{a}", f"all\0apt\0n{b}") for a, b in pairs))
    direct = _table(
        spark,
        project_id=[1, 2],
        only_rules=["all"] * 2,
        pkg_system=["apt"] * 2,
        pkg_key=["n0", "n-1"],
    )
    snapshot = _table(spark, pkg_key=["six"], registry_name=["six"], is_valid=[True])
    materialized = []
    monkeypatch.setattr(
        traversal,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    # AQE coalesces small partitions, and at this scale all of them are small. Coalescing cannot split a root.
    settings(
        {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

    traversals = traversal.reachable(
        closure.project_roots(direct), _table(spark, src=src, dst=dst)
    )
    file_row_counts = [
        df.groupBy(input_file_name()).count()
        for df in materialized
        if "is_wide" in df.columns
    ]
    assert max(size for df in file_row_counts for _, size in df.collect()) < 600
    assert (
        max(
            partition_sizes(
                closure.by_project(closure.project_roots(direct), traversals)
            )
        )
        < 2_000
    )
    monkeypatch.setattr(traversal, "reachable", lambda *_: traversals)
    hop_counts = (
        closure.dependency_closure(direct, None, snapshot)
        .groupBy("project_id", "hops")
        .count()
    )
    assert_same_rows(
        hop_counts, [(1, 0, 1), (1, 1, 20_000), (1, 2, 10_000), (2, 0, 1), (2, 1, 1)]
    )


def _dfs_postorder(adjacency, node, visited, depth=0):
    visited.add(node)
    for neighbor in adjacency.get(node, ()):
        if neighbor not in visited:
            yield from _dfs_postorder(adjacency, neighbor, visited, depth + 1)
    yield node, depth


def _traversals_by_root(df):
    return group_by_key(
        (root, (node, depth))
        for root, node, _, depth in sorted(collect_rows(df), key=lambda row: row[2])
    )


@pytest.mark.usefixtures("either_way")
def test_post_order_matches_recursive_dfs_without_replicating_edges_per_root(
    spark, monkeypatch
):
    edge_dfs = []
    original_walk = depth_first._walk_lots
    monkeypatch.setattr(
        depth_first,
        "_walk_lots",
        lambda roots, edges: edge_dfs.append(edges) or original_walk(roots, edges),
    )
    adjacency, edges = _build_named_graph(spark, _random_edges(40, 120, seed=2))
    roots = [f"n{n}" for n in range(41)]
    result = depth_first.dfs_post_order(_table(spark, root=roots * 2), edges)
    assert _traversals_by_root(result) == {
        root: list(_dfs_postorder(adjacency, root, set())) for root in roots
    }
    assert sum(df.count() for df in edge_dfs) <= task_count(spark) * edges.count()


def test_dfs_has_no_depth_limit(spark):
    _, edges = _build_named_graph(spark, [(n, n + 1) for n in range(5000)])
    result = depth_first.dfs_post_order(_table(spark, root=["n0"]), edges)
    assert collect_rows(result.agg(F.max("depth"), count("*"))) == [(5000, 5001)]


def test_post_order_is_preserved_when_large_graph_is_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(depth_first, "MAX_EDGES_PER_TASK", 80)
    rng = random.Random(3)
    # Edges run in either direction within each group of ten nodes, but only from lower to higher IDs between groups.
    intra_group_pairs = [
        (base + src, base + dst)
        for base in range(0, 50, 10)
        for src, dst in _random_edges(10, 18, seed=base)
    ]
    pairs = (
        intra_group_pairs
        + [tuple(sorted(pair)) for pair in _random_edges(55, 50, seed=1)]
        + [(1, 1), (1, 2), (1, 2)]
    )
    rows = sorted((f"n{src}", rng.randint(1, 3), f"n{dst}") for src, dst in pairs)
    adjacency = group_by_key(row[::2] for row in rows)
    edges = _table(spark, **dict(zip(["src", "ordinal", "dst"], zip(*rows))))
    excluded_by_root = {f"n{n}": f"n{n * 7 % 50}" if n % 2 else None for n in range(56)}
    result = depth_first.dfs_post_order(
        _table(spark, root=excluded_by_root, barred=excluded_by_root.values()), edges
    )
    assert _traversals_by_root(result) == {
        root: list(_dfs_postorder(adjacency, root, {node}))
        for root, node in excluded_by_root.items()
    }


def test_package_impact_counts_large_cycle_without_materializing_pairs(spark):
    """A cycle of 20,000 packages would produce 400 million reachable pairs."""
    size, rng = 20_000, random.Random(4)
    pairs = {
        (n, neighbor)
        for n in range(size)
        for neighbor in ((n + 1) % size, rng.randrange(size))
        if neighbor != n
    }
    src, dst = zip(
        *(
            (f"all\0pip\0n{a}", f"all\0pip\0n{b}")
            for a, b in [*pairs, (0, size), (size + 1, 0)]
        )
    )
    packages = create_input_df(
        spark, "packages", [(n, "pip", f"n{n}") for n in range(size + 2)]
    )
    direct = _table(
        spark,
        project_id=[1, 1, 2],
        only_rules=[None, None, "deps"],
        pkg_key=["n5", "n6", "n5"],
    )
    direct = direct.withColumn("pkg_system", lit("pip"))
    impact = reports.package_impact(packages, direct, _table(spark, src=src, dst=dst))
    expected = [(size, 1, size - 1), (size, 2, 1), (size + 1, 1, 1), (0, 0, 1)]
    assert_same_rows(impact.groupBy("n_dependents", "n_projects").count(), expected)


def test_connected_components_contracts_large_graph_to_fit_one_task(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 30)
    src, dst = zip(*((n, n + 3) for n in range(300)), (-5, 1000))
    members = group_by_key(
        row[::-1]
        for row in collect_rows(
            components.connected_components(_table(spark, src=src, dst=dst))
        )
    )
    assert sorted(map(sorted, members.values())) == [
        [-5, 1000],
        *(list(range(start, 303, 3)) for start in range(3)),
    ]


def test_large_subgraphs_are_split_again_before_cycle_detection(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 20)
    linked_cycles = [
        pair
        for n in range(0, 60, 2)
        for pair in [(n, n + 1), (n + 1, n), (n, n // 4 * 2 + 1)]
    ]
    data, topology = _build_topology(spark, tmp_path, sorted(set(linked_cycles)))
    brute_force.check("dependency_cycles", data, topology.cycles())


def test_long_cycles_and_chains_are_fully_traversed(spark, tmp_path):
    cycle_with_tail = [(n, n + 1) for n in range(200)] + [(100, 0)]
    data, topology = _build_topology(spark, tmp_path, cycle_with_tail)
    brute_force.check("install_layers", data, topology.layers())
    brute_force.check("association_groups", data, topology.families())
    brute_force.check("approx_closure_sizes", data, topology.approx_closure_sizes())


def test_pagerank_is_correct_without_dangling_nodes(spark):
    nodes = _table(spark, node=[0, 1, 2], pkg_system=["apt"] * 3, pkg_key="abc")
    ranks = Topology(nodes, _table(spark, src=[0, 1, 2], dst=[1, 0, 0])).ranks(
        iterations=2
    )
    a = 0.05 + 0.85 * 2 / 3
    b = 0.05 + 0.85 / 3
    c = 0.05
    expected = [("a", 0.05 + 0.85 * (b + c)), ("b", 0.05 + 0.85 * a), ("c", 0.05)]
    assert_same_rows(ranks.select("pkg_key", "score"), expected)


def test_approx_closure_sizes_stay_within_tolerance_when_sketches_are_full(
    spark, tmp_path
):
    data, topology = _build_topology(
        spark, tmp_path, [(n // 12, n) for n in range(1, 12_000)]
    )
    brute_force.check("approx_closure_sizes", data, topology.approx_closure_sizes())


def test_many_to_many_join_on_hot_module_is_spread_across_partitions(
    spark, settings, tmp_path
):
    links = [(n, "needs" if n < 300 else "provides", "utils") for n in range(400)]
    rows = {
        "packages": [(n, "apt", f"n{n}") for n in range(400)],
        "package_versions": [(n, n, None) for n in range(400)],
        "resource_links": [
            *links,
            links[0],
            (0, "provides", "utils"),
            (1, "needs", "rare"),
            (399, "provides", "rare"),
        ],
    }
    package_graph = graph.PackageGraph.load(Tables(spark, write_tables(tmp_path, rows)))
    settings({"spark.sql.shuffle.partitions": "16"})
    brute_force.check(
        "resource_edges",
        InputTables(str(tmp_path)),
        graph.resource_edges(package_graph),
    )
    assert max(partition_sizes(graph._build_resource_pairs(package_graph))) < 6_000


def test_dependency_edges_can_be_filtered_by_edge_type(spark, data):
    graph_inputs = graph.PackageGraph.load(
        Tables(spark, data.folder)
    ), association_edges(spark, data.folder)
    for edge_type, pairs in {
        "deps": count_resource_pairs(data),
        "assoc": count_association_pairs(data),
    }.items():
        edges = graph.build_dependency_edges(*graph_inputs, edge_type)
        assert_same_rows(
            edges.select(*EDGE_COLUMNS), [(*src, *dst) for src, dst in pairs]
        )
    with pytest.raises(ValueError, match="only must be"):
        graph.build_dependency_edges(*graph_inputs, "both")
