import pytest

from stackmine.operators import closure, joint_walks, packed_graph, rendering, traversal
from tests.compare import assert_same_rows
from tests.plans import count_shuffled_rows
from tests.project_graph import ROOTS, walk_inputs


@pytest.fixture(scope="module")
def inputs(spark):
    return walk_inputs(spark)


def test_package_lists_are_built_without_shuffling_packages(inputs):
    assert count_shuffled_rows(closure.plan_package_lists(*inputs)) == len(ROOTS)


def test_package_lists_need_no_higher_order_functions_after_traversal(inputs):
    assert (
        "lambdafunction"
        not in closure.plan_package_lists(*inputs)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )


def test_partitioned_and_per_root_traversals_give_same_install_plans(
    spark, inputs, monkeypatch
):
    requests_df = spark.range(31).toDF("project_id")
    versions_df = spark.range(5).selectExpr(
        "'pip' AS pkg_system", "'n' || id AS pkg_key", "'1.' || id AS version"
    )
    with monkeypatch.context() as per_root_patch:
        per_root_patch.setattr(joint_walks, "task_count", lambda spark: 1000)
        packages_df = closure.plan_packages(*inputs)
    versioned_df = packages_df.join(
        versions_df, ["pkg_system", "pkg_key"], "left"
    ).select(*packages_df.columns, "version")
    monkeypatch.setattr(packed_graph, "MAX_SHARED_BYTES", 1500)
    monkeypatch.setattr(traversal, "MAX_EDGES_PER_TASK", 25)
    package_lists_df = closure.plan_package_lists(*inputs, details=versions_df)
    assert_same_rows(
        rendering.build_install_plans(requests_df, package_lists_df),
        rendering.build_install_plans(requests_df, versioned_df),
    )
