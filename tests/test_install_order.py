import pytest

from stackmine.functions.names import PACKAGE_KEY_COLUMNS
from stackmine.operators import closure, depth_first, packed_graph, traversal
from stackmine.sources.scratch import materialize
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def inputs(spark):
    """Inputs in which project n depends on package a<n>, which depends on b<n>."""
    ids = spark.range(30)
    node_expr = "concat_ws(char(0), 'all', 'apt', concat('{}', id))"
    direct = ids.selectExpr("id", "'all'", "'apt'", "'a' || id").toDF(
        "project_id", "only_rules", *PACKAGE_KEY_COLUMNS
    )
    edges = materialize(
        ids.selectExpr(node_expr.format("a"), node_expr.format("b")).toDF("src", "dst")
    )
    return (
        direct,
        edges,
        spark.sql("SELECT 'six' AS pkg_key, 'six' AS registry_name, true AS is_valid"),
    )


def test_short_plans_in_large_graph_skip_iterative_joins_and_distributed_ranking(
    inputs, monkeypatch
):
    monkeypatch.setattr(packed_graph, "MAX_SHARED_BYTES", 0)
    monkeypatch.setattr(depth_first, "MAX_EDGES_PER_TASK", 29)
    monkeypatch.delattr(traversal, "_search")
    monkeypatch.delattr(closure, "rank_rows")
    order = closure.install_order(closure.plan_packages(*inputs), inputs[1])
    expected = [
        row
        for n in range(30)
        for row in [(n, 1, f"b{n}", False, True), (n, 2, f"a{n}", True, False)]
    ]
    assert_same_rows(order.drop("pkg_system", "install_name"), expected)


def test_first_occurrence_of_each_package_is_found_without_sort_aggregate(inputs):
    assert (
        "SortAggregate"
        not in closure.plan_packages(*inputs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
