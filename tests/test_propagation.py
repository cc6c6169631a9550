from stackmine.operators import propagation
from stackmine.sources.scratch import materialize
from tests.brute_force.graph import build_adjacency_list, distances
from tests.compare import assert_same_rows


def test_converged_nodes_are_pruned_but_still_counted_as_reachable(spark, monkeypatch):
    """The graph is a chain ending in a cycle, plus many nodes with a single edge into that cycle."""
    edges = [(n, n + 1) for n in range(9)] + [(9, 8)] + [(n, 8) for n in range(10, 100)]
    materialized_dfs = []
    monkeypatch.setattr(
        propagation,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    nodes_df = spark.range(101).toDF("node")
    edges_df = materialize(spark.createDataFrame(edges, ["src", "dst"]))
    expected = [
        (node, len(distances(build_adjacency_list(edges), [node])))
        for node in range(101)
    ]
    assert_same_rows(propagation.approx_reach(nodes_df, edges_df), expected)
    assert_same_rows(
        materialized_dfs[-1].select("node"), [(node,) for node in range(5)]
    )
