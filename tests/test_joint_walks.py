import random

import pytest
from pyspark.sql.functions import col, inline, raise_error, struct, when

from stackmine.operators import joint_walks, packed_graph, traversal
from tests.brute_force.data import group_by_key
from tests.brute_force.graph import build_adjacency_list, distances
from tests.compare import assert_same_rows


@pytest.mark.parametrize("max_shared_bytes", [0, packed_graph.MAX_SHARED_BYTES])
def test_single_traversal_tracks_reachability_per_edge_type(
    spark, monkeypatch, max_shared_bytes
):
    monkeypatch.setattr(packed_graph, "MAX_SHARED_BYTES", max_shared_bytes)
    monkeypatch.setattr(joint_walks, "_NODES_PER_BATCH", 20)
    monkeypatch.delattr(traversal, "_search_in_tasks")
    rng = random.Random(1)
    edges = [
        (rng.randrange(20), rng.randint(1, 3), rng.randrange(20)) for _ in range(40)
    ]
    roots = [(team, rng.randrange(23)) for team in [None, *range(15)] for _ in range(3)]
    result_df = joint_walks.traverse(
        spark.createDataFrame(roots, "team bigint, root bigint"),
        spark.createDataFrame(edges, "src bigint, ordinal int, dst bigint"),
        joint_walks.open_bits,
        describe=lambda df: df.withColumn(
            "about", when(col("node") % 4 > 0, struct("node"))
        ),
        finish=lambda df: df.select("team", inline("nodes")).selectExpr(
            "team", "node", "mark & 3"
        ),
        by_root=None,
    )
    expected = []
    for team, team_roots in group_by_key(roots).items():
        via_bit1, via_bit2 = (
            distances(
                build_adjacency_list(
                    [(src, dst) for src, mask, dst in edges if mask & bit]
                ),
                team_roots,
            )
            for bit in (1, 2)
        )
        expected += [
            (team, node, (node in via_bit1) + 2 * (node in via_bit2))
            for node in {*via_bit1, *via_bit2}
            if node % 4
        ]
    assert_same_rows(result_df, expected)


def test_large_graph_computes_attributes_only_for_reachable_nodes(spark, monkeypatch):
    monkeypatch.setattr(packed_graph, "MAX_SHARED_EDGES", 0)
    attributes_col = when(col("node") < 3, struct("node")).otherwise(
        raise_error("no owner reaches this node")
    )
    result_df = joint_walks.traverse(
        spark.range(9).selectExpr("id AS team", "id % 2 AS root"),
        spark.createDataFrame([(0, 2), (1, 2), (3, 4)], "src bigint, dst bigint"),
        joint_walks.distances,
        describe=lambda df: df.withColumn("about", attributes_col),
        finish=lambda df: df.select("team", "nodes.node"),
        by_root=None,
    )
    assert_same_rows(result_df, [(team, [team % 2, 2]) for team in range(9)])
