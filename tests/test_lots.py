import random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from stackmine.operators import lots, packed_graph, traversal
from stackmine.sources.scratch import materialize
from tests.brute_force.data import group_by_key
from tests.brute_force.graph import build_adjacency_list, distances
from tests.compare import assert_same_rows, collect_rows

# Twenty four-node cycles, with a chain attached to the first one.
RING_EDGES = [(n, n // 4 * 4 + (n + 1) % 4) for n in range(80)] + [
    (0, 80),
    *((n, n + 1) for n in range(80, 85)),
]


@pytest.fixture(autouse=True)
def no_graph_is_shared(monkeypatch):
    monkeypatch.setattr(packed_graph, "MAX_SHARED_BYTES", 0)


def _create_edges_df(spark, edges):
    return materialize(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["src", "dst"]))
    )


def _expected_distances(edges, roots):
    adjacency = build_adjacency_list(edges)
    return [
        (root, *row) for root in roots for row in distances(adjacency, [root]).items()
    ]


def test_roots_with_few_reachable_nodes_skip_join_based_search_in_large_graph(
    spark, monkeypatch
):
    monkeypatch.delattr(traversal, "_search")
    edges_df = _create_edges_df(
        spark, [(0, 2), (0, 1), (1, 3), (2, 3), (3, 0), (3, None)]
    )
    roots_df = spark.sql("SELECT explode(array(0L, 0L, 9L, null)) AS root")
    expected = [
        (0, 0, 0, [0]),
        (0, 1, 1, [0, 1]),
        (0, 2, 1, [0, 2]),
        (0, 3, 2, [0, 1, 3]),
        (9, 9, 0, [9]),
    ]
    assert_same_rows(
        traversal.reachable(roots_df, edges_df, label=lambda node: node), expected
    )


def test_each_partition_gets_exactly_its_reachable_edges_beyond_single_hop_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(lots, "_ROOTS_PER_LOT", 0.5)
    monkeypatch.setattr(lots, "_MAX_SINGLE_HOPS", 2)
    monkeypatch.setattr(lots, "_MAX_BROADCAST_NODES", 0)
    assignment = traversal.assign_partitions(
        spark.range(80).toDF("root"),
        _create_edges_df(spark, RING_EDGES).withColumn("ordinal", lit(0)),
        99,
    )
    roots_by_partition = group_by_key(
        collect_rows(assignment.roots.select("lot", "root"))
    )
    adjacency = build_adjacency_list(RING_EDGES)
    assert max(roots_by_partition) > 128 and assignment.left_roots is None
    expected = [
        (partition_id, *edge)
        for partition_id, roots in roots_by_partition.items()
        for edge in RING_EDGES
        if edge[0] in distances(adjacency, roots)
    ]
    assert_same_rows(assignment.edges.select("lot", "src", "dst"), expected)


def test_partition_ids_round_trip_through_bitmasks(spark):
    membership_df = spark.range(200).selectExpr("id % 2 AS node", "int(id) AS lot")
    assert_same_rows(
        lots._explode_bitmasks(
            lots._merge_bitmasks(lots._encode_bitmasks(membership_df))
        ),
        membership_df,
    )


def test_oversized_partitions_with_many_roots_are_repartitioned(spark, monkeypatch):
    monkeypatch.delattr(traversal, "_search")
    monkeypatch.setattr(traversal, "MAX_EDGES_PER_TASK", 100)
    monkeypatch.setattr(lots, "_MIN_ROOTS_TO_SPLIT", 10)
    edges = [(n, n + 1000) for n in range(301)]
    result_df = traversal.reachable(
        spark.range(301).toDF("root"), _create_edges_df(spark, edges)
    )
    assert_same_rows(result_df, _expected_distances(edges, range(301)))


def test_roots_exceeding_partition_limit_fall_back_to_join_based_search(
    spark, monkeypatch
):
    monkeypatch.setattr(traversal, "MAX_EDGES_PER_TASK", 20)
    monkeypatch.setattr(traversal, "_max_rows_per_root", lambda n_tasks: 20)
    monkeypatch.setattr(traversal, "_JUMPS_PER_PASS", 2)
    rng = random.Random(1)
    edges = (
        [(0, n) for n in range(100, 140)]
        + [(n, rng.randrange(100, 140)) for n in range(1, 12)]
        + [(100, 200)]
    )
    result_df = traversal.reachable(
        spark.range(12).toDF("root"), _create_edges_df(spark, edges)
    )
    assert_same_rows(result_df, _expected_distances(edges, range(12)))


def test_later_hops_do_not_rewrite_visited_nodes(spark, monkeypatch):
    edges_df = _create_edges_df(spark, [(-n, -n - 1) for n in range(5)])
    written_paths = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_paths.append(path)
        or original_parquet(writer, path),
    )
    reached_df = lots._propagate_reachability(
        spark.range(1000).selectExpr("0 AS lot", "id AS node"), edges_df, search=None
    )
    assert_same_rows(reached_df, [(node, 0, 1) for node in range(-5, 1000)])
    assert spark.read.parquet(*written_paths).count() == 1005
