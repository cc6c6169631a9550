import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import repeat

from stackmine.operators import breadth_first, depth_first, packed_graph, traversal
from stackmine.operators.packed_graph import PackedGraph
from tests.compare import assert_same_rows, collect_rows
from tests.plans import count_shuffled_rows

EDGE_LISTS = st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), max_size=20)


def _label(node):
    """Return a non-unique label whose sort order differs from that of the node IDs."""
    return "cab"[node % 3]


def _run_bfs(edges, roots, **options):
    edge_type = pa.struct(
        {"src": pa.int64(), "ordinal": pa.string(), "dst": pa.int64()}
    )
    edge_table = pa.Table.from_struct_array(
        pa.array([(src, _label(dst), dst) for src, dst in edges], edge_type)
    )
    return list(
        breadth_first.search(
            *PackedGraph.of(edge_table).including(pa.table({"root": roots})), **options
        )
    )


def _all_simple_paths(edges, path):
    yield path
    for src, dst in set(edges):
        if src == path[-1] and dst not in path:
            yield from _all_simple_paths(edges, [*path, dst])


@settings(max_examples=300, deadline=None, database=None)
@given(EDGE_LISTS, st.integers(1, 9))
def test_bfs_finds_shortest_paths_or_flags_roots_exceeding_max_nodes(edges, max_nodes):
    expected = []
    for root in range(9):
        shortest_by_node = {}
        for path in sorted(
            _all_simple_paths(edges, [root]),
            key=lambda path: (len(path), *map(_label, path)),
        ):
            shortest_by_node.setdefault(
                path[-1],
                (root, path[-1], len(path) - 1, False, list(map(_label, path[1:]))),
            )
        expected += (
            shortest_by_node.values()
            if len(shortest_by_node) <= max_nodes
            else [(root, root, 0, True, [])]
        )
    for with_paths in (False, True):
        result = pa.Table.from_batches(
            _run_bfs(edges, list(range(9)), max_nodes=max_nodes, with_paths=with_paths)
        )
        assert_same_rows(result, [row[: 4 + with_paths] for row in expected])


def test_bfs_emits_long_paths_in_bounded_batches():
    batches = _run_bfs(
        [(n, n + 1) for n in range(1000)], [0], max_nodes=2000, with_paths=True
    )
    batch_sizes = [len(batch["path"].flatten()) for batch in batches]
    assert sum(batch_sizes) == 1000 * 1001 // 2 and max(batch_sizes) < 102_000


def test_graph_is_broadcastable_only_within_edge_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(packed_graph, "MAX_SHARED_BYTES", 1000)
    edges_df = spark.range(10).selectExpr(
        "string(id) AS src", "0 AS ordinal", "string(id + 1) AS dst"
    )
    assert packed_graph.is_broadcastable(edges_df, max_edges=10)
    assert not packed_graph.is_broadcastable(edges_df, max_edges=9)
    assert not packed_graph.is_broadcastable(
        edges_df.withColumn("dst", repeat("dst", 100))
    )


def test_small_graph_is_traversed_without_shuffling_edges(spark):
    edges_df = spark.range(500).selectExpr("string(id) AS src", "string(id + 1) AS dst")
    roots_df = spark.range(30_000, numPartitions=3).selectExpr(
        "string(if(id < 10, id, 0)) AS root"
    )
    result_df = depth_first.dfs_post_order(roots_df, edges_df)
    assert count_shuffled_rows(result_df) < 30
    assert result_df.count() == sum(501 - root for root in range(10))


@pytest.mark.parametrize("n_edges", [0, 1])
def test_unknown_roots_and_non_utf8_names_are_preserved(spark, n_edges):
    # The invalid UTF-8 name is synthetic test data.
    edges_df = spark.range(n_edges).selectExpr("'a' AS src", "string(x'ff') AS dst")
    result_df = traversal.reachable(
        spark.sql("SELECT explode(array('a', 'b', null)) AS root"),
        edges_df,
        label=F.hex,
    )
    expected = [
        ("a", "61", 0, ("61",)),
        ("b", "62", 0, ("62",)),
        ("a", "FF", 1, ("61", "FF")),
    ]
    assert sorted(
        collect_rows(result_df.select("root", F.hex("node"), "hops", "path"))
    ) == sorted(expected[: 2 + n_edges])
