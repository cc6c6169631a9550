"""Depth-first search (DFS) from multiple roots of one graph.

DFS is inherently sequential, so the work is parallelized across roots. A small graph is broadcast to
every executor. For a larger one, the roots are assigned to partitions (the ``lot`` column), and each
task receives the edges reachable from its partition once, however many of its roots reach them.

A partition with too many edges for one task is traversed in *blocks* instead: bounded subgraphs that
no cycle crosses. A traversal within a block records its exit nodes, and each exit is then replaced by
the traversal from that node, excluding nodes already visited. This takes one iteration per block on a
path, not per edge. A strongly connected component is never split, as its order depends on all its edges.
"""

import sys
from collections.abc import Iterator
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, spark_partition_id, struct

from stackmine.operators import components, lots
from stackmine.operators.joins import max_row_per_key, rank_rows, salted_join, skew_join
from stackmine.operators.packed_graph import (
    PackedGraph,
    is_broadcastable,
    traverse_broadcast,
)
from stackmine.operators.traversal import assign_partitions
from stackmine.sources.scratch import IterationCheckpoint, materialize, task_count

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_PER_TASK = 1_000_000
_ROWS_PER_BATCH = 100_000
_WALK_SCHEMA = (
    "root string, barred string, node string, step bigint, depth int, is_exit boolean"
)


def _post_order(
    root: int, visited: set[int], starts: memoryview, targets: memoryview
) -> Iterator[tuple[int, int]]:
    """Yield ``(node, depth)`` in post-order. The successors of node ``n`` are ``targets[starts[n] : starts[n + 1]]``."""
    stack = [(root, iter(targets[starts[root] : starts[root + 1]]))]
    while stack:
        for node in stack[-1][1]:
            if node not in visited:
                visited.add(node)
                stack.append((node, iter(targets[starts[node] : starts[node + 1]])))
                break
        else:
            yield stack.pop()[0], len(stack)


def _walk_post_order(graph: PackedGraph, roots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Run a DFS for each ``(root, barred)`` row and yield the results as record batches."""
    out_degrees = np.diff(graph.starts)
    rows = (
        (root, excluded, node, step, depth)
        for root, excluded in roots.tolist()
        for step, (node, depth) in enumerate(
            _post_order(root, {root, excluded}, graph.starts.data, graph.targets.data)
        )
    )
    for batch in batched(rows, _ROWS_PER_BATCH):
        root, excluded, node, step, depth = np.array(batch).T
        is_exit = (depth > 0) & (out_degrees[node] == 0)
        columns = [
            *map(graph.names.take, (root, excluded, node)),
            step,
            depth.astype(np.int32),
            is_exit,
        ]
        yield pa.record_batch(
            columns, names=["root", "barred", "node", "step", "depth", "is_exit"]
        )


def _walk_lots(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Traverse from ``roots`` within each partition (``lot``). An exit is a non-root node with no outgoing edges there."""
    return lots.traverse_groups(
        roots.select("lot", "root", "barred"), edges, _walk_post_order, _WALK_SCHEMA
    )


def _assign_blocks(edges: DataFrame) -> DataFrame:
    """Add the ``block`` of each edge's source. Blocks are in topological order, so no path re-enters one."""
    condensed = components.Condensation.of(edges)
    src_layers = skew_join(
        condensed.members, condensed.layers(), "component"
    ).withColumnRenamed("name", "src")
    n_blocks = ceil(2 * edges.count() / MAX_EDGES_PER_TASK)
    partitioned_edges = skew_join(edges, src_layers, "src").repartitionByRange(
        n_blocks, "layer", "component"
    )
    return materialize(
        partitioned_edges.select(
            "src", "ordinal", "dst", spark_partition_id().alias("block")
        )
    )


def _walk_blocks(roots: DataFrame, edges: DataFrame) -> DataFrame:
    edges, n_partitions = _assign_blocks(edges), task_count(edges.sparkSession)
    node_blocks = edges.select(col("src").alias("root"), "block").distinct()
    visit_order = roots.selectExpr(
        "root", "barred", "root AS node", "0L AS step", "0 AS depth", "true AS is_exit"
    )
    checkpoint = IterationCheckpoint()
    partition_id = coalesce("block", lit(-1)) * n_partitions + pmod(
        F.hash("root"), n_partitions
    )
    while not (
        exits := visit_order.where("is_exit").withColumn(
            "entry", struct("node", "barred")
        )
    ).isEmpty():
        entry_nodes = (
            exits.select(col("node").alias("root"), "barred")
            .distinct()
            .join(node_blocks, "root", "left")
        )
        entry_nodes = materialize(entry_nodes.withColumn("lot", partition_id))
        block_partitions = entry_nodes.select("block", "lot").distinct()
        traversals = _walk_lots(
            entry_nodes, salted_join(edges, block_partitions, "block", fans_out=True)
        )
        traversals_by_entry = traversals.select(
            struct(col("root").alias("node"), "barred").alias("entry"),
            struct("*").alias("new"),
        )
        expanded_exits = salted_join(
            exits, materialize(traversals_by_entry), "entry", fans_out=True
        ).select(
            "root",
            "barred",
            "new.node",
            "step",
            col("depth") + col("new.depth"),
            "new.is_exit",
            "new.step",
        )
        all_visits = (
            visit_order.where(~col("is_exit"))
            .withColumn("inner_step", lit(0))
            .union(expanded_exits)
        )
        first_visits = max_row_per_key(
            all_visits, ["root", "node"], [-col("step"), -col("inner_step")]
        )
        ranked = rank_rows(first_visits, ["root"], ["step", "inner_step"]).withColumn(
            "step", col("rank_no")
        )
        visit_order = checkpoint.write(ranked.select(*visit_order.columns))
    return visit_order


def dfs_post_order(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(root, node, step, depth)``, where ascending ``step`` gives the DFS post-order from ``root``.

    ``edges`` holds ``(src, dst)`` and should be materialized. A node's edges are followed in order of
    ``ordinal``, if that column exists, and then ``dst``. An optional ``barred`` column in ``roots``
    specifies one node per root to exclude from the traversal.
    """
    edges = edges if "ordinal" in edges.columns else edges.withColumn("ordinal", lit(0))
    excluded = col("barred") if "barred" in roots.columns else lit(None).cast("string")
    roots = roots.select("root", excluded.alias("barred")).distinct()
    output_columns = ["root", "node", "step", "depth"]
    if is_broadcastable(edges, MAX_EDGES_PER_TASK):
        return traverse_broadcast(roots, edges, _walk_post_order, _WALK_SCHEMA).select(
            output_columns
        )

    assignment = assign_partitions(roots, edges, MAX_EDGES_PER_TASK)
    traversals = _walk_lots(assignment.roots, assignment.edges).select(output_columns)
    if assignment.left_roots is None:
        return traversals
    return traversals.union(
        _walk_blocks(assignment.left_roots, materialize(assignment.left_edges)).select(
            output_columns
        )
    )
