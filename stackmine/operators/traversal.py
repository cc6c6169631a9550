"""Compute reachability from many roots at once in a directed graph. Edges are ``(src, dst)`` rows.

Walks and jumps share the schema ``(root, node, hops)``, with an optional ``path`` column. A jump is a
precomputed shortest walk of up to ``stride`` edges. The initial stride is 1.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_or,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from stackmine.operators import breadth_first, lots, packed_graph
from stackmine.operators.joins import salted_join, skew_join, union_all
from stackmine.sources.scratch import materialize, task_count

MAX_EDGES_PER_TASK = 1_000_000
_JUMPS_PER_PASS = 7
# Most traversals finish within this many passes. Doubling the stride only pays off for deeper ones.
_PASSES_BEFORE_DOUBLING = 4
# Scheduling a pass costs about as much as joining this many rows.
_PASS_OVERHEAD_ROWS = 1_000_000
_MIN_WIDE_ROWS = 10_000
_MAX_OPEN_PASSES = 8

LabelFn = Callable[[Column], Column]

logger = logging.getLogger(__name__)


def _prefix_jump_columns(jumps: DataFrame) -> DataFrame:
    return jumps.toDF(*(f"jump_{name}" for name in jumps.columns))


def _columns_after_jump(walks: DataFrame) -> dict[str, Column]:
    """Return the column updates that extend a walk by one jump."""
    updates = {"node": col("jump_node"), "hops": col("hops") + col("jump_hops")}
    return updates | (
        {"path": concat("path", "jump_path")} if "path" in walks.columns else {}
    )


def _keep_shortest_walks(walks: DataFrame) -> DataFrame:
    """Keep the shortest walk per root and node. Any extra columns are aggregated with ``max``."""
    shortest_aggs = {
        "hops": F.min("hops"),
        "path": F.min(struct("hops", "path"))["path"],
    }
    agg_exprs = (
        shortest_aggs.get(name, F.max(name)).alias(name)
        for name in walks.drop("root", "node").columns
    )
    return walks.groupBy("root", "node").agg(*agg_exprs)


def _extend_walks(walks: DataFrame, jumps: DataFrame) -> DataFrame:
    """Extend each walk by every jump from its last node, salting the join to handle high-degree nodes."""
    joined = salted_join(
        walks,
        _prefix_jump_columns(jumps).withColumnRenamed("jump_root", "node"),
        "node",
        fans_out=True,
    )
    return joined.withColumns(_columns_after_jump(walks)).select(jumps.columns)


def _filter_unvisited(walks: DataFrame, visited_dfs: Sequence[DataFrame]) -> DataFrame:
    """Keep walks that reach an unvisited node or newly flag their root as skewed (``is_wide``)."""
    return (
        walks.join(union_all(visited_dfs), ["root", "node", "is_wide"], "left_anti")
        if visited_dfs
        else walks
    )


def _max_rows_per_root(n_tasks: int) -> int:
    """Return the row count above which a root is skewed: its straggler task would cost more than a separate pass."""
    return max(_PASS_OVERHEAD_ROWS // n_tasks, _MIN_WIDE_ROWS)


class _RootPartitionedTraversal:
    """Advances several jumps per pass, partitioned by root. No shuffle is needed if Spark can broadcast the jumps.

    If the graph is large enough for a root to be skewed, each walk carries the out-degree of its last node.
    A skewed root is then flagged with ``is_wide`` and stopped before it fans out.
    """

    def __init__(self, jumps: DataFrame, stride: int):
        self._stride = stride
        self.reach = _JUMPS_PER_PASS * stride
        self._n_tasks = task_count(jumps.sparkSession)
        self._max_rows = _max_rows_per_root(self._n_tasks)
        self._exits = None
        if jumps.count() > self._max_rows:
            self._exits = jumps.groupBy(col("root").alias("node")).agg(
                F.count("*").alias("n_exits")
            )
            jumps = materialize(skew_join(jumps, self._exits, "node", "left"))
        self._jumps = _prefix_jump_columns(jumps)

    def advance(
        self, frontier: DataFrame, visited_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        node = col("node")
        is_wide = col("is_wide")
        updates = _columns_after_jump(frontier)
        if self._exits:
            frontier, updates["n_exits"] = skew_join(
                frontier, self._exits, "node", "left"
            ), col("jump_n_exits")
        current_and_extended = inline(
            array(
                struct(*updates),
                struct(*(updates[name].alias(name) for name in updates)),
            )
        )
        # Set the partition count explicitly: the frontier starts small but grows a lot within a pass.
        walks = frontier.withColumn("is_wide", lit(False)).repartition(
            self._n_tasks, "root"
        )
        for depth in range(0, self.reach, self._stride):
            is_frontier = col("hops") == depth
            if self._exits:
                n_rows = F.sum(1 + zeroifnull(when(is_frontier, col("n_exits")))).over(
                    Window.partitionBy("root")
                )
                walks = walks.withColumn("is_wide", is_wide | (n_rows > self._max_rows))
            joined = walks.join(
                self._jumps,
                node.eqNullSafe(col("jump_root")) & is_frontier & ~is_wide,
                "left",
            )
            walks = joined.select("root", "is_wide", current_and_extended).where(
                node.isNotNull()
            )
            # If the join shuffled, one repartition by root serves both the aggregation and the next window sum.
            walks = _keep_shortest_walks(
                walks.repartition(self._n_tasks, "root") if self._exits else walks
            )
        return _filter_unvisited(walks, visited_dfs)


class _NodePartitionedTraversal:
    """Advances one jump per pass, partitioned by node so that even a single root is spread across all tasks."""

    def __init__(self, jumps: DataFrame, stride: int):
        self._jumps, self.reach = jumps, stride

    def advance(
        self, frontier: DataFrame, visited_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        return _filter_unvisited(
            _keep_shortest_walks(_extend_walks(frontier, self._jumps)).withColumn(
                "is_wide", lit(False)
            ),
            visited_dfs,
        )


def _estimate_doubling_cost(jumps: DataFrame, stride: int) -> int:
    """Estimate the size of joining the longest jumps to all jumps, in rows or, if paths are tracked, in path labels."""
    out_degrees = jumps.groupBy(col("root").alias("node")).count()
    joined = skew_join(jumps.where(col("hops") == stride), out_degrees, "node")
    return joined.agg(zeroifnull(F.sum("count"))).first()[0] * (
        stride if "path" in jumps.columns else 1
    )


def _search(
    frontier: DataFrame,
    jumps: DataFrame,
    method: type[_RootPartitionedTraversal | _NodePartitionedTraversal],
) -> tuple[DataFrame, bool]:
    """Run an iterative breadth-first search. Return the walks and whether any root was stopped as skewed (``is_wide``)."""
    visited_dfs: list[DataFrame] = (
        [frontier.withColumn("is_wide", lit(False))]
        if method is _NodePartitionedTraversal
        else []
    )
    traversal = method(jumps, 1)
    depth = 0
    stride = 1
    is_partial = False
    for n_passes in count(1):
        new_walks = traversal.advance(
            frontier.withColumn("hops", lit(0)).select(jumps.columns), visited_dfs
        )
        new_walks = materialize(new_walks.select(*jumps.columns, "is_wide"))
        visited_dfs.append(new_walks.withColumn("hops", col("hops") + depth))
        is_frontier = col("hops") == traversal.reach
        depth = depth + traversal.reach
        has_frontier, has_skewed_roots = new_walks.agg(
            bool_or(is_frontier), bool_or("is_wide")
        ).first()
        frontier = new_walks.where(is_frontier)
        is_partial = is_partial or bool(has_skewed_roots)
        if not has_frontier:
            return union_all(visited_dfs), is_partial
        logger.info("some walks go on beyond %d hops", depth)
        if len(visited_dfs) >= _MAX_OPEN_PASSES:
            visited_dfs = [materialize(union_all(visited_dfs))]
        can_double = n_passes >= _PASSES_BEFORE_DOUBLING
        if can_double and _estimate_doubling_cost(jumps, stride) <= n_passes * (
            jumps.count() + _PASS_OVERHEAD_ROWS
        ):
            extended_jumps = _extend_walks(jumps.where(col("hops") == stride), jumps)
            jumps = materialize(_keep_shortest_walks(jumps.union(extended_jumps)))
            stride = 2 * stride
            traversal = method(jumps, stride)


def assign_partitions(
    roots: DataFrame, edges: DataFrame, max_edges: int, **options: str | int | Callable
) -> lots.RootPartitioning:
    """Run ``lots.partition_roots``, using path doubling to traverse long chains."""
    return lots.partition_roots(
        roots, edges, max_edges, partial(reachable, start="node"), **options
    )


def _search_in_tasks(
    starts: DataFrame, edges: DataFrame, jumps: DataFrame, label: LabelFn | None
) -> tuple[DataFrame, bool]:
    """Search like ``_search``, but in a single pass of unlimited depth for each root whose subgraph fits in one task."""
    max_rows = _max_rows_per_root(task_count(edges.sparkSession))
    search_fn = partial(
        breadth_first.search, max_nodes=max_rows, with_paths=bool(label)
    )
    columns = [
        "root",
        "node",
        "hops",
        lit(False).alias("is_wide"),
        *(["path"] if label else []),
    ]
    roots = starts.select("root")
    schema = starts.select(columns).schema.toNullable()
    unassigned_roots = None
    edges = edges.withColumn("ordinal", label(col("dst")) if label else lit(0))
    if packed_graph.is_broadcastable(edges):
        walks = packed_graph.traverse_broadcast(roots, edges, search_fn, schema)
    else:
        roots, edges, unassigned_roots, *_ = assign_partitions(
            roots, edges, MAX_EDGES_PER_TASK
        )
        walks = lots.traverse_groups(roots, edges, search_fn, schema)
    walks = materialize(
        walks.withColumn("path", array_prepend("path", label(col("root"))))
        if label
        else walks
    )
    if unassigned_roots is not None:
        fallback_walks, _ = _search(
            materialize(skew_join(starts, unassigned_roots, "root", "left_semi")),
            jumps,
            _RootPartitionedTraversal,
        )
        walks = walks.unionByName(fallback_walks)
    return walks, bool(walks.agg(bool_or("is_wide")).first()[0])


def reachable(
    roots: DataFrame,
    edges: DataFrame,
    label: LabelFn | None = None,
    start: str = "root",
) -> DataFrame:
    """Return ``(root, node, hops)`` for every node reachable from a ``root`` at any depth, including itself.

    If ``start`` names another column, ``root`` only identifies a multi-source search from the nodes in that
    column. With ``label``, a ``path`` column lists the labels along the shortest path, with ties broken by
    the lexicographically smallest list. ``edges`` is read many times, so it should be materialized.

    Most roots reach few nodes, so each is searched within one task: against a broadcast graph if its measured
    size allows, otherwise against the subgraph of the root's partition, or with joins if that is also too
    large. The few roots that turn out to be skewed are searched again across all tasks. On long chains the
    jump length is doubled only when that costs less than the passes so far, which avoids needlessly
    squaring dense graphs.
    """
    jumps = edges.select("src", "dst", lit(1)).toDF("root", "node", "hops")
    starts = roots.select(
        "root", col(start).alias("node"), lit(0).alias("hops")
    ).distinct()
    if label:
        jumps, starts = (
            df.withColumn("path", array(label(col("node")))) for df in (jumps, starts)
        )
    if start == "root":
        walks, is_partial = _search_in_tasks(
            starts.where(isnotnull("root")), edges, jumps, label
        )
    else:
        walks, is_partial = _search(starts, jumps, _RootPartitionedTraversal)
    if is_partial:
        skewed_roots = materialize(walks.where("is_wide").select("root").distinct())
        skewed_walks, _ = _search(
            materialize(skew_join(starts, skewed_roots, "root", "left_semi")),
            jumps,
            _NodePartitionedTraversal,
        )
        walks = skew_join(walks, skewed_roots, "root", "left_anti").unionByName(
            skewed_walks
        )
    return walks.drop("is_wide")
