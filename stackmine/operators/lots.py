"""Traverse a graph that is too large to broadcast by hashing its roots into partitions (the ``lot`` column).

A task receives the edges reachable from its partition once, regardless of how many roots reach them, and
traverses them locally to any depth. Finding those edges is the only join-based search. It stores neither
per-root rows nor node names: each node is a hash with one bit per partition that reaches it, held in
``(node, word, bits)`` rows. A hash collision only adds unused edges to a partition.
"""

import sys
from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from stackmine.operators.joins import union_all
from stackmine.operators.packed_graph import PackedGraph, Walker
from stackmine.sources.scratch import materialize, scratch_path, task_count

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target partition sizes. Whichever requires more partitions determines the partition count.
_ROOTS_PER_LOT = 20_000
_EDGES_PER_GROUP = 250_000
# Partitions with fewer roots than this are oversized because of individual roots, so splitting would not help.
_MIN_ROOTS_TO_SPLIT = 1_000
_PARTS_PER_SPLIT = 8
_MAX_SINGLE_HOPS = 40
_MAX_BROADCAST_NODES = 500_000
_WORD_BITS = 64

# Takes ``(root, node)`` start rows and ``(src, dst)`` edges, and returns ``(root, node)`` for all reachable nodes.
SearchFunction = Callable[[DataFrame, DataFrame], DataFrame]


class RootPartitioning(NamedTuple):
    """The ``roots`` and ``edges`` of each partition, keyed by ``lot``.

    ``left_roots`` and ``left_edges`` hold the overflow that fits in no partition. Partition IDs are spread
    evenly across ``n_tasks`` tasks. ``nodes`` holds each ``node`` reachable from a partition.
    """

    roots: DataFrame
    edges: DataFrame
    left_roots: DataFrame | None = None
    left_edges: DataFrame | None = None
    n_tasks: int = 1
    nodes: DataFrame | None = None


def _encode_bitmasks(memberships: DataFrame) -> DataFrame:
    word_expr = f"int(lot div {_WORD_BITS}) AS word"
    bits_expr = f"shiftleft(1L, lot % {_WORD_BITS}) AS bits"
    return memberships.selectExpr("node", word_expr, bits_expr)


def _explode_bitmasks(df: DataFrame) -> DataFrame:
    """Explode each bitmask into one row per set bit, with the partition ID in ``lot``."""
    bit = col("bit")
    exploded = df.withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
    exploded = exploded.where(bit_get("bits", bit) == 1)
    return exploded.withColumn("lot", col("word") * _WORD_BITS + bit).drop(
        "word", "bits", "bit"
    )


def _merge_bitmasks(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return df.groupBy("node", "word").agg(bit_or("bits").alias("bits"), *extra_aggs)


def _propagate_reachability(
    starts: DataFrame, edges: DataFrame, search: SearchFunction
) -> DataFrame:
    """Return the partition bitmasks of all nodes reachable from the ``(lot, node)`` rows in ``starts``.

    A bit propagates along an edge only when it is new to the source node. Each iteration writes only the
    messages it sends, so the many late iterations that find little are cheap. Paths longer than
    ``_MAX_SINGLE_HOPS`` fall back to ``search``.
    """
    messages = _encode_bitmasks(starts)
    new_bits = col("fresh")
    paths = []
    new_bits_agg = bit_or("bits").bitwiseXOR(bit_or("before")).alias("fresh")
    spark = starts.sparkSession
    visited = messages.limit(0)
    schema = messages.schema
    for _ in range(_MAX_SINGLE_HOPS):
        paths.append(scratch_path(spark))
        _merge_bitmasks(messages).write.parquet(paths[-1])
        messages = spark.read.schema(schema).parquet(paths[-1])
        if not (n_messages := messages.count()):
            return _merge_bitmasks(visited)
        # Without a broadcast hint, Spark would shuffle all edges and visited bits before seeing how few messages there are.
        if can_broadcast := n_messages <= _MAX_BROADCAST_NODES:
            visited = visited.join(
                broadcast(messages.select("node")), "node", "left_semi"
            )
        combined = visited.withColumn("before", col("bits")).union(
            messages.withColumn("before", lit(0))
        )
        frontier = (
            _merge_bitmasks(combined, new_bits_agg)
            .where(new_bits != 0)
            .select("node", "word", new_bits.alias("bits"))
        )
        sources = frontier.withColumnRenamed("node", "src")
        messages = edges.join(broadcast(sources) if can_broadcast else sources, "src")
        messages = messages.selectExpr("dst AS node", "word", "bits")
        visited = spark.read.schema(schema).parquet(*paths)
    frontier_nodes = _explode_bitmasks(frontier).select(
        col("lot").alias("root"), "node"
    )
    remaining_nodes = search(materialize(frontier_nodes), edges).withColumnRenamed(
        "root", "lot"
    )
    return _merge_bitmasks(visited.union(_encode_bitmasks(remaining_nodes)))


def partition_roots(
    roots: DataFrame,
    edges: DataFrame,
    max_edges: int,
    search: SearchFunction,
    by: str = "root",
    lot_size: int | None = None,
    describe: Callable[[DataFrame], DataFrame] = lambda nodes: nodes,
) -> RootPartitioning:
    """Hash-partition ``roots`` so that each partition reaches at most ``max_edges`` of the ``edges``.

    Rows with the same ``by`` value share a partition, which initially holds up to about ``lot_size`` rows.
    ``edges`` holds ``(src, ordinal, dst)`` and should be materialized. Its extra columns are preserved.
    ``describe`` adds columns to the reachable nodes before they are replicated to their partitions.
    """
    roots, edges = materialize(roots), edges.dropna(subset=["src", "ordinal", "dst"])
    root_hash, src_hash, dst_hash = (
        xxhash64(col(name).cast(edges.schema["src"].dataType))
        for name in ("root", "src", "dst")
    )
    hashed_edges = materialize(
        edges.select(src_hash.alias("src"), dst_hash.alias("dst"))
    )
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    min_partitions = max(
        1,
        roots.count() / (lot_size or _ROOTS_PER_LOT),
        hashed_edges.count() / _EDGES_PER_GROUP,
    )
    n_partitions = n_tasks = n_cores * ceil(min_partitions / n_cores)
    root_dfs, edge_dfs, node_dfs = [], [], []
    while True:
        assigned_roots = roots.withColumn(
            "lot",
            pmod(root_hash if by == "root" else xxhash64(by), n_partitions).cast("int"),
        )
        reachable = _propagate_reachability(
            assigned_roots.select("lot", root_hash.alias("node")), hashed_edges, search
        )
        edge_masks = materialize(
            edges.join(reachable, src_hash == col("node")).drop("node")
        )
        node_masks = edge_masks.selectExpr("dst AS node", "word", "bits").union(
            _encode_bitmasks(assigned_roots.withColumnRenamed("root", "node"))
        )
        assigned_edges = _explode_bitmasks(edge_masks)
        oversized_ids = [
            row.lot
            for row in assigned_edges.groupBy("lot")
            .count()
            .where(col("count") > max_edges)
            .collect()
        ]
        is_oversized = col("lot").isin(oversized_ids)
        root_dfs.append(assigned_roots.where(~is_oversized))
        edge_dfs.append(assigned_edges.where(~is_oversized))
        node_dfs.append(
            _explode_bitmasks(describe(_merge_bitmasks(node_masks))).where(
                ~is_oversized
            )
        )
        partitioning = RootPartitioning(
            union_all(root_dfs),
            union_all(edge_dfs),
            n_tasks=n_tasks,
            nodes=union_all(node_dfs),
        )
        if not oversized_ids:
            return partitioning
        roots = assigned_roots.where(is_oversized).drop("lot")
        if roots.count() < len(oversized_ids) * _MIN_ROOTS_TO_SPLIT:
            return partitioning._replace(
                left_roots=roots,
                left_edges=assigned_edges.where(is_oversized).drop("lot").distinct(),
            )
        # Sub-partition IDs equal their parent's ID modulo the old count, so they cannot collide with other partitions.
        n_partitions *= _PARTS_PER_SPLIT


def traverse_groups(
    roots: DataFrame, edges: DataFrame, walker: Walker, schema: StructType | str
) -> DataFrame:
    """Traverse from ``roots`` over the ``edges`` in the same ``lot``. Rows may have one node column besides ``root``."""
    node_cols = roots.drop("lot").columns
    endpoint_cols = ["src", "dst"][: len(node_cols)]

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition = pa.Table.from_batches(batches)
        starts = partition.filter(partition["ordinal"].is_null()).select(endpoint_cols)
        return walker(
            *PackedGraph.of(
                partition.filter(partition["ordinal"].is_valid())
            ).including(starts)
        )

    # Roots are encoded as edge rows with a null ordinal.
    rows = edges.select("lot", "src", "ordinal", "dst")
    rows = rows.unionByName(
        roots.select("lot", *node_cols).toDF("lot", *endpoint_cols),
        allowMissingColumns=True,
    )
    return (
        rows.repartitionById(task_count(rows.sparkSession), "lot")
        .groupBy("lot")
        .applyInArrow(traverse_partition, schema)
    )
