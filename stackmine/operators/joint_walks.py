"""Multi-source graph traversal from all roots of an *owner*, such as a project.

Joining owners to per-root traversal results shuffles every node that an owner reaches several times.
This module instead hashes owners into partitions (the ``lot`` column). A task receives the edges
reachable from its partition once, and emits one row per owner with all the nodes that owner reaches.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from stackmine.operators import packed_graph, traversal
from stackmine.operators.joins import union_all
from stackmine.operators.packed_graph import PackedGraph
from stackmine.sources.scratch import materialize, task_count

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IS_ROOT, IS_BELOW_ROOT = 1, 2
_ROOTS_PER_LOT = 80_000
_NODES_PER_BATCH = 100_000
_EDGE_COLUMNS = ["src", "ordinal", "dst"]
_DST_COLUMNS = ["dst", "about"]

# Takes a graph and each owner's roots in ascending order, and yields a node-to-mark dict per owner.
Visitor = Callable[[PackedGraph, Iterable[list[int]]], Iterator[dict[int, int]]]
# Decodes an array of integer node marks into named output fields.
MarkDecoder = Callable[[np.ndarray], dict[str, np.ndarray]]
DataFrameTransform = Callable[[DataFrame], DataFrame]


def distances(
    graph: PackedGraph, owners: Iterable[list[int]]
) -> Iterator[dict[int, int]]:
    """Mark each node with its minimum hop count from any root, using breadth-first search."""
    offsets = graph.starts.data
    targets = graph.targets.data
    for roots in owners:
        hops = dict.fromkeys(roots, 0)
        queue = list(hops)
        for node in queue:
            for neighbor in targets[offsets[node] : offsets[node + 1]]:
                if neighbor not in hops:
                    hops[neighbor] = hops[node] + 1
                    queue.append(neighbor)
        yield hops


def post_order(
    graph: PackedGraph, owners: Iterable[list[int]]
) -> Iterator[dict[int, int]]:
    """List nodes in depth-first post-order. ``IS_BELOW_ROOT`` marks those first reached through an edge."""
    offsets = graph.starts.data
    targets = graph.targets.data
    for roots in owners:
        visited = set()
        finished = {}
        stack = [(None, iter(roots))]
        while stack:
            for node in stack[-1][1]:
                if node not in visited:
                    visited.add(node)
                    stack.append(
                        (node, iter(targets[offsets[node] : offsets[node + 1]]))
                    )
                    break
            else:
                node, _ = stack.pop()
                if stack:
                    finished[node] = IS_BELOW_ROOT if len(stack) > 1 else 0
        for root in roots:
            finished[root] |= IS_ROOT
        yield finished


def open_bits(
    graph: PackedGraph, owners: Iterable[list[int]]
) -> Iterator[dict[int, int]]:
    """Mark each node with a bitmask: edge ordinals ANDed along each path, ORed across paths. Roots get all bits."""
    offsets = graph.starts.data
    targets = graph.targets.data
    edge_masks = graph.ordinals.to_numpy()[graph.ranks].data
    for roots in owners:
        node_bits = dict.fromkeys(roots, -1)
        queue = list(node_bits)
        for node in queue:
            for edge in range(offsets[node], offsets[node + 1]):
                known_bits = node_bits.get(neighbor := targets[edge], 0)
                if new_bits := node_bits[node] & edge_masks[edge] & ~known_bits:
                    node_bits[neighbor] = known_bits | new_bits
                    queue.append(neighbor)
        yield node_bits


def as_number(marks: np.ndarray) -> dict[str, np.ndarray]:
    return {"mark": marks}


def make_flag_decoder(**flags: int) -> MarkDecoder:
    """Return a decoder that expands a mark into one boolean field per named bit flag."""
    return lambda marks: {name: (marks & bit) != 0 for name, bit in flags.items()}


def _build_node_lists(
    graph: PackedGraph,
    node_attrs: pa.Table,
    roots: pa.Table,
    visitor: Visitor,
    decode_marks: MarkDecoder,
) -> Iterator[pa.RecordBatch]:
    """Yield ``(owner, nodes)`` for ``(owner, dst)`` roots. ``node_attrs`` holds ``(dst, about)`` for output nodes."""
    roots = roots.sort_by([("owner", "ascending"), ("dst", "ascending")])
    graph, root_ids = graph.including(roots.select(["dst"]))
    attrs = (
        node_attrs["about"]
        .combine_chunks()
        .take(pc.index_in(graph.names, node_attrs["dst"].combine_chunks()))
    )
    has_attrs = attrs.is_valid().to_numpy(zero_copy_only=False)
    field_names = [field.name for field in attrs.type]
    owners = roots["owner"].combine_chunks().dictionary_encode(null_encoding="encode")
    root_ids, owner_bounds = (
        root_ids.ravel().tolist(),
        np.cumsum(np.bincount(owners.indices.to_numpy())).tolist(),
    )
    nodes = []
    marks = []
    offsets = [0]
    batch_start = 0
    for n_done, node_marks in enumerate(
        visitor(
            graph, (root_ids[start:end] for start, end in pairwise([0, *owner_bounds]))
        ),
        1,
    ):
        nodes += node_marks
        marks += node_marks.values()
        offsets.append(len(nodes))
        if len(nodes) >= _NODES_PER_BATCH or n_done == len(owner_bounds):
            output_mask = has_attrs[node_ids := np.array(nodes)]
            mark_fields = decode_marks(np.array(marks, np.int32)[output_mask])
            columns = [
                *attrs.take(node_ids[output_mask]).flatten(),
                *map(pa.array, mark_fields.values()),
            ]
            node_structs = pa.StructArray.from_arrays(
                columns, [*field_names, *mark_fields]
            )
            node_lists = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(output_mask))[offsets], node_structs
            )
            yield pa.record_batch(
                {"owner": owners.dictionary[batch_start:n_done], "nodes": node_lists}
            )
            nodes = []
            marks = []
            offsets = [0]
            batch_start = n_done


def _collect_graph_if_small(
    edges: DataFrame, describe: DataFrameTransform
) -> pa.Table | None:
    """Collect the edges with each destination's ``about`` struct, or return ``None`` if too large to broadcast."""
    if edges.count() > packed_graph.MAX_SHARED_EDGES:
        return None
    enriched_edges = materialize(
        describe(edges.dropna().withColumn("node", col("dst"))).select(
            *_EDGE_COLUMNS, "about"
        )
    )
    return (
        enriched_edges.toArrow()
        if packed_graph.is_broadcastable(enriched_edges)
        else None
    )


def traverse(
    roots: DataFrame,
    edges: DataFrame,
    visitor: Visitor,
    describe: DataFrameTransform,
    finish: DataFrameTransform,
    by_root: DataFrameTransform,
    decode_marks: MarkDecoder = as_number,
) -> DataFrame:
    """Traverse ``(src, dst)`` edges, with an optional ``ordinal``, from ``roots`` holding an owner and a ``root``.

    ``describe`` adds an ``about`` struct to rows with a ``node``. ``finish`` then receives each owner with its
    ``nodes``: these structs plus the ``mark``, in the order produced by ``visitor``. Nodes with a null struct
    are traversed but omitted from the output. For a large graph, ``describe`` runs only on reachable nodes.
    ``edges`` is read several times, so it should be materialized. ``decode_marks`` can replace ``mark`` with other fields.

    ``by_root`` is the fallback: it computes the same result as ``finish`` from rows of ``roots``, distributing an
    owner's work across tasks. It handles owners that reach too many edges for one task, or all owners if there
    are too few to keep every task busy.
    """
    spark = roots.sparkSession
    owner_col = roots.columns[0]
    n_roots, n_owners = roots.agg(count("*"), approx_count_distinct(owner_col)).first()
    if n_owners < task_count(spark):
        return by_root(roots)
    edges = edges if "ordinal" in edges.columns else edges.withColumn("ordinal", lit(0))
    roots = roots.select(col(owner_col).alias("owner"), "root")
    enriched_roots = describe(roots.withColumn("node", col("root"))).select(
        "owner", col("root").alias("dst"), "about"
    )
    mark_schema = pa.table(decode_marks(np.zeros(0, np.int32))).schema
    node_struct = struct(
        "about.*",
        *(
            lit(None).cast(from_arrow_type(field.type)).alias(field.name)
            for field in mark_schema
        ),
    )
    schema = enriched_roots.select("owner", array(node_struct).alias("nodes")).schema

    if (edge_table := _collect_graph_if_small(edges, describe)) is not None:
        n_partitions = max(task_count(spark), n_roots // _ROOTS_PER_LOT)
        overflow_roots = None
        broadcast_graph = spark.sparkContext.broadcast(
            (
                tuple(PackedGraph.of(edge_table.select(_EDGE_COLUMNS))),
                edge_table.select(_DST_COLUMNS),
            )
        )
        rows = enriched_roots.withColumn("lot", pmod(F.hash("owner"), n_partitions))
    else:
        options = {"by": "owner", "lot_size": _ROOTS_PER_LOT, "describe": describe}
        partitioning = traversal.assign_partitions(
            roots, edges.select(_EDGE_COLUMNS), traversal.MAX_EDGES_PER_TASK, **options
        )
        output_nodes = partitioning.nodes.where(isnotnull("about")).select(
            "lot", col("node").alias("dst"), "about"
        )
        rows = union_all(
            [
                partitioning.edges,
                output_nodes,
                partitioning.roots.withColumnRenamed("root", "dst"),
            ],
            pad=True,
        )
        broadcast_graph, n_partitions, overflow_roots = (
            None,
            partitioning.n_tasks,
            partitioning.left_roots,
        )

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition = pa.Table.from_batches(batches)
        if broadcast_graph:
            graph, node_attrs = broadcast_graph.value
            node_attrs = pa.concat_tables(
                [node_attrs, partition.select(_DST_COLUMNS).cast(node_attrs.schema)]
            )
            return _build_node_lists(
                PackedGraph(*graph), node_attrs, partition, visitor, decode_marks
            )
        is_edge = partition["ordinal"].is_valid()
        is_node = partition["about"].is_valid()
        graph = PackedGraph.of(partition.select(_EDGE_COLUMNS).filter(is_edge))
        node_attrs = partition.select(_DST_COLUMNS).filter(is_node)
        return _build_node_lists(
            graph,
            node_attrs,
            partition.filter(pc.invert(pc.or_(is_edge, is_node))),
            visitor,
            decode_marks,
        )

    node_lists = (
        rows.repartitionById(n_partitions, "lot")
        .groupBy("lot")
        .applyInArrow(traverse_partition, schema.toNullable())
    )
    result = finish(node_lists.toDF(owner_col, "nodes"))
    if overflow_roots is None:
        return result
    return result.unionByName(
        by_root(overflow_roots.select(col("owner").alias(owner_col), "root"))
    )
