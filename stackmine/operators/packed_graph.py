"""Graphs in compressed sparse row (CSR) format, which a task can traverse locally.

A join-based traversal costs a full shuffle per hop, regardless of graph size. A graph that passes
the size check is instead broadcast to each executor once, and only the roots are partitioned.
"""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length, zeroifnull
from pyspark.sql.types import StructType

from stackmine.sources.scratch import task_count

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SHARED_EDGES = 1_000_000
MAX_SHARED_BYTES = 64 << 20

_EDGE_COLUMNS = ("src", "ordinal", "dst")


def _concat_columns(table: pa.Table, kind: pa.DataType) -> pa.Array:
    """Concatenate a table's columns into a single array of type ``kind``."""
    return pa.concat_arrays(
        [column.cast(kind).combine_chunks() for column in table.columns]
    )


class PackedGraph(NamedTuple):
    """A CSR graph in which node ``n`` has name ``names[n]`` and successors ``targets[starts[n] : starts[n + 1]]``.

    A node's edges are sorted by ordinal, then by target name. An edge's ordinal is ``ordinals[ranks[edge]]``,
    and ranks have the same sort order as their ordinals.
    """

    names: pa.Array
    starts: np.ndarray
    targets: np.ndarray
    ordinals: pa.Array
    ranks: np.ndarray

    @classmethod
    def of(cls, edges: pa.Table) -> "PackedGraph":
        """Build a graph from ``(src, ordinal, dst)`` rows."""
        edges = edges.sort_by([("ordinal", "ascending"), ("dst", "ascending")])
        endpoints = _concat_columns(
            edges.select(["src", "dst"]), edges["src"].type
        ).dictionary_encode(null_encoding="encode")
        src, dst = endpoints.indices.to_numpy().reshape(2, -1)
        ordinals = (
            edges["ordinal"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        starts = np.append(
            0, np.cumsum(np.bincount(src, minlength=len(endpoints.dictionary)))
        )
        src_order = np.argsort(src, kind="stable")
        return cls(
            endpoints.dictionary,
            starts,
            dst[src_order],
            ordinals.dictionary,
            ordinals.indices.to_numpy()[src_order],
        )

    def including(self, nodes: pa.Table) -> tuple["PackedGraph", np.ndarray]:
        """Return the graph with any new ``nodes`` added as isolated nodes, and ``nodes`` encoded as indices."""
        requested_names = _concat_columns(nodes, self.names.type)
        names = pa.concat_arrays([self.names, requested_names])
        starts = np.pad(self.starts, (0, len(requested_names)), mode="edge")
        node_indices = (
            pc.index_in(requested_names, names)
            .to_numpy()
            .reshape(nodes.num_columns, -1)
            .T
        )
        return self._replace(names=names, starts=starts), node_indices


# Takes a graph and rows of node indices, and yields the results of traversing from those rows.
Walker = Callable[[PackedGraph, np.ndarray], Iterator[pa.RecordBatch]]


def is_broadcastable(edges: DataFrame, max_edges: int = MAX_SHARED_EDGES) -> bool:
    """Check whether ``(src, ordinal, dst)`` rows, including any extra columns, are small enough to broadcast."""
    n_bytes = octet_length(
        concat_ws(" ", *(col(name).cast("string") for name in edges.columns))
    )
    return (
        edges.count() <= max_edges
        and edges.agg(zeroifnull(F.sum(n_bytes))).first()[0] <= MAX_SHARED_BYTES
    )


def traverse_broadcast(
    roots: DataFrame, edges: DataFrame, walker: Walker, schema: StructType | str
) -> DataFrame:
    """Broadcast ``edges`` and traverse from distinct ``roots`` in parallel. ``edges`` must pass ``is_broadcastable``."""
    spark = edges.sparkSession
    broadcast_graph = spark.sparkContext.broadcast(
        tuple(PackedGraph.of(edges.select(*_EDGE_COLUMNS).dropna().toArrow()))
    )

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from walker(
                *PackedGraph(*broadcast_graph.value).including(pa.table(batch))
            )

    return roots.repartition(task_count(spark), "root").mapInArrow(
        traverse_partition, schema
    )
