"""Breadth-first search (BFS) over a packed graph, one root at a time, with a node limit per root."""

import sys
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from stackmine.operators.packed_graph import PackedGraph

# Pickle this module's functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUES_PER_BATCH = 100_000

# (root, node, hop count, whether the root exceeds the node limit, edge ranks along the path)
_WalkRow = tuple[int, int, int, bool, tuple[int, ...]]


def _bfs_distances(
    graph: PackedGraph, root: int, max_nodes: int
) -> dict[int, int] | None:
    """Return the hop count to each node reachable from ``root``, or ``None`` if there are more than ``max_nodes``."""
    starts = graph.starts.data
    targets = graph.targets.data
    hops, queue = {root: 0}, [root]
    for node in queue:
        for neighbor in targets[starts[node] : starts[node + 1]]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
        if len(queue) > max_nodes:
            return None
    return hops


def _iter_shortest_paths(
    graph: PackedGraph, root: int, hops: dict[int, int]
) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Yield each node with its lexicographically smallest shortest path, keeping only two BFS levels in memory."""
    starts = graph.starts.data
    targets = graph.targets.data
    ranks = graph.ranks.data
    frontier = {root: ()}
    while frontier:
        yield from frontier.items()
        next_frontier = {}
        for node, path in sorted(frontier.items(), key=itemgetter(1)):
            for edge in range(starts[node], starts[node + 1]):
                if (
                    hops[neighbor := targets[edge]] > len(path)
                    and neighbor not in next_frontier
                ):
                    next_frontier[neighbor] = (*path, ranks[edge])
        frontier = next_frontier


def _walk_from_root(
    graph: PackedGraph, root: int, max_nodes: int, with_paths: bool
) -> Iterable[_WalkRow]:
    if (hops := _bfs_distances(graph, root, max_nodes)) is None:
        return [(root, root, 0, True, ())]
    if with_paths:
        return (
            (root, node, len(path), False, path)
            for node, path in _iter_shortest_paths(graph, root, hops)
        )
    return ((root, node, distance, False, ()) for node, distance in hops.items())


def _batch_walk_rows(rows: Iterable[_WalkRow]) -> Iterator[list[_WalkRow]]:
    batch, n_values = [], 0
    for row in rows:
        batch.append(row)
        n_values += 1 + len(row[-1])
        if n_values >= _VALUES_PER_BATCH:
            yield batch
            batch, n_values = [], 0
    if batch:
        yield batch


def search(
    graph: PackedGraph, roots: np.ndarray, max_nodes: int, with_paths: bool
) -> Iterator[pa.RecordBatch]:
    """Run a BFS from each root and yield record batches of ``(root, node, hops, is_wide)``.

    A root that reaches more than ``max_nodes`` nodes produces a single row with ``is_wide`` set.

    ``with_paths`` adds a ``path`` column: the ordinals along a shortest path, with ties broken lexicographically.
    All edges into the same node must then have the same ordinal.
    """
    rows = chain.from_iterable(
        _walk_from_root(graph, root, max_nodes, with_paths)
        for root in roots.ravel().tolist()
    )
    for batch_rows in _batch_walk_rows(rows):
        root, node, hops, is_wide, paths = zip(*batch_rows, strict=True)
        names = {
            "root": graph.names.take(np.array(root)),
            "node": graph.names.take(np.array(node)),
        }
        batch = pa.record_batch(
            names | {"hops": np.array(hops, np.int32), "is_wide": np.array(is_wide)}
        )
        if with_paths:
            ordinals = graph.ordinals.take(
                np.fromiter(chain.from_iterable(paths), np.int64)
            )
            batch = batch.append_column(
                "path",
                pa.ListArray.from_arrays(np.append(0, np.cumsum(hops)), ordinals),
            )
        yield batch
