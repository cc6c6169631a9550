"""Strongly and weakly connected components, and topological layers of the condensed graph.

``nodes`` and ``edges`` have the same schemas as in ``propagation``.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from stackmine.operators.joins import skew_join, union_all
from stackmine.operators.propagation import propagate_until_converged
from stackmine.sources.scratch import IterationCheckpoint, materialize, task_count

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of edges that a single task searches for cycles or components.
MAX_EDGES_PER_TASK = 100_000
# Trimming repeats while each iteration retains less than this fraction of the edges.
_MAX_REMAINING_RATIO = 0.8


def _distinct_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def _join_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add ``src_value`` and ``dst_value`` from ``(node, value)`` rows."""
    with_src = skew_join(edges, node_values.toDF("src", "src_value"), "src")
    return skew_join(with_src, node_values.toDF("dst", "dst_value"), "dst")


def _contract_edges(edges: DataFrame, node_groups: DataFrame) -> DataFrame:
    """Return the distinct edges between different groups, given ``(node, group)`` rows."""
    cross_group_edges = _join_endpoint_values(edges, node_groups).where(
        col("src_value") != col("dst_value")
    )
    return (
        cross_group_edges.select("src_value", "dst_value").distinct().toDF("src", "dst")
    )


def _regions(edges: DataFrame) -> DataFrame:
    """Return ``(node, region)``: the minimum descendant (``below``) and ancestor (``above``) ids, including the node itself."""

    def jump_pointers(labels: DataFrame) -> DataFrame:
        label = when(col("node") >= 0, col("value")).otherwise(bitwise_not("value"))
        pointers = labels.select("node", label.alias("label"))
        return skew_join(pointers, labels.withColumnRenamed("node", "label"), "label")

    # Process the graph and its reverse together. Reversed nodes use the bitwise complement of their id.
    combined_edges = edges.select("src", "dst").union(
        edges.select(bitwise_not("dst"), bitwise_not("src"))
    )
    original_id = greatest("node", bitwise_not("node"))
    is_reversed = col("node") < 0
    labels = propagate_until_converged(
        materialize(
            _distinct_endpoints(combined_edges).withColumn("value", original_id)
        ),
        combined_edges,
        F.min,
        shortcut=jump_pointers,
    )
    min_descendant, min_ancestor = (
        F.min(when(condition, col("value")))
        for condition in (~is_reversed, is_reversed)
    )
    region = struct(min_descendant.alias("below"), min_ancestor.alias("above"))
    return labels.groupBy(original_id.alias("node")).agg(region.alias("region"))


def _post_order(
    adjacency: dict[int, list[int]], starts: Iterable[int], visited: set[int]
) -> Iterator[int]:
    stack = [(start, False) for start in starts]
    while stack:
        node, is_finished = stack.pop()
        if is_finished:
            yield node
        elif node not in visited:
            visited.add(node)
            stack += [
                (node, True),
                *((neighbor, False) for neighbor in adjacency[node]),
            ]


def _kosaraju_components(edges: pa.Table) -> pa.Table:
    """Find strongly connected components with Kosaraju's algorithm: search the reversed graph in reverse post-order."""
    forward = defaultdict(list)
    backward = defaultdict(list)
    for src, dst in zip(
        edges["src"].to_pylist(), edges["dst"].to_pylist(), strict=True
    ):
        forward[src].append(dst)
        backward[dst].append(src)
    components, assigned = {}, set()
    for start in reversed(list(_post_order(forward, list(forward), set()))):
        if members := list(_post_order(backward, [start], assigned)):
            components |= dict.fromkeys(members, min(members))
    return pa.table({"node": list(components), "component": list(components.values())})


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Keep edges that have both a predecessor and a successor edge, since no others can be on a cycle."""
    with_predecessor = skew_join(
        edges, edges.select("dst").distinct().toDF("src"), "src", "left_semi"
    )
    return skew_join(
        with_predecessor, edges.select("src").distinct().toDF("dst"), "dst", "left_semi"
    )


def _trim_iteratively(edges: DataFrame) -> DataFrame:
    """Trim large edge sets repeatedly. A trim shuffles each edge twice, while finding regions shuffles it every iteration."""
    checkpoint = IterationCheckpoint()
    n_before = edges.count()
    while True:
        edges = checkpoint.write(_trim_edges(edges))
        n_remaining = edges.count()
        if not MAX_EDGES_PER_TASK < n_remaining < _MAX_REMAINING_RATIO * n_before:
            return edges
        n_before = n_remaining


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, identifying each strongly connected component by its minimum node id.

    Nodes on a cycle share their minimum descendant and minimum ancestor, so this pair partitions
    the graph into independent regions. A region where the two are equal is a single component.
    Other regions are searched within one task if they are small, and partitioned again otherwise.
    """
    assignments = [nodes.select("node", col("node").alias("component"))]
    while not edges.isEmpty():
        edges = _trim_iteratively(edges)
        regions = _regions(edges)
        is_component = col("region.below") == col("region.above")
        assignments.append(
            regions.where(is_component).select(
                "node", col("region.below").alias("component")
            )
        )

        region_edges = _join_endpoint_values(edges, regions.where(~is_component)).where(
            col("src_value") == col("dst_value")
        )
        region_edges = materialize(
            region_edges.select("src", "dst", col("src_value").alias("region"))
        )
        large_regions = (
            region_edges.groupBy("region")
            .count()
            .where(col("count") > MAX_EDGES_PER_TASK)
        )
        # Most regions have only a few edges, so batch several into each UDF call.
        n_partitions = max(
            task_count(region_edges.sparkSession),
            region_edges.count() // MAX_EDGES_PER_TASK,
        )
        small_region_edges = skew_join(
            region_edges, large_regions, "region", "left_anti"
        ).withColumn("lot", pmod(F.hash("region"), n_partitions))
        assignments.append(
            small_region_edges.groupBy("lot").applyInArrow(
                _kosaraju_components, "node bigint, component bigint"
            )
        )
        edges = skew_join(region_edges, large_regions, "region", "left_semi").drop(
            "region"
        )
    return (
        union_all(assignments)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum node id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def _find_partition_leaders(edges: pa.Table) -> pa.Table:
    return pa.table(
        list(
            local_connected_components(edges["src"].to_numpy(), edges["dst"].to_numpy())
        ),
        names=["node", "leader"],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for all edge endpoints, ignoring direction. The component id is a member's id.

    Uses randomized contraction: each iteration merges every node into the neighbor with the lowest
    hash. The graph shrinks by a constant factor each time, so even a long chain takes few iterations.
    Once at most ``MAX_EDGES_PER_TASK`` edges remain, they are merged in a single task.
    """
    leader_mappings = []
    checkpoint = IterationCheckpoint()
    endpoints = explode(array("src", "dst"))
    while edges.count() > MAX_EDGES_PER_TASK:
        candidates = edges.withColumn("node", endpoints).withColumn(
            "candidate", endpoints
        )
        leader = min_by("candidate", xxhash64("candidate", lit(len(leader_mappings))))
        leader_mappings.append(
            materialize(candidates.groupBy("node").agg(leader.alias("leader")))
        )
        edges = checkpoint.write(_contract_edges(edges, leader_mappings[-1]))
    final_leaders = (
        edges.select("src", "dst")
        .groupBy()
        .applyInArrow(_find_partition_leaders, "node bigint, leader bigint")
    )
    members = materialize(final_leaders).toDF("node", "component")
    for leaders in reversed(leader_mappings):
        joined = skew_join(
            leaders, members.toDF("leader", "component"), "leader", "left"
        )
        members = materialize(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return members


def _topological_layers(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(component, layer)`` for distinct ``components`` and the acyclic ``edges`` between them."""

    def make_path(length: Column, end: Column) -> Column:
        return struct(length.alias("length"), end.alias("end"))

    def join_paths(paths: DataFrame) -> DataFrame:
        joined = skew_join(
            paths.select("node", "value.*"),
            paths.drop("changed").toDF("end", "onward"),
            "end",
        )
        return joined.withColumn(
            "value", make_path(col("length") + col("onward.length"), col("onward.end"))
        )

    longest_paths = propagate_until_converged(
        components.select(
            col("component").alias("node"),
            make_path(lit(0), col("component")).alias("value"),
        ),
        edges,
        F.max,
        carry=lambda path: make_path(path["length"] + 1, path["end"]),
        measure=lambda path: path["length"],
        shortcut=join_paths,
    )
    return longest_paths.select(
        col("node").alias("component"), col("value.length").alias("layer")
    )


def layers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, layer)``, where ``layer`` is the longest path length from the node's strongly connected component."""
    components = materialize(strongly_connected_components(nodes, edges))
    representatives = components.where(col("node") == col("component"))
    component_layers = _topological_layers(
        representatives, materialize(_contract_edges(edges, components))
    )
    return skew_join(components, component_layers, "component").drop("component")


@dataclass(frozen=True)
class Condensation:
    """The DAG of strongly connected components: ``members (name, component)`` and the ``edges`` between components."""

    members: DataFrame
    edges: DataFrame

    @classmethod
    def of(
        cls, edges: DataFrame, extra_names: DataFrame | None = None
    ) -> "Condensation":
        """Condense materialized ``(src, dst)`` edges between names of any type. ``extra_names`` adds isolated nodes."""
        names = (
            _distinct_endpoints(edges)
            if extra_names is None
            else _distinct_endpoints(edges).union(extra_names).distinct()
        )
        hash_ordered_names = names.toDF("name").sortWithinPartitions(xxhash64("name"))
        nodes = materialize(
            hash_ordered_names.withColumn("node", monotonically_increasing_id())
        )
        indexed_edges = materialize(_contract_edges(edges, nodes))
        members = materialize(
            nodes.join(strongly_connected_components(nodes, indexed_edges), "node")
        )
        return cls(
            members.drop("node"),
            materialize(
                _contract_edges(indexed_edges, members.select("node", "component"))
            ),
        )

    def layers(self) -> DataFrame:
        """Return ``(component, layer)``, where ``layer`` is the longest path length from the component."""
        return _topological_layers(
            materialize(self.members.select("component").distinct()), self.edges
        )
