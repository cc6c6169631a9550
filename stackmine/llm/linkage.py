"""Cluster near-duplicates into connected components and assign each component an id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackmine.operators.components import (
    connected_components,
    local_connected_components,
)
from stackmine.operators.joins import salted_join
from stackmine.sources.scratch import materialize


def sparsify_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root node, preserving the connected components."""
    nodes, roots = local_connected_components(src, dst)
    return nodes[nodes != roots], roots[nodes != roots]


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component_id)`` for every node with an edge, using the smallest ``first_id`` in its component.

    ``nodes`` has one row per ``node``, with its ``first_id``. ``edges`` has the columns ``src`` and ``dst``.
    """
    components = connected_components(
        materialize(edges.select("src", "dst").distinct())
    )
    members = materialize(components.join(nodes.select("node", "first_id"), "node"))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(members.drop("first_id"), component_ids, "component").drop(
        "component"
    )
