"""Analyze the package graph's topology: cycles, layers, centrality and connected components."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, xxhash64

from stackmine.functions.names import PACKAGE_KEY_COLUMNS, package_label
from stackmine.operators import components, propagation
from stackmine.operators.graph import DST_COLUMNS, SRC_COLUMNS, deduplicate_packages
from stackmine.operators.joins import skew_join
from stackmine.sources.scratch import materialize


@dataclass(frozen=True)
class Topology:
    """A package graph with integer node IDs: ``nodes (node, pkg_system, pkg_key)`` and ``edges (src, dst)``."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def build(cls, packages: DataFrame, edges: DataFrame) -> Topology:
        """Assign node IDs and build the graph. ``edges`` must have no duplicates or self-loops."""
        hash_ordered = deduplicate_packages(packages).sortWithinPartitions(
            xxhash64(*PACKAGE_KEY_COLUMNS)
        )
        nodes = materialize(
            hash_ordered.select(
                monotonically_increasing_id().alias("node"), *PACKAGE_KEY_COLUMNS
            )
        )
        with_ids = skew_join(
            skew_join(edges, nodes.toDF("src", *SRC_COLUMNS), SRC_COLUMNS),
            nodes.toDF("dst", *DST_COLUMNS),
            DST_COLUMNS,
        )
        return cls(nodes, materialize(with_ids.select("src", "dst")))

    def _named(self, node_values: DataFrame) -> DataFrame:
        return self.nodes.join(node_values, "node").drop("node")

    def _groups(self, assignments: DataFrame, prefix: str) -> DataFrame:
        """Return the members of components with two or more nodes, with each component's ID (minimum label) and size."""
        members = materialize(self._named(assignments))
        group_id = F.min(package_label()).alias(f"{prefix}_id")
        size = count("*").alias(f"{prefix}_size")
        groups = (
            members.groupBy("component")
            .agg(group_id, size)
            .where(col(f"{prefix}_size") > 1)
        )
        return skew_join(members, groups, "component").drop("component")

    def cycles(self) -> DataFrame:
        """Return ``(pkg_system, pkg_key, cycle_id, cycle_size)`` for packages in a dependency cycle."""
        return self._groups(
            components.strongly_connected_components(self.nodes, self.edges), "cycle"
        )

    def families(self) -> DataFrame:
        """Return ``(pkg_system, pkg_key, family_id, family_size)``, where a family is a weakly connected component."""
        return self._groups(components.connected_components(self.edges), "family")

    def layers(self) -> DataFrame:
        """Return ``(pkg_system, pkg_key, layer)``. Packages depend only on lower layers, except within a cycle."""
        return self._named(components.layers(self.nodes, self.edges))

    def ranks(self, iterations: int = 20) -> DataFrame:
        """Return PageRank as ``(pkg_system, pkg_key, score)``. Rank flows from a package to its dependencies."""
        return self._named(propagation.page_rank(self.nodes, self.edges, iterations))

    def approx_closure_sizes(self) -> DataFrame:
        """Return ``(pkg_system, pkg_key, est_size)``: the estimated transitive closure size, including the package itself."""
        return self._named(propagation.approx_reach(self.nodes, self.edges))
