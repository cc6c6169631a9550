"""Project-independent reference data for inference: the standard library, the package graph and the registry."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame

from stackmine.ecosystems import DEFAULT_ECOSYSTEMS, Ecosystems
from stackmine.operators import closure, graph, registry, resolution
from stackmine.operators.graph import PackageGraph
from stackmine.plans.association_graph import AssociationGraph
from stackmine.plans.stored_graph import read_stored_graph
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize
from stackmine.sources.stores import empty_table
from stackmine.sources.tables import Tables

LazyTable = Callable[[], DataFrame]


def _lazy_materialize(build: LazyTable) -> LazyTable:
    return cache(lambda: materialize(build()))


def _lazy_routes(
    package_graph: PackageGraph, association_edges: DataFrame
) -> LazyTable:
    return _lazy_materialize(
        lambda: closure.build_rule_set_edges(
            graph.build_dependency_edges(package_graph, association_edges)
        )
    )


def _snapshot(registry_log: DataFrame, ecosystems: Ecosystems) -> LazyTable:
    return _lazy_materialize(
        lambda: registry.registry_snapshot(registry_log, ecosystems)
    )


def read_registry_log(tables: Tables) -> DataFrame:
    """Read the registry responses for pip and for any package system named in the optional ``pkg_system`` column."""
    return tables.read_spread("registry_log", optional="pkg_system string")


@dataclass(frozen=True)
class KnowledgeBase:
    """Reference data for inference. ``index``, ``routes`` and ``snapshot`` are computed on first call and cached.

    With ``whole_segments``, a provided module matches an import only at a dot boundary. ``only_strong``
    and ``stored_graph`` record the options used to load the knowledge base.
    """

    stdlib: DataFrame
    package_graph: PackageGraph
    index: LazyTable
    routes: LazyTable
    snapshot: LazyTable
    whole_segments: bool = False
    only_strong: bool = False
    stored_graph: str | None = None

    @classmethod
    def of(
        cls, stdlib: DataFrame, package_graph: PackageGraph, registry_log: DataFrame
    ) -> KnowledgeBase:
        """Create a knowledge base with no associations."""
        package_graph = replace(package_graph, keeps_links=True)
        index = _lazy_materialize(lambda: resolution.build_module_index(package_graph))
        empty_edges = empty_table(
            stdlib.sparkSession,
            ", ".join(f"{name} string" for name in graph.EDGE_COLUMNS),
        )
        snapshot = _snapshot(registry_log, package_graph.ecosystems)
        return cls(
            stdlib,
            package_graph,
            index,
            _lazy_routes(package_graph, empty_edges),
            snapshot,
        )

    @classmethod
    def load(
        cls,
        tables: Tables,
        only_strong: bool = False,
        stored_graph: str | None = None,
        ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
    ) -> KnowledgeBase:
        """Load a knowledge base, reading the graph from the export in ``tables`` or the ``stored_graph`` folder.

        With ``only_strong``, only associations with high confidence and high relative lift are used.
        ``ecosystems`` defines the package systems and languages that inference supports.
        """
        if stored_graph:
            package_graph, association_graph = read_stored_graph(
                Folder(tables.spark, stored_graph)
            )
        else:
            package_graph = PackageGraph.load(tables)
            association_graph = AssociationGraph(
                package_graph.packages, tables.read("associations")
            )
        package_graph = replace(package_graph, ecosystems=ecosystems)
        knowledge = cls.of(
            tables.read("stdlib_modules"), package_graph, read_registry_log(tables)
        )
        associations = (
            graph.filter_strong_associations(association_graph.associations)
            if only_strong
            else association_graph.associations
        )
        knowledge = replace(
            knowledge, only_strong=only_strong, stored_graph=stored_graph
        )
        return knowledge.with_associations(association_graph.packages, associations)

    @property
    def ecosystems(self) -> Ecosystems:
        return self.package_graph.ecosystems

    def options(self) -> tuple:
        """Return the options that affect results and must not change when a job is resumed."""
        return self.whole_segments, self.only_strong, self.stored_graph, self.ecosystems

    def with_associations(
        self, nodes: DataFrame, associations: DataFrame
    ) -> KnowledgeBase:
        """Return a copy that uses the given associations. Their ``nodes`` need not be in the package graph."""
        association_edges = graph.resolve_associations(
            nodes, associations, self.ecosystems
        )
        return replace(self, routes=_lazy_routes(self.package_graph, association_edges))

    def with_registry(self, registry_log: DataFrame) -> KnowledgeBase:
        """Return a copy whose registry snapshot is built from ``registry_log``."""
        return replace(self, snapshot=_snapshot(registry_log, self.ecosystems))
