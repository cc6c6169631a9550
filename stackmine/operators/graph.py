"""Build the package graph from module dependencies and co-installation associations."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnan,
    isnull,
    lit,
    max_by,
    size,
    stddev_samp,
    struct,
    when,
)

from stackmine.ecosystems import DEFAULT_ECOSYSTEMS, Ecosystems
from stackmine.functions.arrays import collect_sorted
from stackmine.functions.names import PACKAGE_KEY_COLUMNS, package_key, package_label
from stackmine.operators.joins import salted_join, skew_join
from stackmine.sources.scratch import materialize
from stackmine.sources.stores import empty_table
from stackmine.sources.tables import SCHEMAS, Tables

SRC_COLUMNS = ["src_system", "src_key"]
DST_COLUMNS = ["dst_system", "dst_key"]
EDGE_COLUMNS = [*SRC_COLUMNS, *DST_COLUMNS]

# Maps each rule type that a request can select to the edge flag column it filters on.
RULE_FLAGS = {"deps": "by_resource", "assoc": "by_association"}

# Up to this many package pairs, joining in one task is faster than counting and salting the keys.
MAX_UNSPLIT_PAIRS = 10_000

_LIFT_TOLERANCE = 1e-9
_TABLES = ("packages", "package_versions", "resource_links")


@dataclass(frozen=True)
class PackageGraph:
    """Packages, versions and version-to-module links, as exported. Referential integrity is not guaranteed.

    ``ecosystems`` defines how package names are normalized. If ``keeps_links`` is set, ``typed_links`` is
    materialized on first access, for jobs that read it more than once.
    """

    packages: DataFrame
    versions: DataFrame
    links: DataFrame
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS
    keeps_links: bool = False

    @classmethod
    def load(cls, tables: Tables) -> PackageGraph:
        return cls(*map(tables.read, _TABLES))

    @classmethod
    def empty(cls, spark: SparkSession) -> PackageGraph:
        return cls(*(empty_table(spark, SCHEMAS[name]) for name in _TABLES))

    @cached_property
    def typed_links(self) -> DataFrame:
        """Distinct ``(link_type, pkg_system, pkg_key, resource_name)`` links across all versions of each package."""
        links = skew_join(
            self.links.where(col("resource_name") != ""),
            keyed_versions(self),
            "version_id",
        )
        distinct_links = links.select(
            "link_type", *PACKAGE_KEY_COLUMNS, "resource_name"
        ).distinct()
        return materialize(distinct_links) if self.keeps_links else distinct_links


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def add_package_keys(
    packages: DataFrame, ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS
) -> DataFrame:
    """Add the normalized ``pkg_key``. Nodes with the same system and key represent the same package."""
    return packages.withColumn(
        "pkg_key", package_key(col("pkg_system"), col("pkg_name"), ecosystems)
    )


def deduplicate_packages(packages: DataFrame) -> DataFrame:
    """Return ``(pkg_system, pkg_key, canonical_id, n_nodes)``, using the minimum node id as the canonical id."""
    return (
        add_package_keys(packages)
        .groupBy(*PACKAGE_KEY_COLUMNS)
        .agg(F.min("package_id").alias("canonical_id"), count("*").alias("n_nodes"))
    )


def normalize_packages(packages: DataFrame) -> DataFrame:
    """Add the package's ``pkg_key``, ``canonical_id`` and ``n_nodes`` to each node."""
    return skew_join(
        add_package_keys(packages), deduplicate_packages(packages), PACKAGE_KEY_COLUMNS
    )


def keyed_versions(graph: PackageGraph) -> DataFrame:
    """Join versions to their packages, dropping versions with an unknown ``package_id``."""
    return skew_join(
        graph.versions, add_package_keys(graph.packages, graph.ecosystems), "package_id"
    )


def get_latest_versions(graph: PackageGraph) -> DataFrame:
    """Return ``(pkg_system, pkg_key, version)`` with the latest label by version id across all nodes of a package."""
    labeled_versions = keyed_versions(graph).where(col("version_label") != "")
    return labeled_versions.groupBy(*PACKAGE_KEY_COLUMNS).agg(
        max_by("version_label", "version_id").alias("version")
    )


def _filter_by_link_type(links: DataFrame, link_type: str) -> DataFrame:
    return links.where(col("link_type") == link_type).drop("link_type")


def get_package_links(graph: PackageGraph, link_type: str) -> DataFrame:
    """Return ``(pkg_system, pkg_key, resource_name)`` for modules that any version of a package ``provides`` or ``needs``."""
    return _filter_by_link_type(graph.typed_links, link_type)


def is_self_edge() -> Column:
    return (col("src_system") == col("dst_system")) & (col("src_key") == col("dst_key"))


def _has_skewed_module(links: DataFrame) -> bool:
    """Return whether any module may exceed ``MAX_UNSPLIT_PAIRS``, based on its link counts before deduplication."""
    n_needs, n_provides = (
        count_if(col("link_type") == link_type) for link_type in ("needs", "provides")
    )
    upper_bounds = links.groupBy("resource_name").agg(
        (n_needs.cast("double") * n_provides).alias("n_pairs")
    )
    return not upper_bounds.where(col("n_pairs") > MAX_UNSPLIT_PAIRS).isEmpty()


def _build_resource_pairs(graph: PackageGraph) -> DataFrame:
    is_skewed = _has_skewed_module(graph.links)
    links = (
        materialize(graph.typed_links)
        if is_skewed and not graph.keeps_links
        else graph.typed_links
    )
    needs = _filter_by_link_type(links, "needs").toDF(*SRC_COLUMNS, "resource_name")
    provides = _filter_by_link_type(links, "provides").toDF(
        *DST_COLUMNS, "resource_name"
    )
    join_fn = partial(salted_join, fans_out=True) if is_skewed else skew_join
    return join_fn(needs, provides, "resource_name").where(~is_self_edge())


def resource_edges(graph: PackageGraph) -> DataFrame:
    """Build an edge, with ``n_resources``, from each package to every other provider of a module that it needs."""
    return (
        _build_resource_pairs(graph)
        .groupBy(*EDGE_COLUMNS)
        .agg(count("*").alias("n_resources"))
    )


def resolve_associations(
    packages: DataFrame,
    associations: DataFrame,
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
) -> DataFrame:
    """Add the system and key of both endpoints to each association, dropping self-edges and unknown packages."""
    nodes = add_package_keys(packages, ecosystems).select(
        "package_id", *PACKAGE_KEY_COLUMNS
    )
    with_src = skew_join(associations, nodes.toDF("src_id", *SRC_COLUMNS), "src_id")
    return skew_join(with_src, nodes.toDF("dst_id", *DST_COLUMNS), "dst_id").where(
        ~is_self_edge()
    )


def build_association_edges(packages: DataFrame, associations: DataFrame) -> DataFrame:
    """Build an edge, with ``n_associations``, for each associated package pair, regardless of confidence or lift."""
    return (
        resolve_associations(packages, associations)
        .groupBy(*EDGE_COLUMNS)
        .agg(count("*").alias("n_associations"))
    )


def build_dependency_edges(
    graph: PackageGraph, associated: DataFrame, only: str | None = None
) -> DataFrame:
    """Build the edges traversed during inference, with ``by_resource`` and ``by_association`` flags.

    ``associated`` holds the association edges, either stored or newly mined. ``only`` filters to one edge
    type, ``deps`` or ``assoc``.
    """
    if only is not None and only not in RULE_FLAGS:
        raise ValueError(f"only must be one of {sorted(RULE_FLAGS)}, not {only!r}")
    by_resource = _build_resource_pairs(graph).select(
        *EDGE_COLUMNS, lit(True).alias("is_resource")
    )
    by_association = associated.select(*EDGE_COLUMNS, lit(False).alias("is_resource"))
    edges = (
        by_resource.unionByName(by_association)
        .groupBy(*EDGE_COLUMNS)
        .agg(
            bool_or("is_resource").alias("by_resource"),
            bool_or(~col("is_resource")).alias("by_association"),
        )
    )
    return edges.where(RULE_FLAGS[only]) if only else edges


def rules_to_edges(rules: DataFrame) -> DataFrame:
    """Convert ``pairs.mine_package_rules`` output to edges, keeping the highest-confidence rule per normalized key pair."""
    key_columns = {
        f"{endpoint}_key": package_key(
            col(f"{endpoint}_system"), col(f"{endpoint}_name")
        )
        for endpoint in ("src", "dst")
    }
    edges = rules.withColumns(key_columns).where(~is_self_edge())
    return (
        edges.groupBy(*EDGE_COLUMNS)
        .agg(F.max(struct("confidence", "lift")).alias("best"))
        .select(*EDGE_COLUMNS, "best.*")
    )


def filter_strong_associations(
    associations: DataFrame, min_confidence: float = 0.8, n_stddevs: float = 3
) -> DataFrame:
    """Keep high-confidence associations whose lift is at least ``n_stddevs`` standard deviations above their source's mean.

    The statistics cover all of a source's associations with a finite lift, regardless of confidence.
    """
    lift = col("lift")
    confidence = col("confidence")
    with_finite_lift = associations.where(is_finite(lift))
    # If all lifts are equal, use that value directly: floating-point error could put the threshold just above it.
    threshold = when(F.min(lift) == F.max(lift), F.max(lift)).otherwise(
        avg(lift) + n_stddevs * stddev_samp(lift)
    )
    thresholds = with_finite_lift.groupBy("src_id").agg(
        threshold.alias("lift_threshold")
    )
    high_confidence = with_finite_lift.where(
        (confidence >= min_confidence) & ~isnan(confidence)
    )
    return skew_join(high_confidence, thresholds, "src_id").where(
        lift >= col("lift_threshold") - _LIFT_TOLERANCE
    )


def find_resource_conflicts(graph: PackageGraph) -> DataFrame:
    """Return ``(resource_name, problem, providers, n_needers)`` for modules with multiple providers or none."""
    provided = get_package_links(graph, "provides").select(
        "resource_name", package_label().alias("provider")
    )
    needed = get_package_links(graph, "needs").select("resource_name")
    resources = (
        provided.unionByName(needed, allowMissingColumns=True)
        .groupBy("resource_name")
        .agg(
            collect_sorted("provider").alias("providers"),
            count_if(isnull("provider")).alias("n_needers"),
        )
    )
    n_providers = size("providers")
    problem = when(n_providers == 0, "unprovided").otherwise("ambiguous")
    return resources.where(n_providers != 1).select(
        "resource_name", problem.alias("problem"), "providers", "n_needers"
    )
