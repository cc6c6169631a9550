"""Load the raw graph export and the raw registry log into clean tables, quarantining invalid rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    zeroifnull,
)

from stackmine.functions.names import PACKAGE_KEY_COLUMNS
from stackmine.operators import registry
from stackmine.operators.graph import PackageGraph, is_finite, add_package_keys
from stackmine.operators.joins import skew_join, union_all
from stackmine.plans.concurrency import run_concurrently
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize

_LINK_TYPES = ("provides", "needs")


def load_registry(registry_log: DataFrame, output: str) -> DataFrame:
    """Write and return the registry ``snapshot``, and write unusable responses to ``quarantine``."""
    output_dir = Folder(registry_log.sparkSession, output)
    responses = registry.parse_registry_responses(registry_log)
    # Persist the responses so bodies are parsed only once. Keep only the unusable bodies, for debugging.
    responses = (output_dir / "answers").table(
        lambda: responses.withColumn("body", when(~col("is_usable"), col("body")))
    )
    (output_dir / "quarantine").table(
        lambda: registry.get_unusable_responses(responses)
    )
    return (output_dir / "snapshot").table(
        lambda: registry.get_latest_responses(responses).select(
            *registry.SNAPSHOT_COLUMNS
        )
    )


def _with_exists_flag(
    df: DataFrame, join_key: str, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if ``join_key`` exists in ``ids``, a single-column table of distinct values."""
    return skew_join(
        df, ids.toDF(join_key).withColumn(flag_col, lit(True)), join_key, "left"
    ).fillna(False, [flag_col])


def _aggregate_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    totals = df.agg(
        *(zeroifnull(agg_expr).alias(name) for name, agg_expr in checks.items())
    )
    return totals.unpivot([], list(checks), "check_name", "n_rows")


def _get_quarantine_rows(
    table_name: str, checked_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    record = to_json(struct(*source_df.columns)).alias("record")
    return checked_df.where(isnotnull("reason")).select(
        lit(table_name).alias("table_name"), "reason", record
    )


def _get_valid_rows(checked_df: DataFrame, source_df: DataFrame) -> DataFrame:
    return checked_df.where(isnull("reason")).select(*source_df.columns)


def _check_versions(graph: PackageGraph) -> DataFrame:
    versions = _with_exists_flag(
        graph.versions, "package_id", graph.packages.select("package_id"), "has_package"
    )
    return versions.withColumn("reason", when(~col("has_package"), "orphan_version"))


def _check_links(links: DataFrame, versions: DataFrame) -> DataFrame:
    """Deduplicate and validate the links, recording each link's occurrence count in ``copies``."""
    distinct_links = links.groupBy(*links.columns).agg(count("*").alias("copies"))
    is_bad = ~col("link_type").isin(*_LINK_TYPES) | (
        coalesce("resource_name", lit("")) == ""
    )
    is_orphan = isnull("has_package")
    reason = (
        when(is_orphan, "orphan_link")
        .when(is_bad, "bad_link")
        .when(~col("has_package"), "link_of_orphan_version")
    )
    with_version = skew_join(
        distinct_links,
        versions.select("version_id", "has_package"),
        "version_id",
        "left",
    )
    return with_version.withColumns(
        {"is_orphan": is_orphan, "is_bad": is_bad, "reason": reason}
    )


def _check_associations(associations: DataFrame, packages: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        associations = _with_exists_flag(
            associations,
            f"{endpoint}_id",
            packages.select("package_id"),
            f"has_{endpoint}",
        )
    return associations.withColumn(
        "reason", when(~(col("has_src") & col("has_dst")), "orphan_association")
    )


def _count_quality_issues(
    graph: PackageGraph, versions: DataFrame, links: DataFrame, associations: DataFrame
) -> DataFrame:
    versioned_ids = graph.versions.select("package_id").distinct()
    nodes = _with_exists_flag(
        add_package_keys(graph.packages, graph.ecosystems),
        "package_id",
        versioned_ids,
        "has_version",
    )
    copies, lift = col("copies"), col("lift")
    has_valid_metrics = col("confidence").between(0, 1) & is_finite(lift) & (lift >= 0)
    node_checks = {
        "unknown_system": count_if(~col("pkg_system").isin(*graph.ecosystems.systems)),
        "duplicate_package": count("*") - count_distinct(*PACKAGE_KEY_COLUMNS),
        "package_without_version": count_if(~col("has_version")),
    }
    link_checks = {
        "orphan_link": F.sum(when(col("is_orphan"), copies)),
        "bad_link": F.sum(when(col("is_bad"), copies)),
        "repeated_link": F.sum(copies - 1),
    }
    association_checks = {
        "orphan_association": count("reason"),
        "self_association": count_if(col("src_id") == col("dst_id")),
        "bad_measure": count("*") - count_if(has_valid_metrics),
    }
    return union_all(
        [
            _aggregate_checks(nodes, node_checks),
            _aggregate_checks(versions, {"orphan_version": count("reason")}),
            _aggregate_checks(links, link_checks),
            _aggregate_checks(associations, association_checks),
        ]
    )


def _write_links(links: DataFrame, output_dir: Folder) -> None:
    resource_ids = (
        links.select("resource_name")
        .distinct()
        .withColumn("resource_id", monotonically_increasing_id())
    )
    resources = (output_dir / "resources").table(lambda: resource_ids)
    for link_type in _LINK_TYPES:
        typed_links = skew_join(
            links.where(col("link_type") == link_type), resources, "resource_name"
        )
        (output_dir / link_type).publish(
            typed_links.select("version_id", "resource_id").write.parquet
        )


def load_graph(graph: PackageGraph, associations: DataFrame, output: str) -> DataFrame:
    """Write the graph as six tables with referential integrity, and return a ``(check_name, n_rows)`` report.

    The tables under ``output`` are ``packages``, ``versions``, ``resources``, ``provides``, ``needs`` and
    ``associations``. Rejected rows are written to ``quarantine`` with the rejection reason. The returned
    ``report`` counts each type of data quality issue in the raw tables independently.
    """
    output_dir = Folder(associations.sparkSession, output)
    versions = _check_versions(graph)
    edges = _check_associations(associations, graph.packages)
    links = materialize(_check_links(graph.links, versions))
    quarantine_dfs = [
        _get_quarantine_rows("package_versions", versions, graph.versions),
        _get_quarantine_rows("resource_links", links, graph.links),
        _get_quarantine_rows("associations", edges, associations),
    ]
    tables = {
        "packages": add_package_keys(graph.packages, graph.ecosystems),
        "versions": _get_valid_rows(versions, graph.versions),
        "associations": _get_valid_rows(edges, associations),
        "quarantine": union_all(quarantine_dfs),
    }
    report, *_ = run_concurrently(
        output_dir.spark,
        lambda: (output_dir / "report").table(
            lambda: _count_quality_issues(graph, versions, links, edges)
        ),
        lambda: _write_links(_get_valid_rows(links, graph.links), output_dir),
        *(
            partial((output_dir / name).publish, df.write.parquet)
            for name, df in tables.items()
        ),
    )
    return report


def read_loaded_graph(folder: Folder) -> tuple[PackageGraph, DataFrame]:
    """Read the graph and the associations written by ``load_graph``."""

    def read_table(name: str) -> DataFrame:
        return folder.spark.read.parquet((folder / name).path)

    typed_links = union_all(
        read_table(link_type).withColumn("link_type", lit(link_type))
        for link_type in _LINK_TYPES
    )
    links = skew_join(typed_links, read_table("resources"), "resource_id").drop(
        "resource_id"
    )
    return PackageGraph(
        read_table("packages").drop("pkg_key"), read_table("versions"), links
    ), read_table("associations")
