"""Read and write the package graph as node and relationship CSV files for bulk import into graph databases.

``nodes`` is partitioned by label, and ``relationships`` contains ``(start_node, end_node, type)`` rows. Every
file has a header. Node ids have the form ``<label>:<id>``, or ``<label>:<name>`` for resources.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, when

from stackmine.functions.arrays import collect_sorted, coalesce_empty
from stackmine.operators.graph import PackageGraph
from stackmine.operators.joins import skew_join, union_all
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize

_NODE_SCHEMA = "node_id string, node_name string, pkg_system string, confidence double, lift double, label string"
_RELATIONSHIP_SCHEMA = "start_node string, end_node string, type string"
_LINK_TYPES = {"provides": "resource", "needs": "resource_dependency"}
# Standard CSV, with field values preserved exactly, including whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task per file), so keep them small.
_ROWS_PER_FILE = 2_000_000


def _build_node_id(label: str, id_column: str) -> Column:
    return concat(lit(f"{label}:"), col(id_column).cast("string"))


def _to_nodes(
    df: DataFrame, label: str, id_column: str, *properties: Column | str
) -> DataFrame:
    return df.select(
        _build_node_id(label, id_column).alias("node_id"),
        lit(label).alias("label"),
        *properties,
    )


def _to_relationships(
    df: DataFrame, start: Column, relationship_type: Column | str, end: Column
) -> DataFrame:
    return df.select(
        start.alias("start_node"),
        end.alias("end_node"),
        lit(relationship_type).alias("type"),
    )


def _read_nodes_and_relationships(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    nodes, relationships = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(f"{path}/{name}")
        for name, schema in {
            "nodes": _NODE_SCHEMA,
            "relationships": _RELATIONSHIP_SCHEMA,
        }.items()
    )
    return nodes, relationships


def _check_referential_integrity(nodes: DataFrame, relationships: DataFrame) -> None:
    endpoints = relationships.select(
        explode(array("start_node", "end_node")).alias("node_id")
    ).distinct()
    if dangling := endpoints.join(nodes, "node_id", "left_anti").first():
        raise ValueError(
            f"a relationship ends at {dangling.node_id}, which is not a node"
        )


def write_graph_files(graph: PackageGraph, associations: DataFrame, path: str) -> None:
    """Export all nodes with valid references, without merging name variants. Referential integrity is checked before publishing."""
    versions = materialize(
        skew_join(graph.versions, graph.packages, "package_id", "left_semi")
    )
    links = graph.links.where(
        col("link_type").isin(*_LINK_TYPES) & (col("resource_name") != "")
    ).distinct()
    links = materialize(
        skew_join(links, versions, "version_id", "left_semi").replace(
            _LINK_TYPES, subset="link_type"
        )
    )
    for join_key in ("src_id", "dst_id"):
        associations = skew_join(
            associations,
            graph.packages.select("package_id").toDF(join_key),
            join_key,
            "left_semi",
        )
    associations = materialize(associations)
    association_node_id = _build_node_id("association", "association_id")

    resources = links.select(col("resource_name").alias("node_name")).distinct()
    nodes = [
        _to_nodes(
            graph.packages,
            "package",
            "package_id",
            col("pkg_name").alias("node_name"),
            "pkg_system",
        ),
        _to_nodes(versions, "version", "version_id"),
        _to_nodes(resources, "resource", "node_name", "node_name"),
        _to_nodes(associations, "association", "association_id", "confidence", "lift"),
    ]
    relationships = [
        _to_relationships(
            versions,
            _build_node_id("package", "package_id"),
            "version",
            _build_node_id("version", "version_id"),
        ),
        _to_relationships(
            links,
            _build_node_id("version", "version_id"),
            col("link_type"),
            _build_node_id("resource", "resource_name"),
        ),
        _to_relationships(
            associations,
            _build_node_id("package", "src_id"),
            "association",
            association_node_id,
        ),
        _to_relationships(
            associations,
            association_node_id,
            "association",
            _build_node_id("package", "dst_id"),
        ),
    ]

    def write_and_validate(staging_path: str) -> None:
        options = {
            **_CSV_OPTIONS,
            "quoteAll": True,
            "maxRecordsPerFile": _ROWS_PER_FILE,
        }
        all_nodes = union_all(nodes, pad=True)
        all_nodes.write.partitionBy("label").options(**options).csv(
            f"{staging_path}/nodes"
        )
        union_all(relationships).write.options(**options).csv(
            f"{staging_path}/relationships"
        )
        _check_referential_integrity(
            *_read_nodes_and_relationships(versions.sparkSession, staging_path)
        )

    Folder(versions.sparkSession, path).publish(write_and_validate)


def read_graph_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each node with its properties and its outgoing ``relationships`` as sorted ``type>node_id`` strings."""
    nodes, relationships = _read_nodes_and_relationships(spark, path)
    outgoing = collect_sorted(concat("type", lit(">"), "end_node")).alias(
        "relationships"
    )
    adjacency = nodes.join(
        relationships.groupBy(col("start_node").alias("node_id")).agg(outgoing),
        "node_id",
        "left",
    )

    def restore_empty_string(column_name: str, *labels: str) -> Column:
        """Use the node label to distinguish empty strings from nulls, since CSV cannot."""
        return when(col("label").isin(*labels), coalesce(column_name, lit(""))).alias(
            column_name
        )

    string_columns = restore_empty_string(
        "node_name", "package", "resource"
    ), restore_empty_string("pkg_system", "package")
    adjacency = adjacency.withColumn("relationships", coalesce_empty("relationships"))
    return adjacency.select(
        "node_id", "label", *string_columns, "confidence", "lift", "relationships"
    )
