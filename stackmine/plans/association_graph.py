"""Store mined rules as a graph of package nodes and association edges, and upsert new rules into it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from stackmine.functions.names import PACKAGE_KEY_COLUMNS
from stackmine.operators import graph, pairs
from stackmine.operators.baskets import DEFAULT_THRESHOLD, SupportThreshold
from stackmine.operators.graph import DST_COLUMNS, EDGE_COLUMNS, SRC_COLUMNS
from stackmine.operators.joins import max_row_per_key, skew_join
from stackmine.operators.rules import DEFAULT_MIN_CONFIDENCE
from stackmine.sources.folders import Folder, open_job_folder
from stackmine.sources.scratch import materialize
from stackmine.sources.stores import BatchFolders
from stackmine.sources.tables import SCHEMAS

_METRIC_COLUMNS = ["confidence", "lift"]


@dataclass(frozen=True)
class AssociationGraph:
    """The ``packages`` and ``associations`` tables. ``merge_action`` records each association's last merge outcome."""

    packages: DataFrame
    associations: DataFrame

    @classmethod
    def read(cls, folder: Folder) -> AssociationGraph:
        reader = folder.spark.read
        packages = reader.schema(SCHEMAS["packages"]).parquet(
            (folder / "packages.parquet").path
        )
        schema = f"{SCHEMAS['associations']}, merge_action string"
        return cls(
            packages,
            reader.schema(schema).parquet((folder / "associations.parquet").path),
        )

    def write(self, path: str) -> None:
        """Write both tables in the layout that ``Tables`` expects, then validate the output."""
        folder = Folder(self.packages.sparkSession, path)
        self.packages.write.parquet((folder / "packages.parquet").path)
        self.associations.write.parquet((folder / "associations.parquet").path)
        AssociationGraph.read(folder).check()

    def check(self) -> None:
        """Raise if a package id is duplicated, or if an inserted or updated association references a missing node."""
        upserted = self.associations.where(col("merge_action") != "kept")
        endpoints = upserted.select(
            explode(array("src_id", "dst_id")).alias("package_id"),
            lit(0).alias("n_nodes"),
        )
        id_occurrences = endpoints.union(self.packages.select("package_id", lit(1)))
        violation = (
            id_occurrences.groupBy("package_id")
            .agg(F.sum("n_nodes").alias("n_nodes"))
            .where(col("n_nodes") != 1)
            .first()
        )
        if violation:
            raise ValueError(
                f"package id {violation.package_id} belongs to {violation.n_nodes} nodes"
            )

    def named_edges(self) -> DataFrame:
        """Return ``(src_system, src_name, dst_system, dst_name, confidence, lift)`` for each association."""
        edges = self.associations
        for side in ("src", "dst"):
            edges = skew_join(
                edges,
                self.packages.toDF(f"{side}_id", f"{side}_system", f"{side}_name"),
                f"{side}_id",
            )
        return edges.select(
            "src_system", "src_name", "dst_system", "dst_name", *_METRIC_COLUMNS
        )

    def current_edges(self) -> DataFrame:
        """Return the latest association per ordered pair of distinct packages, with endpoints resolved to package keys."""
        return max_row_per_key(
            graph.resolve_associations(self.packages, self.associations),
            EDGE_COLUMNS,
            ["association_id"],
        )


def _deterministic_id(*columns: str) -> Column:
    """Hash ``columns`` into an id that is stable across reruns."""
    return xxhash64(*columns)


def _distinct_endpoints(
    edges: DataFrame, src_columns: list[str], dst_columns: list[str]
) -> DataFrame:
    return edges.select(*src_columns).union(edges.select(*dst_columns)).distinct()


def _build_new_associations(edges: DataFrame) -> DataFrame:
    association_id = _deterministic_id("src_id", "dst_id").alias("association_id")
    return edges.select(
        association_id,
        "src_id",
        "dst_id",
        *_METRIC_COLUMNS,
        lit("inserted").alias("merge_action"),
    )


def _build_new_nodes(package_names: DataFrame) -> DataFrame:
    return package_names.toDF("pkg_system", "pkg_name").select(
        _deterministic_id("pkg_system", "pkg_name").alias("package_id"), "*"
    )


def rules_to_graph(rules: DataFrame, output: str) -> AssociationGraph:
    """Write rules from ``pairs.mine_package_rules`` as a ``graph`` under ``output``, with one node per name variant.

    ``rules`` is read several times and should be materialized. Raises if ``output`` holds a graph of different rules.
    """
    src_columns = ["src_system", "src_name"]
    dst_columns = ["dst_system", "dst_name"]
    edges = rules.withColumns(
        {
            "src_id": _deterministic_id(*src_columns),
            "dst_id": _deterministic_id(*dst_columns),
        }
    )
    checksum = rules.agg(
        bit_xor(xxhash64(*src_columns, *dst_columns, *_METRIC_COLUMNS))
    ).first()[0]
    folder = (
        open_job_folder(rules.sparkSession, output, "rules_to_graph", checksum)
        / "graph"
    )
    folder.publish(
        AssociationGraph(
            _build_new_nodes(_distinct_endpoints(rules, src_columns, dst_columns)),
            _build_new_associations(edges),
        ).write
    )
    return AssociationGraph.read(folder)


def mine_graph(
    itemsets: DataFrame,
    output: str,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> AssociationGraph:
    """Mine ``itemsets`` and write ``graph_rules`` and ``graph``. Raises if ``output`` was mined with different thresholds."""
    job_folder = open_job_folder(
        itemsets.sparkSession, output, "graph_mining", threshold, min_confidence
    )
    rules = (job_folder / "graph_rules").table(
        lambda: pairs.mine_package_rules(itemsets, threshold, min_confidence)
    )
    return rules_to_graph(rules, output)


def upsert_edges(
    stored_graph: AssociationGraph, mined_edges: DataFrame
) -> AssociationGraph:
    """Upsert edges from ``graph.rules_to_edges``: update the metrics of matches, and insert new edges and missing nodes.

    Existing ids never change, and no stored row is dropped.
    """
    canonical_ids = graph.deduplicate_packages(stored_graph.packages).select(
        *PACKAGE_KEY_COLUMNS, "canonical_id"
    )
    endpoints = materialize(
        _distinct_endpoints(mined_edges, SRC_COLUMNS, DST_COLUMNS)
        .toDF(*PACKAGE_KEY_COLUMNS)
        .join(canonical_ids, PACKAGE_KEY_COLUMNS, "left")
    )
    packages = stored_graph.packages.unionByName(
        _build_new_nodes(
            endpoints.where(isnull("canonical_id")).select(*PACKAGE_KEY_COLUMNS)
        )
    )

    joined = materialize(
        mined_edges.join(
            stored_graph.current_edges().select(*EDGE_COLUMNS, "association_id"),
            EDGE_COLUMNS,
            "left",
        )
    )
    is_new = isnull("association_id")
    node_ids = endpoints.select(
        *PACKAGE_KEY_COLUMNS,
        coalesce("canonical_id", _deterministic_id(*PACKAGE_KEY_COLUMNS)),
    )
    inserts = skew_join(
        skew_join(
            joined.where(is_new), node_ids.toDF(*SRC_COLUMNS, "src_id"), SRC_COLUMNS
        ),
        node_ids.toDF(*DST_COLUMNS, "dst_id"),
        DST_COLUMNS,
    )

    updates = joined.where(~is_new).select(
        "association_id", struct(*_METRIC_COLUMNS).alias("fresh")
    )
    existing = stored_graph.associations.join(updates, "association_id", "left").select(
        "association_id",
        "src_id",
        "dst_id",
        *(coalesce(col("fresh")[name], name).alias(name) for name in _METRIC_COLUMNS),
        when(isnull("fresh"), "kept").otherwise("updated").alias("merge_action"),
    )
    return AssociationGraph(
        packages, existing.unionByName(_build_new_associations(inserts))
    )


class GraphStore:
    """A versioned association graph. Nodes and edges are published atomically, so readers see a consistent snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = BatchFolders(Folder(spark, path))

    def create(self, packages: DataFrame, associations: DataFrame) -> None:
        """Initialize the store. Does nothing if it already exists."""
        initial_graph = AssociationGraph(
            packages, associations.withColumn("merge_action", lit("kept"))
        )
        self._versions.folder(0).publish(initial_graph.write)

    def upsert(self, rules: DataFrame) -> None:
        """Upsert rules from ``pairs.mine_package_rules`` and publish the result as a new version."""
        merged = upsert_edges(self.read(), materialize(graph.rules_to_edges(rules)))
        self._versions.folder(self._versions.next_number()).publish(merged.write)

    def read(self) -> AssociationGraph:
        latest = self._versions.latest()
        if latest is None:
            raise FileNotFoundError(
                f"no graph has been stored in {self._versions.root.path}"
            )
        return AssociationGraph.read(latest)
