"""Rebuild the association graph from a new crawl and report how it changed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, monotonically_increasing_id, when

from stackmine.functions.urls import last_segment, parent_path
from stackmine.operators import crawl, pairs
from stackmine.operators.baskets import DEFAULT_THRESHOLD, SupportThreshold, to_itemsets
from stackmine.operators.rules import DEFAULT_MIN_CONFIDENCE
from stackmine.plans.association_graph import rules_to_graph
from stackmine.plans.concurrency import run_concurrently
from stackmine.plans.crawl import CorpusStore
from stackmine.plans.extraction import extract_baskets
from stackmine.sources.folders import open_job_folder
from stackmine.sources.manifests import ManifestSource, manifest_rows

_EDGE_KEY_COLUMNS = ["src_system", "src_name", "dst_system", "dst_name"]
_CORPUS_VERSIONS = ("old", "new")


def _versions(store: CorpusStore) -> DataFrame:
    """Return one row per file version, flagged ``is_old`` and ``is_new`` so unchanged files are extracted only once."""
    current_files = store.read()
    merge_action = col("merge_action")
    replaced_files = store.read_first().join(
        current_files.where(merge_action == "updated"), ["ftype", "url"], "left_semi"
    )
    versions = current_files.withColumns(
        {"is_old": merge_action == "kept", "is_new": lit(True)}
    ).unionByName(
        replaced_files.withColumns({"is_old": lit(True), "is_new": lit(False)}),
        allowMissingColumns=True,
    )
    path_columns = {"remote_path": parent_path("url"), "fname": last_segment("url")}
    return versions.withColumns(
        {"file_id": monotonically_increasing_id(), **path_columns}
    )


def recrawl_to_graph(
    manifests: ManifestSource,
    fetch_log: DataFrame,
    build_files: DataFrame,
    output: str,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    base_url: str = crawl.DEFAULT_BASE_URL,
) -> DataFrame:
    """Return every edge mined before or after the crawl, with ``edge_change`` and its old and new confidence and lift.

    Each stage writes a folder under ``output``, and a rerun skips completed stages:

    - ``quarantine``: the incomplete manifest rows
    - ``corpus``: a ``CorpusStore`` of ``build_files`` with the crawl merged in
    - ``versions`` and ``extraction``: the files of the old and new corpora, and their baskets
    - ``old_rules``, ``new_rules`` and ``graph``: the rules of each corpus, and the graph built from the new rules
    """
    output_dir = open_job_folder(
        fetch_log.sparkSession, output, "recrawl", threshold, min_confidence, base_url
    )
    manifest_entries = manifest_rows(output_dir.spark, manifests)
    (output_dir / "quarantine").publish(
        manifest_entries.where(~crawl.is_complete_entry()).write.parquet
    )
    store = CorpusStore(output_dir.spark, (output_dir / "corpus").path)
    store.create(build_files)
    if not store.n_refreshes():
        store.refresh(manifest_entries, fetch_log, base_url)
    file_versions = (output_dir / "versions").table(lambda: _versions(store))
    baskets = extract_baskets(
        file_versions,
        fetch_log,
        (output_dir / "extraction").path,
        keep=[f"is_{version}" for version in _CORPUS_VERSIONS],
    )

    def mine_rules(version: str) -> DataFrame:
        basket_sets = to_itemsets(baskets.where(f"is_{version}"))
        return (output_dir / f"{version}_rules").table(
            lambda: pairs.mine_package_rules(basket_sets, threshold, min_confidence)
        )

    def select_metrics(rules: DataFrame, version: str) -> DataFrame:
        return rules.select(*_EDGE_KEY_COLUMNS, "confidence", "lift").toDF(
            *_EDGE_KEY_COLUMNS, f"{version}_confidence", f"{version}_lift"
        )

    old_rules, new_rules = run_concurrently(
        output_dir.spark,
        *(partial(mine_rules, version) for version in _CORPUS_VERSIONS),
    )
    rules_to_graph(new_rules, output)
    change_type = (
        when(isnull("old_confidence"), "added")
        .when(isnull("new_confidence"), "dropped")
        .otherwise("kept")
    )
    edges = select_metrics(old_rules, "old").join(
        select_metrics(new_rules, "new"), _EDGE_KEY_COLUMNS, "full"
    )
    return edges.select(
        *_EDGE_KEY_COLUMNS,
        change_type.alias("edge_change"),
        *edges.columns[len(_EDGE_KEY_COLUMNS) :],
    )
