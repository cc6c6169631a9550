"""Queries over crawl data: manifests, responses and the stored corpus."""

from pyspark.sql import DataFrame, SparkSession

from stackmine.functions.urls import file_url
from stackmine.operators import crawl
from stackmine.plans import crawl as jobs
from stackmine.sources import corpus, manifests
from stackmine.sources.scratch import materialize, scratch_path
from stackmine.sources.tables import Tables


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the manifests as CSV, read them back by column position, and flag incomplete rows."""
    path = scratch_path(spark)
    manifests.write_manifests(Tables(spark, data_dir).read("manifest_rows"), path)
    manifest_entries = manifests.read_manifests(spark, path)
    return manifest_entries.select(
        "ftype",
        *manifests.MANIFEST_COLUMNS,
        crawl.is_complete_entry().alias("is_complete")
    )


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files to fetch, each with its ID, URL, remote folder and name."""
    return crawl.build_file_catalog(Tables(spark, data_dir).read("manifest_rows"))


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fetch log into a materialized table with the latest content for each URL."""
    return materialize(
        crawl.get_latest_responses(Tables(spark, data_dir).read("fetch_log"))
    )


def attach_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each file in the stored corpus to its latest fetched content, if any."""
    tables = Tables(spark, data_dir)
    catalog = tables.read("build_files").select(
        "file_id", "ftype", file_url().alias("url")
    )
    return crawl.attach_content(
        catalog, crawl.get_latest_contents(tables.read("fetch_log"))
    )


def crawl_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a file catalog and a stored corpus from the manifests and responses."""
    tables = Tables(spark, data_dir)
    files = jobs.crawl_corpus(
        tables.read("manifest_rows"), tables.read("fetch_log"), scratch_path(spark)
    )
    return files.select(
        "file_id", "ftype", "url", "http_status", "file_text", "outcome"
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as numbered folders and read it back as whole files."""
    root = scratch_path(spark)
    corpus.write_corpus(Tables(spark, data_dir).read("build_files"), root)
    return corpus.read_corpus(spark, root)


def corpus_refresh_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new crawl into the stored corpus, and return each file with its merge action."""
    tables = Tables(spark, data_dir)
    store = jobs.CorpusStore(spark, scratch_path(spark))
    store.create(tables.read("build_files"))
    store.refresh(tables.read("manifest_rows"), tables.read("fetch_log"))
    return store.read()
