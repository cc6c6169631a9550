"""Build a corpus from a crawl, and refresh a stored corpus incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, sha2, when

from stackmine.functions.urls import file_url
from stackmine.operators import crawl
from stackmine.operators.joins import max_row_per_key
from stackmine.sources.corpus import write_corpus
from stackmine.sources.folders import Folder, open_job_folder
from stackmine.sources.manifests import ManifestSource, manifest_rows
from stackmine.sources.stores import UpsertTable

_FILE_KEY_COLUMNS = ["ftype", "url"]


def crawl_corpus(
    manifests: ManifestSource,
    fetch_log: DataFrame,
    output: str,
    base_url: str = crawl.DEFAULT_BASE_URL,
    as_folders: bool = False,
) -> DataFrame:
    """Catalog the files listed in the manifests and save the latest response for each.

    ``manifests`` is a DataFrame, a folder of CSV manifests, or CSV paths with their file types. The job writes
    ``quarantine`` (incomplete rows), ``catalog`` and ``files`` under ``output``. It returns ``files``, which is
    partitioned by file type and sorted by id. With ``as_folders`` it also exports the files to numbered ``folders``.
    """
    job_folder = open_job_folder(fetch_log.sparkSession, output, "crawl", base_url)
    entries = manifest_rows(job_folder.spark, manifests)
    (job_folder / "quarantine").publish(
        entries.where(~crawl.is_complete_entry()).write.parquet
    )
    catalog = (job_folder / "catalog").table(
        lambda: crawl.build_file_catalog(entries, base_url)
    )
    with_content = crawl.attach_content(catalog, crawl.get_latest_contents(fetch_log))
    (job_folder / "files").publish(
        with_content.sortWithinPartitions("ftype", "file_id")
        .write.partitionBy("ftype")
        .parquet
    )
    # Spark reads an empty partition value back as null.
    files = (
        job_folder.spark.read.schema(with_content.schema)
        .parquet((job_folder / "files").path)
        .fillna("", ["ftype"])
    )
    if as_folders:
        write_corpus(files, (job_folder / "folders").path)
    return files


class CorpusStore:
    """A corpus with one row per file type and URL. A refresh writes only the files that changed."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "ftype string, url string, file_text string, saved_at timestamp, merge_action string, refresh bigint"
        self._table = UpsertTable(Folder(spark, path), schema, _FILE_KEY_COLUMNS)

    def _write(self, refresh_number: int, changes: DataFrame) -> None:
        columns = [
            *_FILE_KEY_COLUMNS,
            "file_text",
            "saved_at",
            "merge_action",
            lit(refresh_number).cast("bigint").alias("refresh"),
        ]
        self._table.upsert(refresh_number, changes.select(*columns))

    def create(self, build_files: DataFrame) -> None:
        """Initialize the store with the latest version of each file. Does nothing if it already exists."""
        latest_files = max_row_per_key(
            build_files.withColumn("url", file_url()),
            _FILE_KEY_COLUMNS,
            ["saved_at", "file_id"],
        )
        self._write(0, latest_files.withColumn("merge_action", lit("kept")))

    def refresh(
        self,
        manifests: DataFrame,
        fetch_log: DataFrame,
        base_url: str = crawl.DEFAULT_BASE_URL,
    ) -> None:
        """Insert new files and update those with a newer fetch and changed content. Failed fetches are ignored."""
        fetched = crawl.get_latest_contents(fetch_log).where(
            (col("http_status") == 200) & isnotnull("body_text")
        )
        incoming = (
            crawl.build_file_catalog(manifests, base_url)
            .select(*_FILE_KEY_COLUMNS)
            .join(fetched, "url")
        )
        # Compare content hashes to avoid shuffling the stored file contents.
        stored = self._table.read().select(
            *_FILE_KEY_COLUMNS, "saved_at", sha2("file_text", 256).alias("digest")
        )
        is_newer = col("fetched_at") > col("saved_at")
        is_changed = ~col("digest").eqNullSafe(sha2("body_text", 256))
        merge_action = when(isnull("saved_at"), "inserted").when(
            is_newer & is_changed, "updated"
        )
        changes = incoming.join(stored, _FILE_KEY_COLUMNS, "left").withColumns(
            {
                "merge_action": merge_action,
                "file_text": col("body_text"),
                "saved_at": col("fetched_at"),
            }
        )
        self._write(self._table.next_number(), changes.where(isnotnull("merge_action")))

    def n_refreshes(self) -> int:
        return self._table.next_number() - 1

    def read_first(self) -> DataFrame:
        """Return the initial snapshot as ``(ftype, url, file_text, saved_at)``."""
        return self._table.scan([0]).select(*_FILE_KEY_COLUMNS, "file_text", "saved_at")

    def read(self) -> DataFrame:
        """Return ``(ftype, url, file_text, saved_at, merge_action)``, where ``merge_action`` reflects the last refresh."""
        in_last_refresh = col("refresh") == self.n_refreshes()
        merge_action = when(in_last_refresh, col("merge_action")).otherwise("kept")
        return (
            self._table.read().withColumn("merge_action", merge_action).drop("refresh")
        )
