"""Input tables, read with explicit schemas from a folder of ``<name>.parquet`` files or directories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stackmine.sources.folders import Folder

SCHEMAS = {
    "manifest_rows": "entry_id bigint, ftype string, repo string, git_ref string, file_path string, "
    "listed_at timestamp",
    "fetch_log": "fetch_id bigint, url string, fetched_at timestamp, http_status int, body binary",
    "build_files": "file_id bigint, ftype string, repo string, remote_path string, fname string, "
    "file_text string, saved_at timestamp",
    "install_baskets": "basket_id bigint, tokens array<string>, logged_at timestamp",
    "projects": "project_id bigint, project_path string, lang string, cmd array<string>, out_format string, "
    "only_rules string, submitted_at timestamp",
    "source_files": "project_id bigint, file_path string, source_text string",
    "stdlib_modules": "module_name string",
    "packages": "package_id bigint, pkg_system string, pkg_name string",
    "package_versions": "version_id bigint, package_id bigint, version_label string",
    "resource_links": "version_id bigint, link_type string, resource_name string",
    "associations": "association_id bigint, src_id bigint, dst_id bigint, confidence double, lift double",
    "registry_log": "lookup_id bigint, asked_name string, fetched_at timestamp, http_status int, body string",
}

# Below this many bytes per core, a table is likely to have fewer row groups than there are cores.
_SPREAD_BYTES_PER_CORE = 16 * 1024 * 1024
_STREAM_BYTES_PER_CORE = 512 * 1024 * 1024


@dataclass(frozen=True)
class Tables:
    """Batch and streaming readers for the input tables under one folder."""

    spark: SparkSession
    folder: str

    def _location(self, name: str) -> Folder:
        return Folder(self.spark, self.folder) / f"{name}.parquet"

    def read(self, name: str, optional: str | None = None) -> DataFrame:
        """Read the declared columns plus any ``optional`` ones (a DDL string), which are null if missing."""
        schema = f"{SCHEMAS[name]}, {optional}" if optional else SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(self._location(name).path)

    def read_spread(self, name: str, optional: str | None = None) -> DataFrame:
        """Read a table whose rows are expensive to process, repartitioning it across all cores if it is small.

        A large table already has enough input splits and is not shuffled.
        """
        df = self.read(name, optional)
        n_cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            self._location(name).size_in_bytes() < n_cores * _SPREAD_BYTES_PER_CORE
        )
        return df.repartition(n_cores) if is_small else df

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream. Each file is read once, and a backlog is split across micro-batches."""
        max_batch_bytes = (
            self.spark.sparkContext.defaultParallelism * _STREAM_BYTES_PER_CORE
        )
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # By default Spark skips files over a week older than the newest one seen, but late files must be processed.
        reader = reader.option("maxFileAge", "36500d")
        # Use a glob pattern so that the path can be either a single file or a directory.
        return reader.parquet(self._location(f"{{{name}}}").path)
