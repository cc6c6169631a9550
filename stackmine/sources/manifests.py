"""Crawl manifests: headerless CSV files of repository, git ref and path, one manifest per file type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, nullif

from stackmine.operators.joins import union_all
from stackmine.sources.csv_records import read_records, parse_record_fields
from stackmine.sources.folders import Folder

MANIFEST_COLUMNS = ["repo", "git_ref", "file_path"]
# Standard CSV quoting, with leading and trailing whitespace preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A DataFrame of manifest rows, a directory written by ``write_manifests``, or a mapping of CSV path to ``ftype``.
ManifestSource = DataFrame | str | Mapping[str, str]


def write_manifests(df: DataFrame, path: str) -> None:
    """Write manifests as CSV under ``path``, partitioned by ``ftype``."""
    manifest_df = df.select("ftype", *MANIFEST_COLUMNS).fillna("")
    writer = manifest_df.write.partitionBy("ftype").options(
        **_CSV_OPTIONS, quoteAll=True, emptyValue=""
    )
    Folder(df.sparkSession, path).publish(writer.csv)


def _read_manifest_csv(
    spark: SparkSession, path: str, partition_schema: str = ""
) -> DataFrame:
    records = read_records(spark, path, partition_schema).withColumn(
        "record", parse_record_fields(col("record"))
    )
    fields = (
        nullif(get("record", index), lit("")).alias(name)
        for index, name in enumerate(MANIFEST_COLUMNS)
    )
    return records.select(
        monotonically_increasing_id().alias("entry_id"), *fields, *records.columns[1:]
    )


def read_manifest(spark: SparkSession, path: str, ftype: str) -> DataFrame:
    """Read one manifest as ``(entry_id, repo, git_ref, file_path, ftype)``. Empty and missing fields are null.

    A large file is split across tasks, even if it contains multiline fields.
    """
    return _read_manifest_csv(spark, path).withColumn("ftype", lit(ftype))


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read all manifests written by ``write_manifests``, with the same schema as ``read_manifest``."""
    names = [
        name for name in Folder(spark, path).names() if not name.startswith(("_", "."))
    ]
    if not names:
        return read_manifest(spark, path, "")
    if not all(name.startswith("ftype=") for name in names):
        raise ValueError(
            f"{path} has no folder per file type, so each manifest has to be given with its ftype"
        )
    # Spark reads an empty partition value as null.
    return _read_manifest_csv(spark, path, "ftype string").fillna("", ["ftype"])


def manifest_rows(spark: SparkSession, manifests: ManifestSource) -> DataFrame:
    """Return the rows of any ``ManifestSource``, each with a unique ``entry_id``."""
    if isinstance(manifests, Mapping):
        df = union_all(
            read_manifest(spark, path, ftype) for path, ftype in manifests.items()
        )
        return df.withColumn("entry_id", monotonically_increasing_id())
    return read_manifests(spark, manifests) if isinstance(manifests, str) else manifests
