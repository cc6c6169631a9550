"""Read and write a corpus as numbered folders: ``<root>/<ftype>/<file_id>/<standard file name>``.

This layout is an exchange format for tools that need individual files. Reading it costs one request per file,
so a corpus that is read more than once should be stored as a table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    length,
    lit,
    regexp_extract,
    when,
)

from stackmine.functions.text import decode_utf8
from stackmine.sources.folders import Folder
from stackmine.sources.plain_files import list_files, read_files, write_files

FILE_NAMES = {"Dockerfile": "Dockerfile", "Requirements": "requirements.txt"}

_LISTING_PATH = "_listing/paths"


def write_corpus(files: DataFrame, root: str) -> None:
    """Write each ``(file_id, ftype, file_text)`` row as a file, skipping null texts and unsupported types.

    The paths are recorded in a hidden manifest table next to the files, so readers can skip directory listing.
    """
    file_name = coalesce(
        *(when(col("ftype") == ftype, name) for ftype, name in FILE_NAMES.items())
    )
    writable_files = files.where(file_name.isNotNull() & isnotnull("file_text"))
    folder = Folder(files.sparkSession, root)
    write_files(
        writable_files,
        concat_ws("/", "ftype", "file_id", file_name),
        col("file_text"),
        folder,
        _LISTING_PATH,
    )


def _build_paths_from_ids(root: Folder, ids: range | DataFrame) -> DataFrame:
    """Build the candidate paths for ``ids``: under each file type's subfolder if it exists, else directly under ``root``."""
    ids_df = (
        root.spark.range(ids.start, ids.stop, ids.step)
        if isinstance(ids, range)
        else ids.dropna().distinct()
    )
    subfolders = {
        ftype: ftype if (root / ftype).exists() else None for ftype in FILE_NAMES
    }
    paths = (
        concat_ws("/", lit(subfolders[ftype]), "file_id", lit(name))
        for ftype, name in FILE_NAMES.items()
    )
    return ids_df.toDF("file_id").select(explode(array(*paths)).alias("path"))


def _get_candidate_paths(
    root: Folder, ids: range | DataFrame | None, relist: bool
) -> DataFrame:
    if ids is not None:
        return _build_paths_from_ids(root, ids)
    if not relist and (root / _LISTING_PATH).exists():
        return root.spark.read.schema("path string").parquet(
            (root / _LISTING_PATH).path
        )
    return list_files(root, set(FILE_NAMES.values()).__contains__)


def read_corpus(
    spark: SparkSession,
    root: str,
    ids: range | DataFrame | None = None,
    relist: bool = False,
) -> DataFrame:
    """Return ``(file_id, ftype, file_text, n_bytes)`` for each non-empty file in a numbered folder under ``root``.

    Missing ids and files with non-standard names are skipped. Text that is not valid UTF-8 becomes null.

    If ``ids`` is given, as a range or a single-column DataFrame, the ids are distributed across tasks with no
    directory listing. Otherwise the manifest from ``write_corpus`` is used if present. Any other corpus is
    listed, with a single task for all ids of a file type. Set ``relist`` if files were added manually.
    """
    folder = Folder(spark, root)
    files = read_files(folder, _get_candidate_paths(folder, ids, relist))
    n_bytes = length("content").cast("bigint")
    file_id = regexp_extract("path", r"(?:\A|/)(-?[0-9]+)/[^/]+\z", 1).try_cast(
        "bigint"
    )
    ftype = coalesce(
        *(when(col("path").endswith(name), ftype) for ftype, name in FILE_NAMES.items())
    )
    return files.where(file_id.isNotNull() & (n_bytes > 0)).select(
        file_id.alias("file_id"),
        ftype.alias("ftype"),
        decode_utf8(col("content")).alias("file_text"),
        n_bytes.alias("n_bytes"),
    )
