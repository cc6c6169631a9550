"""Output folders that are published atomically."""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system available to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def qualified_path(self) -> str:
        """Return the absolute path including its scheme, which resolves identically on every executor."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size_in_bytes(self) -> int:
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def touch(self) -> None:
        """Create an empty file at this path if it does not exist."""
        fs, path = self._locate()
        fs.createNewFile(path)

    def is_published(self) -> bool:
        """Return whether the folder is published. Raise ``FileExistsError`` if the path exists without a success marker."""
        if not self.exists():
            return False
        if not (self / _SUCCESS_MARKER).exists():
            raise FileExistsError(f"{self.path} exists, but is not a finished output")
        return True

    def publish(self, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` on a hidden sibling staging folder, then rename that folder to this path.

        If the folder is already published, it is left unchanged and ``write_fn`` is not called. This makes
        publishing idempotent, so an interrupted job can resume without recomputing or overwriting output.
        Requires a single writer at a time and a file system with atomic directory renames.
        """
        if self.is_published():
            logger.info("keeping %s", self.path)
            return
        start_time = time.monotonic()
        fs, path = self._locate()
        staging_dir = (
            Folder(self.spark, fs.makeQualified(path).getParent().toString())
            / f"_draft-{uuid.uuid4().hex}"
        )
        write_fn(staging_dir.path)
        (staging_dir / _SUCCESS_MARKER).touch()
        if not fs.rename(staging_dir._locate()[1], path):
            raise OSError(f"could not rename {staging_dir.path} to {self.path}")
        logger.info("published %s in %.1f s", self.path, time.monotonic() - start_time)

    def table(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the Parquet table in this folder, building and publishing it first if it does not exist."""
        if self.is_published():
            logger.info("keeping %s", self.path)
            return self.spark.read.parquet(self.path)
        df = build_fn()
        self.publish(df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(self.path)


def open_job_folder(
    spark: SparkSession, output_path: str, job_name: str, *options: object
) -> Folder:
    """Return a job's output folder. Raise ``FileExistsError`` if it contains a run started with different ``options``."""
    folder = Folder(spark, output_path)
    options_dir = folder / f"_{job_name}_options"
    options_hash = hashlib.sha256(repr(options).encode()).hexdigest()
    if set(options_dir.names()) - {options_hash}:
        raise FileExistsError(
            f"{output_path} holds a run of {job_name} with other options; choose a new folder"
        )
    (options_dir / options_hash).touch()
    return folder


class TemporaryFolder:
    """A new, uniquely named folder under ``parent``, removed on ``close`` or when the application ends."""

    def __init__(self, parent: Folder):
        self.folder = parent / f"stackmine-{uuid.uuid4().hex}"
        self._system, self._path = self.folder._locate()
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def close(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
