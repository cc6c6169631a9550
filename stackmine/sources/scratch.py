"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stackmine.sources.folders import Folder, TemporaryFolder

_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_folder(spark: SparkSession) -> Folder:
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="stackmine-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
        path = context.getCheckpointDir()
    return Folder(spark, path)


@cache
def _get_application_folder(checkpoint_folder: Folder) -> Folder:
    return TemporaryFolder(checkpoint_folder).folder


def _get_parent_folder(spark: SparkSession) -> Folder:
    return _scratch_scope.get() or _get_application_folder(
        _get_checkpoint_folder(spark)
    )


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique folder, not yet created, for temporary data that need not outlive the application."""
    return _get_parent_folder(spark) / uuid.uuid4().hex


def scratch_path(spark: SparkSession) -> str:
    return scratch_folder(spark).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data created inside the block. Streaming jobs use one scope per micro-batch."""
    with closing(TemporaryFolder(_get_checkpoint_folder(spark))) as temp_folder:
        token = _scratch_scope.set(temp_folder.folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a stage that is expensive relative to its input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, spread: bool = False) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike an RDD checkpoint, a Parquet table supports column pruning and gives the planner size
    statistics for choosing between a broadcast and a shuffle join. ``spread`` repartitions the rows into
    many files, for a small table that feeds a stage with high fan-out.
    """
    spark = df.sparkSession
    return _write_and_reload(
        df.repartition(task_count(spark)) if spread else df, scratch_path(spark)
    )


class IterationCheckpoint:
    """Checkpoint for loop state. Each version is written as in ``materialize``, then the previous one is deleted."""

    def __init__(self):
        self._current: TemporaryFolder | None = None

    def write(self, df: DataFrame) -> DataFrame:
        previous, self._current = self._current, TemporaryFolder(
            _get_parent_folder(df.sparkSession)
        )
        checkpointed_df = _write_and_reload(df, (self._current.folder / "rows").path)
        if previous:
            previous.close()
        return checkpointed_df
