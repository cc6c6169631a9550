"""Incrementally updated Parquet tables. Each batch is committed atomically as a numbered partition directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize

_SNAPSHOT_MARKER = "_SNAPSHOT"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class BatchFolders:
    """The ``batch=N`` partition directories under a root."""

    root: Folder

    def folder(self, batch_id: int) -> Folder:
        return self.root / f"batch={batch_id}"

    def numbers(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch="))
            for name in self.root.names()
            if name.startswith("batch=")
        )

    def has(self, batch_id: int) -> bool:
        return self.folder(batch_id).is_published()

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def latest(self) -> Folder | None:
        batch_ids = self.numbers()
        return self.folder(batch_ids[-1]) if batch_ids else None


@dataclass(frozen=True)
class AppendTable(BatchFolders):
    """An append-only table. Writes are idempotent per batch ID."""

    schema: str

    def append(self, batch_id: int, df: DataFrame) -> None:
        self.folder(batch_id).publish(df.write.parquet)

    def read(self, batch_filter: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by a predicate on the ``batch`` partition column."""
        if not self.numbers():
            return empty_table(self.root.spark, self.schema)
        df = self.root.spark.read.schema(f"{self.schema}, batch bigint").parquet(
            self.root.path
        )
        return (df if batch_filter is None else df.where(batch_filter)).drop("batch")


@dataclass(frozen=True)
class UpsertTable(BatchFolders):
    """A merge-on-read table with one row per key, where a batch stores only its inserted and updated rows.

    Every ``snapshot_every``-th batch stores a full snapshot instead, and is marked with a ``_SNAPSHOT``
    file. Reads start from the latest snapshot, so earlier batches can be archived.
    """

    schema: str
    keys: Sequence[str]
    snapshot_every: int = 16

    def _live_batches(self) -> list[int]:
        """Return the batch IDs from the latest snapshot onward, or all of them if there is no snapshot."""
        batch_ids = self.numbers()
        snapshot_ids = (
            batch_id
            for batch_id in reversed(batch_ids)
            if (self.folder(batch_id) / _SNAPSHOT_MARKER).exists()
        )
        start_id = next(snapshot_ids, 0)
        return [batch_id for batch_id in batch_ids if batch_id >= start_id]

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert ``changes``, which must have unique keys. Does nothing if the batch is already committed."""

        def write_snapshot(path: str) -> None:
            self._overlay(self.read(), materialize(changes)).write.parquet(path)
            (Folder(self.root.spark, path) / _SNAPSHOT_MARKER).touch()

        is_snapshot_due = len(self._live_batches()) >= self.snapshot_every
        self.folder(batch_id).publish(
            write_snapshot if is_snapshot_due else changes.write.parquet
        )

    def read(self) -> DataFrame:
        live_ids = self._live_batches()
        if not live_ids:
            return empty_table(self.root.spark, self.schema)
        base_df = self.scan(live_ids[:1]).drop("batch")
        if len(live_ids) == 1:
            return base_df
        latest_changes = (
            self.scan(live_ids[1:])
            .groupBy(*self.keys)
            .agg(max_by(struct(*base_df.columns), "batch").alias("row"))
        )
        return self._overlay(base_df, latest_changes.select("row.*"))

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the unmerged rows of the given batches, including the ``batch`` partition column."""
        reader = self.root.spark.read.schema(f"{self.schema}, batch bigint").option(
            "basePath", self.root.path
        )
        return reader.parquet(*(self.folder(batch_id).path for batch_id in batch_ids))

    def _overlay(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = [
            col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in self.keys
        ]
        return (
            base_df.alias("old")
            .join(changes.alias("new"), join_condition, "left_anti")
            .unionByName(changes)
        )
