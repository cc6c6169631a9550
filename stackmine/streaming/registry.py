"""Incrementally update the registry snapshot from lookups that may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from stackmine.operators import registry
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize
from stackmine.sources.stores import AppendTable, UpsertTable
from stackmine.sources.tables import SCHEMAS
from stackmine.sources.tables import Tables
from stackmine.streaming.runner import start_stream

_SNAPSHOT_SCHEMA = (
    "pkg_key string, registry_name string, n_release_files bigint, is_valid boolean, "
    "fetched_at timestamp, lookup_id bigint"
)


class RegistryStream:
    """Upserts the latest usable response for each package, and appends unusable responses to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = Folder(spark, output)
        self._snapshot = UpsertTable(
            self._output / "snapshot", _SNAPSHOT_SCHEMA, ["pkg_key"]
        )
        self.quarantine = AppendTable(
            self._output / "quarantine", f"{SCHEMAS['registry_log']}, reason string"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        responses = materialize(registry.parse_registry_responses(batch_df))
        self.quarantine.append(batch_id, registry.get_unusable_responses(responses))
        latest_df = registry.get_latest_responses(responses)
        sort_key = struct(*registry.RESPONSE_ORDER_COLUMNS)
        # Filter the snapshot to this batch's keys first to avoid shuffling the whole table.
        stored_df = self._snapshot.read().join(
            responses.select("pkg_key").distinct(), "pkg_key", "left_semi"
        )
        joined_df = latest_df.join(
            stored_df.select("pkg_key", sort_key.alias("stored")), "pkg_key", "left"
        )
        self._snapshot.upsert(
            batch_id,
            joined_df.where(isnull("stored") | (sort_key > col("stored"))).drop(
                "stored"
            ),
        )

    def start(
        self, registry_log: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(
            registry_log, self._store, self._snapshot, self._output, interval
        )

    def follow(self, tables: Tables, interval: str | None = None) -> StreamingQuery:
        return self.start(tables.stream("registry_log"), interval)

    def read(self) -> DataFrame:
        """Return the snapshot, including the ``fetched_at`` of each package's latest usable response."""
        return self._snapshot.read().drop("lookup_id")
