"""Join the stream of manifest entries with the stream of fetch responses to find overdue entries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from stackmine.operators import crawl
from stackmine.operators.joins import skew_join
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize
from stackmine.sources.stores import AppendTable, UpsertTable
from stackmine.sources.tables import Tables
from stackmine.streaming.runner import start_stream

_ENTRY_COLUMNS = ["entry_id", "url", "listed_at"]


class FetchMatchStream:
    """Maintains one row per manifest entry with the first successful fetch within its ``deadline``.

    Rows on either side can arrive arbitrarily late, which rules out a watermarked stream-stream
    join. Both sides are persisted as tables instead. An entry is overdue until a match arrives, and
    each micro-batch recomputes only the entries that it can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        deadline: timedelta = timedelta(hours=24),
    ):
        self._output = Folder(spark, output)
        self._deadline = deadline
        self._fetches = AppendTable(
            self._output / "fetches", "url string, fetched_at timestamp"
        )
        schema = "entry_id bigint, url string, listed_at timestamp, first_fetched_at timestamp"
        self._entries = UpsertTable(self._output / "entries", schema, ["entry_id"])

    def _near(
        self,
        stored_df: DataFrame,
        stored_time_col: str,
        new_df: DataFrame,
        new_time_col: str,
    ) -> DataFrame:
        """Return the stored rows that match the new rows by URL and time range. The range filter prunes the scan."""
        min_micros, max_micros = new_df.agg(
            *(unix_micros(agg_fn(new_time_col)) for agg_fn in (F.min, F.max))
        ).first()
        if min_micros is None:
            return stored_df.limit(0)
        margin = self._deadline // timedelta(microseconds=1)
        start = timestamp_micros(lit(min_micros - margin))
        end = timestamp_micros(lit(max_micros + margin))
        in_range_df = stored_df.where(col(stored_time_col).between(start, end))
        return skew_join(
            in_range_df, new_df.select("url").distinct(), "url", "left_semi"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._fetches.append(
            batch_id,
            batch_df.where(isnotnull("fetched_at")).select("url", "fetched_at"),
        )
        new_fetches = self._fetches.read(col("batch") == batch_id)
        affected_entries = self._near(
            self._entries.read(), "listed_at", new_fetches, "fetched_at"
        ).select(*_ENTRY_COLUMNS)
        entries = materialize(
            batch_df.where(isnotnull("entry_id"))
            .select(*_ENTRY_COLUMNS)
            .union(affected_entries)
            .distinct()
        )
        fetches = self._near(self._fetches.read(), "fetched_at", entries, "listed_at")
        self._entries.upsert(
            batch_id, crawl.join_first_fetches(entries, fetches, self._deadline)
        )

    def start(
        self,
        manifests: DataFrame,
        fetch_log: DataFrame,
        interval: str | None = None,
        base_url: str = crawl.DEFAULT_BASE_URL,
    ) -> StreamingQuery:
        """Start the query. Both ``manifests`` and ``fetch_log`` are streaming DataFrames."""
        entries = crawl.build_manifest_urls(manifests, base_url).select(*_ENTRY_COLUMNS)
        fetches = fetch_log.where(
            (col("http_status") == 200) & isnotnull("body")
        ).select("url", "fetched_at")
        events = entries.unionByName(fetches, allowMissingColumns=True)
        return start_stream(events, self._store, self._entries, self._output, interval)

    def follow(self, tables: Tables, interval: str | None = None) -> StreamingQuery:
        return self.start(
            tables.stream("manifest_rows"), tables.stream("fetch_log"), interval
        )

    def read(self) -> DataFrame:
        """Return ``(entry_id, url, first_fetched_at, is_overdue)`` for each manifest entry."""
        return (
            self._entries.read()
            .drop("listed_at")
            .withColumn("is_overdue", isnull("first_fetched_at"))
        )
