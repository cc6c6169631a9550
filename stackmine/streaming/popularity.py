"""Incrementally update weekly package popularity as baskets arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, isnull
from pyspark.sql.streaming import StreamingQuery

from stackmine.functions.dates import utc_week
from stackmine.operators.baskets import to_itemsets, with_total_token
from stackmine.operators.joins import skew_join
from stackmine.sources.folders import Folder
from stackmine.sources.stores import UpsertTable
from stackmine.sources.tables import Tables
from stackmine.streaming.runner import start_stream


class WeeklySupportStream:
    """Counts baskets per week and token in Spark's state store, and upserts the counts that changed.

    There is no watermark, because a basket counts toward its event-time week however late it arrives. The
    table stores counts rather than support ratios, so a late basket updates only the rows of its own tokens.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = Folder(spark, output)
        schema = "week_start date, token string, freq bigint"
        self._counts = UpsertTable(
            self._output / "counts", schema, ["week_start", "token"]
        )

    def _store(self, updated_counts: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_id, updated_counts)

    def start(self, baskets: DataFrame, interval: str | None = None) -> StreamingQuery:
        itemsets = to_itemsets(baskets, [utc_week("logged_at").alias("week_start")])
        tokens = with_total_token(itemsets).select(
            "week_start", explode("itemset").alias("token")
        )
        counts = tokens.groupBy("week_start", "token").agg(count("*").alias("freq"))
        return start_stream(
            counts, self._store, self._counts, self._output, interval, "update"
        )

    def follow(self, tables: Tables, interval: str | None = None) -> StreamingQuery:
        return self.start(tables.stream("install_baskets"), interval)

    def read(self) -> DataFrame:
        """Return ``(week_start, token, freq, support)`` for each week and token."""
        counts = self._counts.read()
        is_total = isnull("token")
        totals = counts.where(is_total).select(
            "week_start", col("freq").alias("n_baskets")
        )
        with_totals = skew_join(counts.where(~is_total), totals, "week_start")
        return with_totals.withColumn("support", col("freq") / col("n_baskets")).drop(
            "n_baskets"
        )
