"""Incrementally maintain one-to-one association rules as baskets arrive, without re-mining the history.

Every token is counted, but pairs are counted only in short baskets and between tracked tokens. A token
is tracked from the time it becomes frequent until it drops below half the support threshold. When a
token becomes tracked, its pair counts are backfilled once from the stored baskets that contain it. The
few long baskets are stored separately and used only to verify candidate pairs, as in ``operators.pairs``.
The rules are always exact, and a micro-batch writes only the counts that it changes.
"""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from stackmine.operators import pairs
from stackmine.operators.baskets import (
    DEFAULT_THRESHOLD,
    SupportThreshold,
    to_item_vocabulary,
    count_items,
    restrict_to_vocabulary,
    to_itemsets,
    to_weighted_baskets,
    with_total_token,
)
from stackmine.operators.joins import skew_join
from stackmine.operators.rules import DEFAULT_MIN_CONFIDENCE
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize
from stackmine.sources.stores import AppendTable, BatchFolders, UpsertTable, empty_table
from stackmine.sources.tables import Tables
from stackmine.streaming.runner import start_stream

_RULE_SCHEMA = (
    "antecedent string, consequent string, freq bigint, confidence double, lift double"
)


def _get_basket_count(item_counts: DataFrame) -> int:
    """Return the total number of baskets, which is the frequency of the null token that every basket contains."""
    return item_counts.where(isnull("token")).agg(zeroifnull(F.sum("freq"))).first()[0]


def _count_pairs(itemsets: DataFrame, tracked_tokens: DataFrame) -> DataFrame:
    """Return unaggregated ``(src, dst, freq)`` rows for pairs of tracked tokens, with ``src < dst``."""
    return pairs.generate_cooccurrences(
        restrict_to_vocabulary(itemsets, tracked_tokens.select("token")), operator.lt
    ).toDF("src", "dst", "freq")


def _flag_new_pairs(counts: DataFrame, tracked_tokens: DataFrame) -> DataFrame:
    """Filter to pairs of tracked tokens, and set ``is_new`` if either token is newly tracked."""
    for side in ("src", "dst"):
        counts = skew_join(
            counts,
            tracked_tokens.select("token", "is_new").toDF(side, f"{side}_is_new"),
            side,
        )
    return counts.select(
        "src", "dst", "freq", (col("src_is_new") | col("dst_is_new")).alias("is_new")
    )


def _to_bidirectional_pairs(counts: DataFrame, tracked_tokens: DataFrame) -> DataFrame:
    """Return the pair counts in both directions, in the schema that ``pairs.rules_from_counts`` expects."""
    counts = counts.union(counts.select("dst", "src", "freq")).toDF(
        "src", "dst", "weight"
    )
    for side in ("src", "dst"):
        counts = (
            skew_join(
                counts, to_item_vocabulary(tracked_tokens).toDF(side, "item"), side
            )
            .drop(side)
            .withColumnRenamed("item", side)
        )
    return counts


class PairRuleStream:
    """Updates the token counts and pair counts for each micro-batch, then publishes the rules."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        threshold: SupportThreshold = DEFAULT_THRESHOLD,
        min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    ):
        self._output = Folder(spark, output)
        self._threshold = threshold
        self._min_confidence = min_confidence
        self._short, self._long = (
            AppendTable(self._output / name, "itemset array<string>, weight bigint")
            for name in ("baskets", "long_baskets")
        )
        self._items = UpsertTable(
            self._output / "items",
            "token string, freq bigint, tracked_since bigint",
            ["token"],
        )
        self._pairs = UpsertTable(
            self._output / "pairs",
            "src string, dst string, freq bigint",
            ["src", "dst"],
        )
        self._versions = BatchFolders(self._output / "versions")

    def _changed_items(self, new_baskets: DataFrame, batch_id: int) -> DataFrame:
        stored_counts = self._items.read()
        batch_counts = count_items(with_total_token(new_baskets)).withColumn(
            "has_arrived", lit(True)
        )
        all_counts = stored_counts.unionByName(
            materialize(batch_counts), allowMissingColumns=True
        )
        min_count = self._threshold.count_among(_get_basket_count(all_counts))
        freq = F.sum("freq")
        old_tracked_since = F.max("tracked_since")
        batch_id_if_frequent = when(
            isnotnull("token") & (freq >= min_count), lit(batch_id).cast("bigint")
        )
        new_tracked_since = coalesce(
            when(2 * freq >= min_count, old_tracked_since), batch_id_if_frequent
        )
        is_changed = (count("has_arrived") > 0) | ~new_tracked_since.eqNullSafe(
            old_tracked_since
        )
        totals = (
            all_counts.groupBy("token")
            .agg(freq, new_tracked_since, is_changed)
            .toDF(*stored_counts.columns, "is_changed")
        )
        return totals.where("is_changed").drop("is_changed")

    def _changed_pairs(self, tracked_tokens: DataFrame, batch_id: int) -> DataFrame:
        increments = _count_pairs(
            self._short.read(col("batch") == batch_id), tracked_tokens
        )
        newly_tracked = tracked_tokens.where("is_new")
        if self._pairs.numbers() and not newly_tracked.isEmpty():
            history = self._short.read(col("batch") < batch_id)
            backfill_baskets = history.where(
                arrays_overlap(
                    "itemset", newly_tracked.agg(collect_list("token")).scalar()
                )
            )
            increments = increments.union(
                _flag_new_pairs(
                    _count_pairs(backfill_baskets, tracked_tokens), tracked_tokens
                )
                .where("is_new")
                .drop("is_new")
            )
        # Counts stored during a token's earlier tracking period are stale, so overwrite them instead of incrementing.
        valid_counts = (
            _flag_new_pairs(self._pairs.read(), tracked_tokens)
            .where(~col("is_new"))
            .withColumnRenamed("freq", "before")
        )
        changes = (
            increments.groupBy("src", "dst")
            .agg(F.sum("freq").alias("added"))
            .join(valid_counts, ["src", "dst"], "left")
        )
        return changes.select(
            "src", "dst", (zeroifnull("before") + col("added")).alias("freq")
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_baskets = materialize(to_weighted_baskets(to_itemsets(batch_df)))
        self._short.append(batch_id, new_baskets.where(~pairs.is_long_basket()))
        self._long.append(batch_id, new_baskets.where(pairs.is_long_basket()))
        self._items.upsert(batch_id, self._changed_items(new_baskets, batch_id))

        tracked_with_total = materialize(
            self._items.read().where(isnull("token") | isnotnull("tracked_since"))
        )
        tracked_tokens = tracked_with_total.where(isnotnull("token")).withColumn(
            "is_new", col("tracked_since") == batch_id
        )
        self._pairs.upsert(batch_id, self._changed_pairs(tracked_tokens, batch_id))

        min_count = self._threshold.count_among(
            n_baskets := _get_basket_count(tracked_with_total)
        )
        frequent_tokens = tracked_tokens.where(col("freq") >= min_count)
        long_baskets = materialize(
            restrict_to_vocabulary(
                self._long.read(), to_item_vocabulary(frequent_tokens), item="item"
            )
        )
        pair_counts = _to_bidirectional_pairs(self._pairs.read(), frequent_tokens)
        rules = pairs.rules_from_counts(
            pair_counts, long_baskets, n_baskets, min_count, self._min_confidence
        )
        output_df = rules.withColumnsRenamed({"src": "antecedent", "dst": "consequent"})
        self._versions.folder(batch_id).publish(output_df.write.parquet)

    def start(self, baskets: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(
            baskets, self._store, self._versions, self._output, interval
        )

    def follow(self, tables: Tables, interval: str | None = None) -> StreamingQuery:
        return self.start(tables.stream("install_baskets"), interval)

    def read(self) -> DataFrame:
        """Return the rules as of the last committed micro-batch."""
        latest = self._versions.latest()
        spark = self._output.spark
        return (
            spark.read.schema(_RULE_SCHEMA).parquet(latest.path)
            if latest
            else empty_table(spark, _RULE_SCHEMA)
        )
