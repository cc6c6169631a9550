"""Prepare baskets for frequent itemset mining.

``baskets`` has ``tokens``, an array that may be null or contain nulls and duplicates. ``itemsets`` has
``itemset``, the sorted distinct tokens of a non-empty basket. Each row is one basket, unless a
``weight`` column gives the number of baskets it represents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_intersect,
    col,
    collect_set,
    element_at,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from stackmine.functions import ColumnOrName
from stackmine.functions.arrays import explode_if_nonempty, filter_map
from stackmine.operators.joins import salted_join, skew_join
from stackmine.operators.lookups import build_map_lookup
from stackmine.sources.scratch import materialize


@dataclass(frozen=True)
class SupportThreshold:
    """A frequent itemset occurs in at least ``min_count`` baskets and at least a ``min_support`` fraction of all."""

    min_count: int = 5
    min_support: float = 0.002

    def __post_init__(self) -> None:
        if self.min_count < 1 or not 0 <= self.min_support <= 1:
            raise ValueError(
                "min_count must be at least 1 and min_support between 0 and 1"
            )

    def count_among(self, n_baskets: int) -> int:
        # In floating point, 0.07 * 100 exceeds 7, which would drop itemsets exactly at the threshold.
        return max(self.min_count, ceil(Fraction(str(self.min_support)) * n_baskets))


DEFAULT_THRESHOLD = SupportThreshold()


def to_itemsets(
    baskets: DataFrame,
    keep_cols: Sequence[ColumnOrName] = (),
    tokens: ColumnOrName = "tokens",
) -> DataFrame:
    """Return ``(*keep_cols, itemset)`` for each basket with at least one non-null token."""
    itemset = sort_array(array_except(tokens, array(lit(None))))
    return baskets.select(*keep_cols, explode_if_nonempty(itemset).alias("itemset"))


def explode_tokens(baskets: DataFrame) -> DataFrame:
    """Return ``(basket_id, token)`` for every non-null token, including duplicates."""
    return baskets.select("basket_id", explode("tokens").alias("token")).where(
        col("token").isNotNull()
    )


def hash_itemset(itemset: ColumnOrName = "itemset") -> Column:
    """Hash an itemset to a compact key. Unlike a generated row id, it is deterministic across task retries."""
    return unhex(sha2(to_json(itemset), 224))


def _weight_column(itemsets: DataFrame) -> Column:
    return (col("weight") if "weight" in itemsets.columns else lit(1)).alias("weight")


def _sum_weights(weighted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return weighted.groupBy(*by, "itemset").agg(F.sum("weight").alias("weight"))


def to_weighted_baskets(itemsets: DataFrame) -> DataFrame:
    """Return ``(itemset, weight)`` for each distinct itemset."""
    return _sum_weights(itemsets.select("itemset", _weight_column(itemsets)))


def count_items(itemsets: DataFrame) -> DataFrame:
    """Return ``(token, freq)``: the number of baskets that contain each token."""
    tokens = itemsets.select(
        explode("itemset").alias("token"), _weight_column(itemsets)
    )
    return tokens.groupBy("token").agg(F.sum("weight").alias("freq"))


def with_total_token(itemsets: DataFrame) -> DataFrame:
    """Append a null sentinel token to every itemset, so that counting the tokens also counts the baskets."""
    return itemsets.withColumn("itemset", array_append("itemset", lit(None)))


@dataclass(frozen=True)
class TokenCounts:
    """Single-pass basket statistics: ``table (token, freq)``, the basket count and the minimum support count."""

    table: DataFrame
    n_baskets: int
    min_count: int

    @classmethod
    def of(
        cls, itemsets: DataFrame, threshold: SupportThreshold = DEFAULT_THRESHOLD
    ) -> TokenCounts:
        counts = materialize(count_items(with_total_token(itemsets)))
        is_total = isnull("token")
        n_baskets = counts.where(is_total).agg(zeroifnull(F.sum("freq"))).first()[0]
        return cls(counts.where(~is_total), n_baskets, threshold.count_among(n_baskets))

    def frequent(self) -> DataFrame:
        return self.table.where(col("freq") >= self.min_count)


def frequent_items(
    itemsets: DataFrame, threshold: SupportThreshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``(token, freq, support, is_frequent)`` for every token."""
    counts = TokenCounts.of(itemsets, threshold)
    freq = col("freq")
    return counts.table.withColumns(
        {"support": freq / counts.n_baskets, "is_frequent": freq >= counts.min_count}
    )


def _restrict_by_join(
    itemsets: DataFrame, vocabulary: DataFrame, by: Sequence[str], item: str
) -> DataFrame:
    keyed = itemsets.select(
        *by, "itemset", hash_itemset().alias("basket"), _weight_column(itemsets)
    )
    tokens = keyed.select(*by, "basket", "weight", explode("itemset").alias("token"))
    restricted = (
        skew_join(tokens, vocabulary, "token")
        .groupBy(*by, "basket")
        .agg(
            sort_array(collect_set(item)).alias("itemset"),
            F.sum("weight").alias("weight"),
        )
    )
    # After the explode, each basket's weight was summed once per matching token.
    return restricted.withColumn("weight", expr("weight div size(itemset)"))


def restrict_to_vocabulary(
    itemsets: DataFrame,
    vocabulary: DataFrame,
    by: Sequence[str] = (),
    item: str = "token",
) -> DataFrame:
    """Filter itemsets to a vocabulary and merge duplicates, returning ``(*by, itemset, weight)``.

    ``vocabulary`` has one row per ``token``, and its ``item`` column replaces the token in the result.
    Empty itemsets are dropped. A small vocabulary, such as one from a relative support threshold, is
    applied as a map-side lookup, so only merged itemsets are shuffled. Larger vocabularies are joined.
    """
    lookup_item = build_map_lookup(vocabulary, "token", item)
    if lookup_item is None:
        return _sum_weights(_restrict_by_join(itemsets, vocabulary, by, item), by)
    itemset = explode_if_nonempty(sort_array(filter_map("itemset", lookup_item)))
    return _sum_weights(
        itemsets.select(*by, itemset.alias("itemset"), _weight_column(itemsets)), by
    )


def to_item_vocabulary(counts: DataFrame) -> DataFrame:
    """Build a vocabulary whose ``item`` is ``struct<freq, token>``, which sorts the rarest tokens first."""
    return counts.select("token", struct("freq", "token").alias("item"))


def prune_baskets(
    baskets: DataFrame, threshold: SupportThreshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``(basket_id, tokens)``: each basket's frequent tokens, in descending order of frequency, then token."""
    # Duplicate rows are counted per input partition, so that no single task has to expand them all again.
    itemsets = to_itemsets(
        baskets, ["basket_id", spark_partition_id().alias("partition")]
    )
    frequent = to_item_vocabulary(
        materialize(TokenCounts.of(itemsets, threshold).frequent())
    )
    pruned = restrict_to_vocabulary(
        itemsets, frequent, by=["basket_id", "partition"], item="item"
    )
    expanded = pruned.withColumn("copy", explode(sequence(lit(1), "weight")))
    return expanded.select("basket_id", reverse("itemset.token").alias("tokens"))


def join_contained_patterns(
    itemsets: DataFrame,
    patterns: DataFrame,
    pattern: str,
    condition: Column | bool = True,
) -> DataFrame:
    """Join each itemset to the rows of ``patterns`` whose non-empty ``pattern`` array it contains.

    A pattern's rarest token is its join key, so it is compared only with itemsets containing that token.
    Restrict the itemsets to the patterns' tokens and materialize them first: they are read three times, and
    each is shuffled once per token. The optional ``condition`` is evaluated before the costlier subset check.
    """
    tokens = patterns.select(pattern, explode(pattern).alias("token"))
    anchors = (
        skew_join(tokens, count_items(itemsets), "token", "left")
        .groupBy(pattern)
        .agg(min_by("token", struct("freq", "token")).alias("anchor"))
    )
    anchored = materialize(skew_join(patterns, anchors, pattern))
    candidates = salted_join(
        itemsets.withColumn("anchor", explode("itemset")),
        anchored,
        "anchor",
        fans_out=True,
    )
    # Two linear scans resolve most candidates without building a hash set.
    has_first, has_last = (
        array_contains("itemset", element_at(pattern, index)) for index in (1, -1)
    )
    has_rest = (size(pattern) <= 2) | (
        size(array_intersect("itemset", pattern)) == size(pattern)
    )
    return candidates.where(lit(condition) & has_first & has_last & has_rest).drop(
        "anchor"
    )


def count_pattern_matches(
    itemsets: DataFrame, patterns: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(pattern, *by, freq)``: the number of baskets containing each pattern, omitting unmatched patterns."""
    vocabulary = materialize(
        patterns.select(explode("pattern").alias("token")).distinct()
    )
    merged = materialize(restrict_to_vocabulary(itemsets, vocabulary, by), spread=True)
    matches = join_contained_patterns(
        merged, patterns.select("pattern").distinct(), "pattern"
    )
    return matches.groupBy("pattern", *by).agg(F.sum("weight").alias("freq"))
