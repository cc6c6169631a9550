"""Mine and condense frequent itemsets. ``itemsets`` holds ``(itemset, n_items, freq, support)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from stackmine.operators.baskets import (
    DEFAULT_THRESHOLD,
    SupportThreshold,
    TokenCounts,
    count_pattern_matches,
)
from stackmine.operators.joins import skew_join
from stackmine.operators.pattern_growth import count_itemsets
from stackmine.sources.scratch import task_count

_CANDIDATES_PER_BLOCK = 256


def _with_support(itemset_counts: DataFrame, n_baskets: int) -> DataFrame:
    support = col("freq") / n_baskets
    return itemset_counts.select(
        "itemset", size("itemset").alias("n_items"), "freq", support.alias("support")
    )


def mine_frequent_itemsets(
    baskets: DataFrame, threshold: SupportThreshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Mine all frequent itemsets, with no size limit."""
    token_counts = TokenCounts.of(baskets, threshold)
    return _with_support(
        count_itemsets(baskets, token_counts, in_tasks=True), token_counts.n_baskets
    )


def mine_apriori_itemsets(
    baskets: DataFrame,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    max_length: int | None = None,
) -> DataFrame:
    """Mine frequent itemsets of at most ``max_length`` tokens with a strictly level-wise (Apriori) search."""
    if max_length is not None and max_length < 1:
        raise ValueError("max_length must be at least 1")
    token_counts = TokenCounts.of(baskets, threshold)
    return _with_support(
        count_itemsets(baskets, token_counts, max_length), token_counts.n_baskets
    )


def compute_itemset_support(
    itemsets: DataFrame, baskets: DataFrame, period_col: str
) -> DataFrame:
    """Return ``(itemset, <period_col>, freq, support)`` for each itemset and period, including zero counts.

    ``period_col`` names a low-cardinality column of ``baskets``, such as a calendar month.
    """
    totals = baskets.groupBy(period_col).count()
    all_periods = totals.agg(collect_list(struct(period_col, "count"))).scalar()
    itemset_periods = itemsets.select("itemset", all_periods.alias("periods")).select(
        "itemset", inline("periods")
    )
    match_counts = count_pattern_matches(
        baskets, itemsets.select(col("itemset").alias("pattern")), by=[period_col]
    )
    freq = coalesce("freq", lit(0))
    return itemset_periods.join(
        match_counts.withColumnRenamed("pattern", "itemset"),
        ["itemset", period_col],
        "left",
    ).select(
        "itemset",
        period_col,
        freq.alias("freq"),
        (freq / col("count")).alias("support"),
    )


def generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return ``(itemset, n_items, is_frequent)`` for unions of two frequent itemsets differing only in the last token.

    All single-token itemsets share the empty prefix, which skews the self-join. Each prefix is split into
    bounded-size blocks that are joined separately, so every task's work is proportional to its output.
    """
    prefix = F.slice("itemset", 1, size("itemset") - 1)
    last_token = element_at("itemset", -1)
    suffixes = itemsets.select(prefix.alias("prefix"), last_token.alias("low"))
    block_counts = suffixes.groupBy("prefix").agg(
        ceil(count("*") / _CANDIDATES_PER_BLOCK).alias("n_blocks")
    )
    suffixes = skew_join(suffixes, block_counts, "prefix")
    left = suffixes.select(
        "prefix", "low", pmod(xxhash64("low"), col("n_blocks")).alias("block")
    )
    all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
    right = suffixes.select(
        "prefix", col("low").alias("high"), all_blocks.alias("block")
    )
    pairs = left.repartition(task_count(itemsets.sparkSession), "prefix", "block").join(
        right, ["prefix", "block"]
    )
    union = concat("prefix", array("low", "high"))
    candidates = pairs.where(col("low") < col("high")).select(union.alias("itemset"))
    return candidates.join(
        itemsets.select("itemset", "freq"), "itemset", "left"
    ).select(
        "itemset",
        size("itemset").alias("n_items"),
        col("freq").isNotNull().alias("is_frequent"),
    )


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return ``(itemset, freq, is_maximal)`` for the itemsets that have no superset with the same frequency.

    Support is anti-monotone, so it is enough to compare against supersets with one more token.
    """
    subsets = itemsets.select("itemset", "freq", explode("itemset").alias("token"))
    max_superset_freqs = subsets.groupBy(
        array_remove("itemset", col("token")).alias("itemset")
    ).agg(F.max("freq").alias("superset_freq"))
    joined = itemsets.join(max_superset_freqs, "itemset", "left").withColumn(
        "is_maximal", isnull("superset_freq")
    )
    is_closed = col("is_maximal") | (col("superset_freq") < col("freq"))
    return joined.where(is_closed).select("itemset", "freq", "is_maximal")
