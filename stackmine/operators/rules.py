"""Generate, apply and evaluate association rules.

``rules`` has columns ``(antecedent, consequent, freq, support, confidence, lift)``, with both sides sorted.
Input itemsets must be downward closed (every subset is included) and are scanned three times.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bit_count,
    col,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    get,
    getbit,
    lit,
    rint,
    sequence,
    size,
    sort_array,
    try_divide,
)

from stackmine.operators.baskets import (
    DEFAULT_THRESHOLD,
    SupportThreshold,
    join_contained_patterns,
    count_pattern_matches,
    explode_tokens,
    to_itemsets,
)
from stackmine.operators.itemsets import mine_frequent_itemsets
from stackmine.operators.joins import skew_join, top_n_per_key
from stackmine.sources.scratch import materialize

DEFAULT_MIN_CONFIDENCE = 0.7


def _score_and_filter_splits(
    itemsets: DataFrame, splits: DataFrame, min_confidence: float
) -> DataFrame:
    """Score ``splits`` (itemsets with a candidate ``consequent``) and keep those that meet ``min_confidence``."""
    antecedents = itemsets.select("itemset", "freq").toDF(
        "antecedent", "antecedent_freq"
    )
    consequents = antecedents.toDF("consequent", "consequent_freq")
    confident_rules = (
        skew_join(
            splits.withColumn("antecedent", array_except("itemset", "consequent")),
            antecedents,
            "antecedent",
        )
        .withColumn("confidence", col("freq") / col("antecedent_freq"))
        .where(col("confidence") >= min_confidence)
    )
    n_baskets = rint(col("freq") / col("support"))
    lift = col("confidence") * n_baskets / col("consequent_freq")
    return skew_join(confident_rules, consequents, "consequent").select(
        "antecedent", "consequent", "freq", "support", "confidence", lift.alias("lift")
    )


def association_rules(
    itemsets: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """Generate rules with a single-token consequent from frequent itemsets."""
    splits = itemsets.where(size("itemset") > 1).withColumn("token", explode("itemset"))
    return _score_and_filter_splits(
        itemsets, splits.withColumn("consequent", array("token")), min_confidence
    )


def generate_all_rules(
    itemsets: DataFrame,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    min_consequent: int = 1,
) -> DataFrame:
    """Generate rules from every split of a frequent itemset with at least ``min_consequent`` consequent tokens.

    The fan-out is bounded: an itemset has no more splits than subsets, which are all already rows of ``itemsets``.
    """
    max_mask = expr("shiftleft(1L, size(itemset)) - 2")
    subset_masks = itemsets.where(size("itemset") > min_consequent).withColumn(
        "mask", explode(sequence(lit(1), max_mask))
    )
    consequent = F.filter("itemset", lambda _, index: getbit("mask", index) == 1)
    splits = subset_masks.where(bit_count("mask") >= min_consequent).withColumn(
        "consequent", consequent
    )
    return _score_and_filter_splits(itemsets, splits, min_confidence)


def multi_consequent_rules(
    itemsets: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """Generate rules with two or more tokens in the consequent."""
    return generate_all_rules(itemsets, min_confidence, min_consequent=2)


def basket_completions(
    baskets: DataFrame, rules: DataFrame, top_n: int = 3
) -> DataFrame:
    """Recommend up to ``top_n`` missing tokens per basket, returning ``(basket_id, rank_no, token, confidence)``.

    All rows with the same ``basket_id`` are merged into one itemset. Only tokens that appear in a rule are
    collected, so the itemset stays small regardless of how many rows a basket has.
    """
    vocabulary = materialize(
        rules.select(
            explode(concat("antecedent", "consequent")).alias("token")
        ).distinct()
    )
    relevant_tokens = skew_join(explode_tokens(baskets), vocabulary, "token")
    basket_itemsets = materialize(
        relevant_tokens.groupBy("basket_id").agg(collect_set("token").alias("itemset")),
        spread=True,
    )
    predictions = rules.select(
        "antecedent", "confidence", explode("consequent").alias("token")
    )
    matched_rules = join_contained_patterns(
        basket_itemsets,
        predictions,
        "antecedent",
        ~array_contains("itemset", col("token")),
    )
    suggestions = matched_rules.groupBy("basket_id", "token").agg(
        F.max("confidence").alias("confidence")
    )
    top_suggestions = top_n_per_key(
        suggestions, ["basket_id"], [desc("confidence"), "token"], top_n
    )
    return top_suggestions.select("basket_id", "rank_no", "token", "confidence")


def score_rules(rules: DataFrame, basket_itemsets: DataFrame) -> DataFrame:
    """Add the number of baskets that match each rule's antecedent (``n_fired``) and the full rule (``n_correct``)."""
    rules = rules.withColumn("whole", sort_array(concat("antecedent", "consequent")))
    patterns = rules.select(explode(array("antecedent", "whole")).alias("pattern"))
    pattern_counts = materialize(count_pattern_matches(basket_itemsets, patterns))
    for join_key, count_col in (("antecedent", "n_fired"), ("whole", "n_correct")):
        rules = skew_join(
            rules, pattern_counts.toDF(join_key, count_col), join_key, "left"
        )
    return rules.fillna(0, ["n_fired", "n_correct"]).drop("whole")


def rule_holdout_accuracy(
    baskets: DataFrame,
    cutoff: datetime,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules from the baskets logged before ``cutoff`` and measure their confidence on the held-out baskets."""
    is_training = col("logged_at") < lit(cutoff)
    itemsets = materialize(
        mine_frequent_itemsets(to_itemsets(baskets.where(is_training)), threshold)
    )
    rules = materialize(
        association_rules(itemsets, min_confidence).select(
            "antecedent", "consequent", "confidence"
        )
    )
    return score_rules(rules, to_itemsets(baskets.where(~is_training))).select(
        "antecedent",
        get("consequent", 0).alias("consequent"),
        col("confidence").alias("train_confidence"),
        "n_fired",
        "n_correct",
        try_divide("n_correct", "n_fired").alias("test_confidence"),
    )
