"""Mine pairwise association rules, exact even at low support, without enumerating all pairs in long baskets.

During pair counting, an item is a ``struct<freq, token>``, so each pair includes its tokens' frequencies.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    transform,
    zeroifnull,
)

from stackmine.functions.names import (
    is_package_token,
    normalized_token,
    token_name,
    token_system,
)
from stackmine.operators.baskets import (
    DEFAULT_THRESHOLD,
    SupportThreshold,
    TokenCounts,
    to_item_vocabulary,
    hash_itemset,
    count_items,
    restrict_to_vocabulary,
    to_itemsets,
)
from stackmine.operators.joins import salted_join, skew_join, union_all
from stackmine.operators.rules import DEFAULT_MIN_CONFIDENCE
from stackmine.sources.scratch import materialize

# Baskets up to this size generate candidate pairs. Longer baskets are handled by _add_long_basket_counts.
MAX_PROPOSING_SIZE = 64

PairPredicate = Callable[[Column, Column], Column]


def _tokens_differ(src: Column, dst: Column) -> Column:
    return src["token"] != dst["token"]


def _explode_items(weighted_itemsets: DataFrame) -> DataFrame:
    """Explode distinct weighted itemsets into one ``(basket, weight, src)`` row per item."""
    keyed_itemsets = weighted_itemsets.select(
        "itemset", "weight", hash_itemset().alias("basket")
    )
    return keyed_itemsets.select("basket", "weight", explode("itemset").alias("src"))


def find_pairs(weighted_itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight)`` for each occurrence of one of the ``pairs`` in ``weighted_itemsets``.

    Both inputs must be distinct. Itemsets containing ``src`` are probed for ``dst``, so it is
    cheaper to use the rarer item as ``src``.
    """
    occurrences = _explode_items(weighted_itemsets)
    candidates = skew_join(occurrences, pairs.select("src", "dst"), "src")
    basket_items = occurrences.select("basket", col("src").alias("dst"))
    return candidates.join(basket_items, ["basket", "dst"], "left_semi").select(
        "src", "dst", "weight"
    )


def generate_cooccurrences(
    weighted_itemsets: DataFrame, pair_filter: PairPredicate
) -> DataFrame:
    """Return ``(src, dst, weight)`` for items that co-occur in an itemset. Itemsets must be bounded in size."""
    pairs = weighted_itemsets.withColumn("src", explode("itemset")).withColumn(
        "dst", explode("itemset")
    )
    return pairs.where(pair_filter(col("src"), col("dst"))).select(
        "src", "dst", "weight"
    )


def _sum_pair_weights(*dfs: DataFrame) -> DataFrame:
    pairs = union_all(df.select("src", "dst", "weight") for df in dfs)
    return pairs.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _add_long_basket_counts(
    short_counts: DataFrame,
    long_baskets: DataFrame,
    required_count: Column,
    pair_filter: PairPredicate,
) -> DataFrame:
    """Add long-basket counts to all pairs that can still reach the ``required_count`` of their ``src``.

    If an item's count in long baskets is under half its required count, any qualifying pair must also
    occur in short baskets, so only those few candidates are looked up. Any other item is paired with
    every item in its long baskets.
    """
    long_item_counts = materialize(count_items(long_baskets).toDF("src", "in_long"))
    needs_full_expansion = zeroifnull("in_long") * 2 >= required_count
    # Allow a tolerance of one basket so floating-point error in the required count cannot drop a pair.
    can_reach_threshold = col("weight") + zeroifnull("in_long") + 1 > required_count
    candidates = materialize(
        skew_join(short_counts, long_item_counts, "src", "left").where(
            can_reach_threshold
        )
    )
    matched_pairs = find_pairs(
        long_baskets, candidates.where(isnotnull("in_long") & ~needs_full_expansion)
    )

    occurrences = _explode_items(long_baskets)
    items_to_expand = skew_join(
        occurrences, long_item_counts.where(needs_full_expansion), "src", "left_semi"
    )
    expanded_pairs = salted_join(
        occurrences.select("basket", col("src").alias("dst")),
        items_to_expand,
        "basket",
        fans_out=True,
    )
    return _sum_pair_weights(
        candidates,
        matched_pairs,
        expanded_pairs.where(pair_filter(col("src"), col("dst"))),
    )


def _score_pairs(
    counts: DataFrame, n_baskets: int, min_count: int, min_confidence: float
) -> DataFrame:
    freq = col("weight")
    confidence = freq / col("src.freq")
    return counts.where((freq >= min_count) & (confidence >= min_confidence)).select(
        col("src.token").alias("src"),
        col("dst.token").alias("dst"),
        freq.alias("freq"),
        col("src.freq").alias("src_freq"),
        col("dst.freq").alias("dst_freq"),
        (freq / n_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence * n_baskets / col("dst.freq")).alias("lift"),
    )


def _make_confidence_prefilter(
    min_confidence: float, pair_filter: PairPredicate
) -> PairPredicate:
    """Combine ``pair_filter`` with a confidence upper bound: a pair is never more frequent than its consequent."""
    return lambda src, dst: (dst["freq"] / src["freq"] >= min_confidence) & pair_filter(
        src, dst
    )


def is_long_basket() -> Column:
    return size("itemset") > MAX_PROPOSING_SIZE


def rules_from_counts(
    counts: DataFrame,
    long_baskets: DataFrame,
    n_baskets: int,
    min_count: int,
    min_confidence: float,
    pair_filter: PairPredicate = _tokens_differ,
) -> DataFrame:
    """Return the rules that meet ``min_count`` and ``min_confidence``.

    ``counts`` holds ``(src, dst, weight)`` for the item pairs in all baskets except ``long_baskets``.
    A rule is ``(src, dst, freq, src_freq, dst_freq, support, confidence, lift)``, where ``src`` and
    ``dst`` are tokens.
    """
    if not long_baskets.isEmpty():
        required_count = greatest(lit(min_count), col("src.freq") * min_confidence)
        counts = _add_long_basket_counts(
            counts,
            long_baskets,
            required_count,
            _make_confidence_prefilter(min_confidence, pair_filter),
        )
    return _score_pairs(counts, n_baskets, min_count, min_confidence)


def _mine_pair_rules(
    itemsets: DataFrame,
    tokens: TokenCounts,
    min_count: int,
    min_confidence: float,
    pair_filter: PairPredicate,
) -> DataFrame:
    vocabulary = to_item_vocabulary(materialize(tokens.frequent()))
    weighted_itemsets = materialize(
        restrict_to_vocabulary(itemsets, vocabulary, item="item").where(
            size("itemset") > 1
        ),
        spread=True,
    )
    counts = _sum_pair_weights(
        generate_cooccurrences(
            weighted_itemsets.where(~is_long_basket()),
            _make_confidence_prefilter(min_confidence, pair_filter),
        )
    )
    return rules_from_counts(
        counts,
        weighted_itemsets.where(is_long_basket()),
        tokens.n_baskets,
        min_count,
        min_confidence,
        pair_filter,
    )


def mine_confident_pairs(
    itemsets: DataFrame,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    pair_filter: PairPredicate = _tokens_differ,
) -> DataFrame:
    """Mine frequent, high-confidence rules for item pairs that satisfy ``pair_filter``; see ``rules_from_counts``."""
    tokens = TokenCounts.of(itemsets, threshold)
    return _mine_pair_rules(
        itemsets, tokens, tokens.min_count, min_confidence, pair_filter
    )


def mine_package_rules(
    itemsets: DataFrame,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Return the ``mine_confident_pairs`` rules among apt and pip packages, with each side's system and name."""
    rules = mine_confident_pairs(itemsets, threshold, min_confidence)
    for side in ("src", "dst"):
        package_cols = {
            f"{side}_system": token_system(side),
            f"{side}_name": token_name(side),
        }
        rules = rules.where(is_package_token(col(side))).withColumns(package_cols)
    return rules


def mine_system_package_rules(
    baskets: DataFrame,
    min_count: int = 5,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Return ``(pip_key, apt_name, freq, confidence, lift)`` for the apt packages installed with each pip package.

    Only baskets that install from both systems are counted. The threshold is an absolute count, so
    rare pip packages also produce rules.
    """

    def has_multiple_systems(tokens: Column) -> Column:
        return token_system(array_min(tokens)) != token_system(array_max(tokens))

    def is_pip_to_apt(src: Column, dst: Column) -> Column:
        return src["token"].startswith("pip_") & dst["token"].startswith("apt_")

    packages = F.filter(
        transform("tokens", normalized_token), lambda token: token_name(token) != ""
    )
    itemsets = materialize(
        to_itemsets(
            baskets, tokens=flatten(F.filter(array(packages), has_multiple_systems))
        )
    )
    rules = mine_confident_pairs(
        itemsets, SupportThreshold(min_count, 0), min_confidence, is_pip_to_apt
    )
    name_cols = token_name("src").alias("pip_key"), token_name("dst").alias("apt_name")
    return rules.select(*name_cols, "freq", "confidence", "lift")


def find_similar_packages(
    itemsets: DataFrame, min_similarity: float = 0.5, min_baskets: int = 5
) -> DataFrame:
    """Return ``(token_a, token_b, similarity)`` for token pairs whose baskets have a high Jaccard similarity.

    Similarity is bounded above by the confidence from the rarer token to the other, and by the ratio
    of their counts. Pruning on these bounds never drops a similar pair, so the result is exact.
    """

    def is_candidate_pair(src: Column, dst: Column) -> Column:
        return (src < dst) & (src["freq"] / dst["freq"] >= min_similarity)

    tokens = TokenCounts.of(itemsets, SupportThreshold(min_baskets, 0))
    pairs = _mine_pair_rules(
        itemsets,
        tokens,
        ceil(min_baskets * min_similarity),
        min_similarity,
        is_candidate_pair,
    )
    similarity = col("freq") / (col("src_freq") + col("dst_freq") - col("freq"))
    ordered_tokens = least("src", "dst").alias("token_a"), greatest("src", "dst").alias(
        "token_b"
    )
    return pairs.where(similarity >= min_similarity).select(
        *ordered_tokens, similarity.alias("similarity")
    )
