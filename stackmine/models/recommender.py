"""Recommend packages that co-occur with those already in a basket."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    log1p,
    sequence,
    sort_array,
)

from stackmine.functions.arrays import collect_sorted, coalesce_empty
from stackmine.models.holdout import N_FOLDS, is_test_basket
from stackmine.operators.baskets import SupportThreshold, count_items, explode_tokens
from stackmine.operators.joins import rank_rows, salted_join, skew_join, top_n_per_key
from stackmine.operators.pairs import mine_confident_pairs
from stackmine.sources.scratch import materialize

_MIN_PAIR_COUNT = SupportThreshold(3, 0)
_MIN_CONFIDENCE = 0.05
# Pseudo-count added to each token's basket count to down-weight rules with low support.
_SMOOTHING = 3


@dataclass(frozen=True)
class Recommender:
    """An item-to-item model: ``affinities (src, dst, weight)``, with ``popularity (token, rank_no)`` as a fallback."""

    affinities: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(cls, itemsets: DataFrame) -> Recommender:
        rules = mine_confident_pairs(itemsets, _MIN_PAIR_COUNT, _MIN_CONFIDENCE)
        # Summing these weights ranks by the probability that at least one of the rules holds (noisy-OR).
        weight = -log1p(-col("freq") / (col("src_freq") + _SMOOTHING))
        affinities = rules.select(
            "src", "dst", weight.cast("decimal(8,6)").alias("weight")
        )
        popularity = rank_rows(count_items(itemsets), [], [desc("freq"), "token"])
        return cls(materialize(affinities), popularity.select("token", "rank_no"))

    def suggest(self, observed: DataFrame, count: int = 5) -> DataFrame:
        """Return ``(basket_id, suggestions)``, ranked best first, for distinct ``(basket_id, token)`` rows."""
        related = salted_join(
            observed.toDF("basket_id", "src"), self.affinities, "src", fans_out=True
        )
        related = related.select("basket_id", col("dst").alias("token"), "weight")
        # For a basket of n tokens, the n + count most popular tokens include at least `count` new ones.
        ranks = explode(sequence(lit(1), col("count") + count)).alias("rank_no")
        popular = skew_join(
            observed.groupBy("basket_id").count().select("basket_id", ranks),
            self.popularity,
            "rank_no",
        )
        scored = (
            related.unionByName(popular, allowMissingColumns=True)
            .groupBy("basket_id", "token")
            .agg(F.sum("weight").alias("score"), F.min("rank_no").alias("popularity"))
            .join(observed, ["basket_id", "token"], "left_anti")
        )
        top_n = top_n_per_key(
            scored,
            ["basket_id"],
            [desc("score"), asc_nulls_last("popularity"), "token"],
            count,
        )
        ranked_tokens = collect_sorted("rank_no", "token")
        return top_n.groupBy("basket_id").agg(
            ranked_tokens["token"].alias("suggestions")
        )


def predict_hidden_tokens(baskets: DataFrame, count: int = 5) -> DataFrame:
    """Hold out and predict one token per test basket, returning ``(basket_id, hidden_token, suggestions)``.

    A basket is the set of distinct tokens across all rows with its id, however they are split or duplicated.
    """
    training = explode_tokens(baskets.where(~is_test_basket())).groupBy("basket_id")
    model = Recommender.fit(
        materialize(training.agg(sort_array(collect_set("token")).alias("itemset")))
    )
    tokens = rank_rows(
        explode_tokens(baskets.where(is_test_basket())).distinct(),
        ["basket_id"],
        ["token"],
    )
    is_hidden = col("rank_no") - 1 == F.abs(expr(f"basket_id div {N_FOLDS}")) % col(
        "group_size"
    )
    tokens = materialize(
        tokens.where(col("group_size") > 1).withColumn("is_hidden", is_hidden)
    )
    hidden = tokens.where("is_hidden").select(
        "basket_id", col("token").alias("hidden_token")
    )
    suggested = model.suggest(
        tokens.where(~col("is_hidden")).select("basket_id", "token"), count
    )
    return hidden.join(suggested, "basket_id", "left").withColumn(
        "suggestions", coalesce_empty("suggestions")
    )
