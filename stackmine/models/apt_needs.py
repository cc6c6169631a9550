"""Predict from a basket's pip packages which of the most common apt packages it also installs.

The model has two stages. The first target-encodes each pip token as the fraction of its baskets that
install each apt package. The second is a linear regression that combines the estimates of a
basket's tokens. Each stage is fitted in a single pass, and no basket is ever collected into one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    struct,
    when,
)

from stackmine.models.holdout import is_test_basket
from stackmine.operators.baskets import explode_tokens
from stackmine.operators.joins import skew_join
from stackmine.sources.scratch import materialize
from stackmine.sources.stores import empty_table

# Pseudo-count added to each token's basket count, which shrinks estimates for rare tokens toward the prior.
_SMOOTHING = 2.0
_RIDGE_PENALTY = 1e-4
_FEATURES = ["prior", "lowest", "mean", "highest", "agreement"]
_RESULT_SCHEMA = (
    "basket_id bigint, apt_token string, is_installed boolean, probability double"
)


def _is_system_token(system: str) -> Column:
    return col("token").startswith(f"{system}_")


def _join_label_counts(
    pip_rows: DataFrame, counts: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Repeat each row per label ``apt_token``, adding the token's ``n_baskets`` and the label's ``hits`` among them."""
    labels = (
        struct(lit(token).alias("apt_token"), lit(prior).alias("prior"))
        for token, prior in priors.items()
    )
    rows = skew_join(pip_rows, counts, "token", "left").select(
        "*", inline(array(*labels))
    )
    return rows.withColumn("hits", col("hits")[col("apt_token")]).fillna(
        0, ["hits", "n_baskets"]
    )


def _build_features(label_counts: DataFrame, *keep_cols: str) -> DataFrame:
    """Aggregate the smoothed per-token label rates into one feature vector per basket and label."""
    rate = (col("hits") + _SMOOTHING * col("prior")) / (col("n_baskets") + _SMOOTHING)
    # Integer sums do not depend on row order, so identical baskets get identical features.
    mean = F.sum(floor(rate * 1e6)) / F.count("*") / 1e6
    summary = label_counts.groupBy("basket_id", "apt_token", "prior", *keep_cols).agg(
        F.min(rate).alias("lowest"), mean.alias("mean"), F.max(rate).alias("highest")
    )
    summary = summary.withColumn("agreement", col("mean") * col("highest"))
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(summary)


@dataclass(frozen=True)
class AptNeedsModel:
    """Fitted model. ``priors`` maps each label to its base rate; ``counts`` holds ``(token, n_baskets, hits)``."""

    priors: dict[str, float]
    counts: DataFrame
    regression: LinearRegressionModel

    @classmethod
    def fit(cls, pip_rows: DataFrame, priors: dict[str, float]) -> AptNeedsModel:
        """Fit on distinct ``(basket_id, token)`` rows whose ``installed`` column lists the basket's labels."""
        hits_per_label = array(
            *(count_if(array_contains("installed", label)) for label in priors)
        )
        hits = map_from_arrays(lit(list(priors)), hits_per_label)
        counts = materialize(
            pip_rows.groupBy("token").agg(
                F.count("*").alias("n_baskets"), hits.alias("hits")
            )
        )

        label = array_contains("installed", col("apt_token")).cast("double")
        labeled = _join_label_counts(pip_rows, counts, priors).withColumn(
            "label", label
        )
        # Exclude each basket from its own counts to avoid target leakage and match what unseen baskets get.
        leave_one_out = labeled.withColumns(
            {"hits": col("hits") - label, "n_baskets": col("n_baskets") - 1}
        )
        examples = materialize(
            _build_features(leave_one_out, "label").select("features", "label")
        )
        return cls(
            priors,
            counts,
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples),
        )

    def predict(self, pip_rows: DataFrame) -> DataFrame:
        """Return ``(basket_id, apt_token, probability)`` for distinct ``(basket_id, token)`` rows."""
        predicted = self.regression.transform(
            _build_features(_join_label_counts(pip_rows, self.counts, self.priors))
        )
        probability = least(greatest("prediction", lit(0.0)), lit(1.0))
        return predicted.select(
            "basket_id", "apt_token", probability.alias("probability")
        )


def predict_held_out(baskets: DataFrame, n_labels: int = 10) -> DataFrame:
    """Return ``(basket_id, apt_token, is_installed, probability)`` for the test baskets that use both apt and pip."""
    rows = (
        explode_tokens(baskets)
        .where(_is_system_token("apt") | _is_system_token("pip"))
        .distinct()
    )
    mixed = rows.groupBy("basket_id").agg(
        (bool_or(_is_system_token("apt")) & bool_or(_is_system_token("pip"))).alias(
            "is_mixed"
        )
    )
    rows = materialize(
        skew_join(rows, mixed.where("is_mixed"), "basket_id", "left_semi")
    )

    training = rows.where(~is_test_basket() & _is_system_token("apt"))
    top_labels = (
        training.groupBy("token").count().orderBy(desc("count"), "token").take(n_labels)
    )
    if not top_labels:
        return empty_table(baskets.sparkSession, _RESULT_SCHEMA)
    n_training = training.select("basket_id").distinct().count()
    priors = {token: count / n_training for token, count in top_labels}

    label = when(col("token").isin(*priors), col("token"))
    installed = rows.groupBy("basket_id").agg(collect_list(label).alias("installed"))
    pip_rows = rows.where(_is_system_token("pip"))
    model = AptNeedsModel.fit(
        skew_join(pip_rows.where(~is_test_basket()), installed, "basket_id"), priors
    )

    predicted = model.predict(pip_rows.where(is_test_basket())).join(
        installed, "basket_id"
    )
    is_installed = array_contains("installed", col("apt_token"))
    return predicted.select(
        "basket_id", "apt_token", is_installed.alias("is_installed"), "probability"
    )
