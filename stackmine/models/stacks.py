"""Cluster baskets into typical software stacks, which are candidates for shared base images."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, struct, transform

from stackmine.functions.arrays import collect_sorted
from stackmine.operators.baskets import (
    DEFAULT_THRESHOLD,
    SupportThreshold,
    TokenCounts,
    restrict_to_vocabulary,
)
from stackmine.operators.joins import top_n_per_key
from stackmine.sources.scratch import materialize

_MAX_ITERATIONS = 15


def cluster_stacks(
    itemsets: DataFrame,
    n_clusters: int = 20,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    seed: int = 1,
) -> DataFrame:
    """Run k-means on the baskets' frequent tokens and return ``(itemset, weight, cluster_id)``.

    Identical baskets are first merged into one weighted point. The support threshold bounds the number
    of dimensions regardless of corpus size.
    """
    frequent = materialize(TokenCounts.of(itemsets, threshold).frequent())
    n_tokens = frequent.count()
    points = materialize(restrict_to_vocabulary(itemsets, frequent), spread=True)
    if not n_tokens:
        return points.withColumn("cluster_id", lit(0))
    vectorizer = CountVectorizer(
        inputCol="itemset", outputCol="features", vocabSize=n_tokens
    )
    vectors = vectorizer.fit(points).transform(points)
    kmeans = KMeans(
        k=n_clusters,
        weightCol="weight",
        predictionCol="cluster_id",
        maxIter=_MAX_ITERATIONS,
        seed=seed,
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def describe_clusters(clustered: DataFrame, n_typical: int = 10) -> DataFrame:
    """Return ``(cluster_id, n_baskets, typical)``; ``typical`` lists the most frequent tokens with their share."""

    def with_share(entry: Column) -> Column:
        return struct(
            entry["token"].alias("token"),
            (entry["freq"] / col("n_baskets")).alias("share"),
        )

    sizes = clustered.groupBy("cluster_id").agg(F.sum("weight").alias("n_baskets"))
    tokens = clustered.withColumn("token", explode("itemset"))
    counts = tokens.groupBy("cluster_id", "token").agg(F.sum("weight").alias("freq"))
    top_tokens = top_n_per_key(
        counts, ["cluster_id"], [desc("freq"), "token"], n_typical
    )
    token_lists = top_tokens.groupBy("cluster_id").agg(
        collect_sorted("rank_no", "token", "freq").alias("typical")
    )
    return sizes.join(token_lists, "cluster_id").withColumn(
        "typical", transform("typical", with_share)
    )
