"""Queries that mine the basket log. "Frequent" means a count of at least 5 baskets and a support of at least 0.2%."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stackmine.functions.dates import utc_month
from stackmine.operators import baskets, itemsets, pairs, rules
from stackmine.plans import mining as jobs
from stackmine.sources import basket_files, rule_files
from stackmine.sources.scratch import materialize, scratch_path
from stackmine.sources.tables import Tables

HOLDOUT_START = datetime(2024, 3, 1, tzinfo=UTC)


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read_spread("install_baskets")


def _load_basket_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.to_itemsets(_baskets(spark, data_dir))


def _materialize_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(frequent_itemsets(spark, data_dir))


def _export_baskets(
    spark: SparkSession, data_dir: str, line_format: basket_files.LineFormat
) -> str:
    output_dir = scratch_path(spark)
    basket_files.write_baskets(
        _baskets(spark, data_dir),
        f"{output_dir}/lines",
        line_format,
        f"{output_dir}/quarantine",
    )
    return f"{output_dir}/lines"


def basket_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the baskets as space-separated lines and read them back."""
    return basket_files.read_baskets(
        spark,
        _export_baskets(spark, data_dir, basket_files.TEXT_FORMAT),
        basket_files.TEXT_FORMAT,
    )


def basket_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the baskets as variable-length CSV rows and read them back."""
    return basket_files.read_baskets(
        spark,
        _export_baskets(spark, data_dir, basket_files.CSV_FORMAT),
        basket_files.CSV_FORMAT,
    )


def weighted_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct package set with its basket count."""
    return baskets.to_weighted_baskets(_load_basket_sets(spark, data_dir))


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets containing each token and flag the frequent tokens."""
    return baskets.frequent_items(_load_basket_sets(spark, data_dir))


def prune_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every basket without its rare tokens, the rest ordered by popularity."""
    return baskets.prune_baskets(_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the sets of packages, of any size, that are frequently installed together."""
    return itemsets.mine_frequent_itemsets(_load_basket_sets(spark, data_dir))


def apriori_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of up to three packages with at least 1% support from the CSV export of the baskets."""
    return jobs.mine_short_itemsets(
        spark,
        _export_baskets(spark, data_dir, basket_files.CSV_FORMAT),
        scratch_path(spark),
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets with their counts. The counts are exact, although estimates would suffice."""
    return (
        itemsets.mine_frequent_itemsets(_load_basket_sets(spark, data_dir))
        .select("itemset", "freq")
        .toDF("itemset", "est_freq")
    )


def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly support of each frequent itemset to show trends in stack popularity."""
    monthly_baskets = baskets.to_itemsets(
        _baskets(spark, data_dir), [utc_month("logged_at").alias("month_start")]
    )
    return itemsets.compute_itemset_support(
        _materialize_itemsets(spark, data_dir), monthly_baskets, "month_start"
    )


def candidate_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate size k+1 candidates from the frequent k-itemsets and flag those that are also frequent."""
    return itemsets.generate_candidate_itemsets(_materialize_itemsets(spark, data_dir))


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets, flagging the maximal ones."""
    return itemsets.find_closed_itemsets(_materialize_itemsets(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the association rules with a single package as the consequent."""
    return rules.association_rules(_materialize_itemsets(spark, data_dir))


def multi_consequent_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the association rules with two or more packages in the consequent."""
    return rules.multi_consequent_rules(_materialize_itemsets(spark, data_dir))


def mine_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full rule mining pipeline, from baskets to exported itemsets and rules."""
    return jobs.mine_rules(spark, _baskets(spark, data_dir), scratch_path(spark))


def export_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all rules as human-readable text and return the lines."""
    path = scratch_path(spark)
    rule_files.write_rules_text(
        rules.generate_all_rules(_materialize_itemsets(spark, data_dir)), path
    )
    return spark.read.text(path).toDF("rule_text")


def basket_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three packages most likely to be missing from each basket."""
    return rules.basket_completions(
        _baskets(spark, data_dir), materialize(association_rules(spark, data_dir))
    )


def rule_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rules mined from baskets logged before March 2024 on a holdout set of the later baskets."""
    return rules.rule_holdout_accuracy(_baskets(spark, data_dir), HOLDOUT_START)


def system_package_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the apt packages that each pip package requires, with a minimum count of five."""
    return pairs.mine_system_package_rules(_baskets(spark, data_dir))


def approx_similar_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packages that are almost always installed together, including infrequent ones."""
    return pairs.find_similar_packages(
        _load_basket_sets(spark, data_dir)
    ).withColumnRenamed("similarity", "est_similarity")
