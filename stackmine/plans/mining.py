"""Mine frequent itemsets and association rules from a basket file or table, and export the results."""

from pyspark.sql import DataFrame, SparkSession

from stackmine.operators import itemsets, rules
from stackmine.operators.baskets import DEFAULT_THRESHOLD, SupportThreshold, to_itemsets
from stackmine.operators.rules import DEFAULT_MIN_CONFIDENCE
from stackmine.sources import basket_files, rule_files
from stackmine.sources.folders import open_job_folder
from stackmine.sources.scratch import materialize


def _load_sets(
    spark: SparkSession, baskets: DataFrame | str, line_format: basket_files.LineFormat
) -> DataFrame:
    if isinstance(baskets, str):
        return materialize(
            to_itemsets(basket_files.read_baskets(spark, baskets, line_format))
        )
    return to_itemsets(baskets)


def mine_rules(
    spark: SparkSession,
    baskets: DataFrame | str,
    output: str,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Mine all frequent itemsets and the rules that meet ``min_confidence``, and return the exported rules.

    ``baskets`` is a DataFrame with a ``tokens`` column or a path to basket text files. The job writes
    ``itemsets``, ``rules_json`` and ``rules_text`` under ``output``.
    """
    output_dir = open_job_folder(spark, output, "mining", threshold, min_confidence)
    frequent_itemsets = (output_dir / "itemsets").table(
        lambda: itemsets.mine_frequent_itemsets(
            _load_sets(spark, baskets, basket_files.TEXT_FORMAT), threshold
        )
    )
    rule_files.write_rules_json(
        rules.generate_all_rules(frequent_itemsets, min_confidence),
        (output_dir / "rules_json").path,
    )
    exported_rules = rule_files.read_rules_json(spark, (output_dir / "rules_json").path)
    rule_files.write_rules_text(exported_rules, (output_dir / "rules_text").path)
    return exported_rules


def mine_short_itemsets(
    spark: SparkSession,
    baskets: DataFrame | str,
    output: str,
    min_support: float = 0.01,
    max_length: int = 3,
) -> DataFrame:
    """Write and return the frequent ``itemsets`` of up to ``max_length`` items, from a DataFrame or basket CSV file."""
    threshold = SupportThreshold(1, min_support)
    return (
        open_job_folder(spark, output, "mining", threshold, max_length) / "itemsets"
    ).table(
        lambda: itemsets.mine_apriori_itemsets(
            _load_sets(spark, baskets, basket_files.CSV_FORMAT), threshold, max_length
        )
    )
