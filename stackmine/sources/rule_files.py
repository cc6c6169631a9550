"""Association rules as machine-readable JSON lines and as human-readable ``A --> B conf:c`` lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, to_json

from stackmine.sources.folders import Folder

RULE_SCHEMA = "antecedent array<string>, consequent array<string>, freq bigint, support double, confidence double, lift double"


def write_rules_json(rules: DataFrame, path: str) -> None:
    Folder(rules.sparkSession, path).publish(rules.write.json)


def read_rules_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RULE_SCHEMA).json(path, mode="FAILFAST")


def write_rules_text(rules: DataFrame, path: str) -> None:
    """Write one rule per line. Both sides are encoded as JSON arrays, so line breaks in tokens are escaped."""
    line = format_string(
        "%s --> %s conf:%.4f",
        to_json("antecedent"),
        to_json("consequent"),
        "confidence",
    )
    Folder(rules.sparkSession, path).publish(rules.select(line).write.text)
