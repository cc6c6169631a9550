"""Read and write baskets as text files, one basket per line: the id followed by the tokens."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    concat,
    get,
    length,
    lit,
    raise_error,
    replace,
    substring,
    transform,
    when,
)

from stackmine.functions.arrays import drop_first, explode_if_nonempty
from stackmine.functions.text import find_all, split_blanks
from stackmine.sources.folders import Folder


@dataclass(frozen=True)
class LineFormat:
    """Line serialization and parsing functions. ``forbidden`` matches the characters not allowed in a token."""

    join: Callable[[Column], Column]
    split: Callable[[Column], Column]
    forbidden: str


def _join_csv(fields: Column) -> Column:
    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.contains(",") | field.contains('"'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",")


def _split_csv(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform(find_all(line, r'"(?:[^"]++|"")*+"|[^,]++'), unquote)


TEXT_FORMAT = LineFormat(
    lambda fields: array_join(fields, " "), split_blanks, forbidden=r"[ \t\r\n]"
)
# Spark's CSV source requires a fixed column count, so these variable-length rows are written and read as text.
CSV_FORMAT = LineFormat(_join_csv, _split_csv, forbidden=r"[\r\n]")


def write_baskets(
    baskets: DataFrame,
    path: str,
    line_format: LineFormat = TEXT_FORMAT,
    quarantine: str | None = None,
) -> None:
    """Write ``(basket_id, tokens)`` rows, dropping null or empty tokens and empty baskets.

    Baskets with forbidden characters go to the ``quarantine`` table, or raise an error if none is given.
    """
    spark = baskets.sparkSession
    cleaned_baskets = baskets.select(
        "basket_id",
        explode_if_nonempty(F.filter("tokens", lambda token: token != "")).alias(
            "tokens"
        ),
    )
    has_forbidden_chars = array_join("tokens", "").rlike(line_format.forbidden)
    basket_id = col("basket_id").cast("string")
    line = line_format.join(array_prepend("tokens", basket_id))
    if quarantine:
        Folder(spark, quarantine).publish(
            cleaned_baskets.where(has_forbidden_chars).write.parquet
        )
        lines = cleaned_baskets.where(~has_forbidden_chars).select(line)
    else:
        error_expr = raise_error(
            concat(
                lit("a token cannot be written in this format, in basket "), basket_id
            )
        )
        lines = cleaned_baskets.select(
            when(has_forbidden_chars, error_expr).otherwise(line)
        )
    Folder(spark, path).publish(lines.write.text)


def read_baskets(
    spark: SparkSession, path: str, line_format: LineFormat = TEXT_FORMAT
) -> DataFrame:
    """Return ``(basket_id, tokens, line_text)`` for each non-blank line. Non-numeric ids become null."""
    lines = spark.read.text(path).toDF("line_text")
    parsed_lines = lines.withColumn(
        "fields", explode_if_nonempty(line_format.split(col("line_text")))
    )
    basket_id = get("fields", 0).try_cast("bigint")
    return parsed_lines.select(
        basket_id.alias("basket_id"),
        drop_first("fields", lit(1)).alias("tokens"),
        "line_text",
    )
