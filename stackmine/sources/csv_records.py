"""Splittable CSV reader that parallelizes large files across tasks and preserves line breaks in quoted fields.

Spark's built-in reader supports only one of the two at a time. This one reads files as lines. Usually each line is
a record. Otherwise, each line's final quote state is computed for both initial states (outside and inside quotes).
Composing these transitions within each split, then across a file's splits, locates the record boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    lag,
    last,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from stackmine.functions.arrays import collect_sorted
from stackmine.functions.text import find_all
from stackmine.sources.scratch import materialize

# A quote opens a quoted field only at the start of the field. A doubled quote is an escaped literal quote.
_QUOTED_TAIL_PATTERN = r'(?:[^"]++|"")*+"[^,\r]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN}|(?!")[^,\r]*+)'
_REMAINING_FIELDS_PATTERN = rf"(?:[,\r]{_FIELD_PATTERN})*+\z"
# An unquoted carriage return also terminates a record. An unclosed quote consumes the rest of the input.
_ANY_FIELD_PATTERN = rf'(?:{_FIELD_PATTERN}|(?s:".*+))'
_RECORD_PATTERN = rf"(?=[^\r]){_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+"
_SPLIT_KEY_COLUMNS = ["_file", "_split"]


def _ends_in_quotes(first_field_pattern: str) -> Column:
    return ~col("value").rlike(rf"\A{first_field_pattern}{_REMAINING_FIELDS_PATTERN}")


def _compose_quote_states(window: WindowSpec) -> Column:
    """Compose the ``_ending`` transitions over ``window`` into ends-in-quotes flags for ``[starts outside, starts inside]``.

    Each row either resets the quote state to a fixed value, preserves it, or toggles it.
    """
    toggle = col("_ending")[0].cast("long")
    n_toggles = zeroifnull(F.sum(toggle).over(window))
    is_reset = col("_ending")[0] == col("_ending")[1]
    n_toggles_before_reset = last(
        when(is_reset, n_toggles - toggle), ignorenulls=True
    ).over(window)
    return array(
        *(
            (n_toggles - coalesce(n_toggles_before_reset, lit(-initial_state))) % 2 == 1
            for initial_state in (0, 1)
        )
    )


def _joined_lines(lines: DataFrame, other_columns: list[str]) -> DataFrame:
    """Merge each group of consecutive lines that starts and ends outside quotes into one row, preserving file order."""
    end_state = col("_ending")
    split_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("_line")
    lines = lines.withColumn(
        "_ending",
        array(_ends_in_quotes(_FIELD_PATTERN), _ends_in_quotes(_QUOTED_TAIL_PATTERN)),
    )
    lines = lines.withColumn("_ending", _compose_quote_states(split_window))
    lines = materialize(
        lines.withColumn(
            "_before", coalesce(lag(end_state).over(split_window), lit([False, True]))
        )
    )

    # For each possible initial quote state of a split, find the line where its last record starts.
    last_starts = array(
        *(
            F.max(when(~col("_before")[initial_state], col("_line")))
            for initial_state in (0, 1)
        )
    )
    splits = lines.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        max_by(end_state, "_line").alias("_ending"), last_starts.alias("_starts")
    )
    file_window = Window.partitionBy("_file").orderBy("_split")
    splits = splits.withColumn("_ending", _compose_quote_states(file_window))
    splits = splits.withColumn(
        "_begins", zeroifnull(lag(end_state[0]).over(file_window).cast("int"))
    )
    last_start = get("_starts", "_begins")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    last_start_position = when(
        last_start.isNotNull(), struct("_split", last_start.alias("_line"))
    )
    splits = splits.select(
        *_SPLIT_KEY_COLUMNS,
        "_begins",
        last(last_start_position, ignorenulls=True)
        .over(preceding_window)
        .alias("_carried"),
    )

    local_start = when(~get("_before", "_begins"), struct("_split", "_line"))
    record_start = coalesce(
        last(local_start, ignorenulls=True).over(split_window), "_carried"
    )
    keyed_lines = (
        lines.join(splits, _SPLIT_KEY_COLUMNS)
        .withColumn("_start", record_start)
        .repartitionByRange("_file", "_start")
    )
    merged_text = array_join(
        collect_sorted("_split", "_line", "value")["value"], "\n"
    ).alias("value")
    merged_lines = keyed_lines.groupBy("_file", "_start", *other_columns).agg(
        merged_text
    )
    return materialize(merged_lines.sortWithinPartitions("_file", "_start"))


def read_records(spark: SparkSession, path: str, folder_columns: str = "") -> DataFrame:
    """Read the raw CSV records at ``path`` as ``record``, plus the partition columns in the DDL string ``folder_columns``.

    Empty lines are skipped. The files are scanned twice, with no shuffle unless a field contains a line feed.
    """
    lines = spark.read.schema(
        ", ".join(filter(None, ["value string", folder_columns]))
    ).text(path, lineSep="\n")
    other_columns = lines.columns[1:]
    if not lines.where(
        col("value").contains('"') & _ends_in_quotes(_FIELD_PATTERN)
    ).isEmpty():
        position_columns = (
            col("_metadata.file_path"),
            col("_metadata.file_block_start"),
            monotonically_increasing_id(),
        )
        lines = _joined_lines(
            lines.withColumns(
                dict(zip([*_SPLIT_KEY_COLUMNS, "_line"], position_columns, strict=True))
            ),
            other_columns,
        )
    return lines.select(
        explode(find_all(col("value"), _RECORD_PATTERN)).alias("record"), *other_columns
    )


def parse_record_fields(record: Column) -> Column:
    """Parse a record into an array of field values. Fields not fully enclosed in quotes are kept verbatim."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(r'\A"(?:[^"]++|"")*+"\z'), unescaped).otherwise(field)

    return transform(
        find_all(concat(lit(","), record), rf",({_ANY_FIELD_PATTERN})", 1), unquote
    )
