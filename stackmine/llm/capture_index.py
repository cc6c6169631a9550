"""Build an index of all captures in WARC archives, globally sorted by URL key and timestamp.

Each task that reads an archive emits one CDXJ-style line per capture and sorts the lines into runs.
``run_merge`` merges the runs into shards. One URL's captures may span shards, so hot keys are
distributed too. A small table with one row of offsets per shard makes the numbering global.
"""

import json
from collections.abc import Iterator
from itertools import batched, count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    from_json,
    inline,
    lag,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stackmine.llm import warc
from stackmine.llm.run_merge import (
    CHUNKS_SCHEMA,
    partition_into_shards,
    merge_shards,
    build_sorted_runs,
)
from stackmine.llm.warc_format import surt_key
from stackmine.operators.joins import max_row_per_key, salted_join
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize

_DETAILS_SCHEMA = pa.schema(
    field
    for field in warc.CAPTURE_SCHEMA
    if field.name not in ("captured_at", "payload")
)
_MERGED_TYPE = pa.struct(
    {
        "shard": pa.int32(),
        "position": pa.int64(),
        "capture_no": pa.int64(),
        "line": pa.string(),
    }
)
_LINES_PER_BATCH = 4096


def _format_index_line(capture: dict) -> str:
    """Format a line that sorts by URL key, timestamp and page id. The space delimiter sorts below any key character."""
    page_id = capture["page_id"]
    timestamp = capture["captured_at"].isoformat(timespec="microseconds")
    tiebreaker = "-" if page_id is None else f"{page_id + (1 << 63):016x}"
    details = json.dumps(
        {name: capture[name] for name in _DETAILS_SCHEMA.names}, separators=(",", ":")
    )
    return f"{surt_key(capture['url'])} {timestamp} {tiebreaker} {details}"


def _merge_and_number_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each shard's runs, numbering lines from 0 within the shard and from 1 within each URL key."""
    for shard, lines in merge_shards(batches):
        positions, key_groups = count(), groupby(
            lines, lambda line: line[: line.index(" ")]
        )
        rows = (
            (shard, next(positions), *numbered)
            for _, group in key_groups
            for numbered in enumerate(group, 1)
        )
        for batch_rows in batched(rows, _LINES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _MERGED_TYPE))


def _shard_offsets(captures: DataFrame) -> DataFrame:
    """Count the captures that precede each shard, both in total and for the shard's first URL key."""
    shards = captures.groupBy("shard").agg(
        F.count("*").alias("n_captures"),
        F.min("url_key").alias("first_key"),
        F.max(struct("url_key", "capture_no")).alias("last"),
    )
    shard_window = Window.orderBy("shard")
    shards = shards.withColumn(
        "so_far",
        F.sum("last.capture_no").over(shard_window.partitionBy("last.url_key")),
    )
    continues_previous_key = lag("last.url_key").over(shard_window) == col("first_key")
    return shards.select(
        "shard",
        (F.sum("n_captures").over(shard_window) - col("n_captures")).alias("n_before"),
        when(continues_previous_key, lag("so_far").over(shard_window))
        .otherwise(0)
        .alias("n_of_key_before"),
    )


def write_index(
    spark: SparkSession,
    archives: str,
    path: str,
    run_lines: int = 100_000,
    shard_lines: int = 1_000_000,
) -> None:
    """Index all archives under ``archives`` and publish the result to ``path``, unless it already exists.

    Each task sorts ``run_lines`` captures at a time and merges about ``shard_lines``. Payloads are never shuffled.
    """

    def sort_runs(captures: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        return build_sorted_runs(map(_format_index_line, captures), run_lines)

    def write(staging_path: str) -> None:
        runs = materialize(
            warc.scan_archives(spark, archives, sort_runs, CHUNKS_SCHEMA)
        )
        merged = partition_into_shards(runs, shard_lines).mapInArrow(
            _merge_and_number_lines, from_arrow_schema(pa.schema(_MERGED_TYPE))
        )
        key, timestamp, _, details = (
            split("line", " ", 4)[index] for index in range(4)
        )
        parsed = merged.withColumns(
            {"url_key": key, "captured_at": timestamp.cast("timestamp")}
        )
        parsed = parsed.select(
            "*", inline(array(from_json(details, from_arrow_schema(_DETAILS_SCHEMA))))
        ).drop("line")
        captures = (Folder(spark, staging_path) / "captures").table(lambda: parsed)
        _shard_offsets(captures).write.parquet(f"{staging_path}/shards")

    Folder(spark, path).publish(write)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: ``warc.CAPTURE_SCHEMA`` without the payload, plus ``url_key``, ``position`` and ``capture_no``.

    ``position`` is the 0-based global row number by key and timestamp, and ``capture_no`` is the 1-based row
    number within a key. Ties are broken by page id, nulls first. The files are sorted in this order, so a
    filter on ``url_key`` skips most of them.
    """
    # Safe to broadcast: one small row per shard, and at most ``run_merge.MAX_SHARDS`` shards.
    offsets = broadcast(spark.read.parquet(f"{path}/shards"))
    captures = spark.read.parquet(f"{path}/captures").join(offsets, "shard")
    has_first_key = col("capture_no") == col("position") + 1
    return captures.select(
        "url_key",
        "captured_at",
        (col("position") + col("n_before")).alias("position"),
        (
            col("capture_no") + when(has_first_key, col("n_of_key_before")).otherwise(0)
        ).alias("capture_no"),
        *_DETAILS_SCHEMA.names,
    )


def resolve_revisits(index: DataFrame) -> DataFrame:
    """Join each revisit to its original response to get its ``payload_bytes`` and its page id as ``refers_to``.

    Both are null if the original response is not in the index.
    """
    is_revisit = col("record_type") == "revisit"
    responses = index.where(~is_revisit)
    renames = {"record_id": "original_id", "page_id": "refers_to"}
    originals = responses.select(*renames, "payload_bytes").withColumnsRenamed(renames)
    # Deduplicate on the join key so that a duplicated archive does not fan out the revisits.
    originals = max_row_per_key(originals, ["original_id"], ["refers_to"])
    revisits = salted_join(
        index.where(is_revisit).drop("payload_bytes"), originals, "original_id", "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True)
