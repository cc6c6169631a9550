"""Retrieve pages from WARC archives using the capture index, reading only the requested records.

Each record is a separate gzip member whose offset and length are stored in the index. Selecting
captures therefore reads no payloads, and fetching a selected capture takes a single range read.
"""

from collections.abc import Iterable
from datetime import datetime
from itertools import groupby
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from stackmine.llm import warc_format
from stackmine.llm.batches import SLICE_SIZE, unique_column_name
from stackmine.operators.joins import max_row_per_key, salted_join
from stackmine.sources.folders import Folder
from stackmine.sources.plain_files import open_root
from stackmine.sources.scratch import materialize, task_count


def latest_captures(index: DataFrame, until: datetime | None = None) -> DataFrame:
    """Return the latest ``capture_index.read_index`` row for each URL, as of ``until`` if given.

    ``until`` is inclusive. Among captures with the same timestamp, the last in index order is returned.
    """
    eligible = index if until is None else index.where(col("captured_at") <= until)
    return max_row_per_key(eligible, ["url_key"], ["position"])


def _read_payload(archive: pa.NativeFile, location: dict) -> bytes:
    try:
        member = archive.read_at(location["length"], location["offset"])
        payloads = [
            record.payload
            for _, _, record in warc_format.read_records(pa.BufferReader(member))
        ]
        if list(map(warc_format.base32_sha1, payloads)) != [location["payload_digest"]]:
            raise ValueError("the record is not the one that was indexed")
    except ValueError as error:
        raise ValueError(
            f"{location['archive']}, from byte {location['offset']}: {error}"
        ) from error
    return payloads[0]


def _iter_payloads(
    archive_dir: str, locations: Iterable[dict | None]
) -> Iterator[bytes | None]:
    """Yield the payload at each location, reusing the open archive and record across consecutive locations."""
    filesystem, base_path = open_root(archive_dir)
    for archive_name, archive_locations in groupby(
        locations, lambda location: location and location["archive"]
    ):
        if archive_name is None:
            yield from archive_locations
            continue
        with filesystem.open_input_file(f"{base_path}/{archive_name}") as archive:
            for location, duplicates in groupby(archive_locations):
                payload = _read_payload(archive, location)
                yield from (payload for _ in duplicates)


def _batch_payloads(payloads: Iterable[bytes | None]) -> Iterator[pa.Array]:
    pending, n_bytes = [], 0
    for payload in payloads:
        pending.append(payload)
        n_bytes += len(payload or b"")
        if n_bytes >= SLICE_SIZE:
            yield pa.array(pending, pa.binary())
            pending, n_bytes = [], 0
    if pending:
        yield pa.array(pending, pa.binary())


def with_payloads(captures: DataFrame, index: DataFrame, archive_dir: str) -> DataFrame:
    """Add a ``payload`` column to ``captures``, which may be any rows of the ``index`` built for ``archive_dir``.

    A revisit gets the payload of its original response, or null if that response is not in the index. Duplicate
    rows and extra columns are preserved, and an existing ``payload`` column is replaced. Payloads are never
    truncated. A digest mismatch with the index fails the job, but corruption in unrequested records has no effect.

    Payloads are never shuffled. Each task reads a contiguous range of the archives sequentially, and the
    revisits of one response can be split across partitions like any other rows.
    """
    spark = captures.sparkSession
    location_column = unique_column_name(captures, "place")
    qualified_dir = Folder(spark, archive_dir).qualified_path()
    is_revisit = col("record_type") == "revisit"

    def read_payloads(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for locations in batches:
            yield from _batch_payloads(
                _iter_payloads(qualified_dir, locations.to_pylist())
            )

    record_location = struct("archive", "offset", "length", "payload_digest")
    responses = index.where(~is_revisit).groupBy(col("record_id").alias("original_id"))
    responses = responses.agg(F.min(record_location).alias(location_column))
    revisits = salted_join(captures.where(is_revisit), responses, "original_id", "left")
    located = materialize(
        captures.where(~is_revisit)
        .withColumn(location_column, record_location)
        .unionByName(revisits)
    )
    sorted_captures = located.repartitionByRange(
        task_count(spark), location_column, "position"
    ).sortWithinPartitions(location_column)
    # Mark the UDF nondeterministic, or Spark would inline it into a downstream filter and read every record twice.
    return sorted_captures.withColumn(
        "payload",
        arrow_udf(read_payloads, "binary").asNondeterministic()(location_column),
    ).drop(location_column)
