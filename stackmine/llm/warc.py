"""Write web pages to WARC archives with deduplicated payloads, and read archives into a DataFrame.

Archives are standard ``.warc.gz`` files. Tasks stream them record by record, so they can be any
size, and they can be stored on any file system that PyArrow supports.
"""

import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    lit,
    sha1,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stackmine.llm import warc_format
from stackmine.llm.batches import SLICE_SIZE, clean_text, iter_slices
from stackmine.operators.joins import max_row_per_key, salted_join, union_all
from stackmine.operators.key_filters import build_bloom_filter
from stackmine.sources.folders import Folder
from stackmine.sources.plain_files import list_files, open_root
from stackmine.sources.scratch import materialize, task_count

ARCHIVE_SUFFIX = ".warc.gz"
# Fields that ``scan_archives`` extracts from each response and revisit record.
CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)

_EPOCH = datetime(1970, 1, 1)
_PAGE_COLUMNS = ["page_id", "micros", "url"]
_BUFFER_BYTES = 1 << 20


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_warc_date(page: dict) -> str:
    return f"{(_EPOCH + timedelta(microseconds=page['micros'])).isoformat()}Z"


def _encode_page(page: dict, location: tuple[str, int]) -> bytes:
    """Encode a page as a WARC record. Responses eligible for deduplication get an id that revisits can recompute."""

    def make_response_id(response: dict) -> str:
        return _record_id(*map(response.get, _PAGE_COLUMNS), page["content"])

    original = page["original"]
    base_id = make_response_id(page)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": (
            _record_id(base_id, location)
            if original or not page["content"]
            else base_id
        ),
        "WARC-Date": _format_warc_date(page),
        "WARC-Target-URI": warc_format.encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_response_id(original),
            "WARC-Refers-To-Target-URI": warc_format.encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original),
        }
    return warc_format.encode_record(
        fields,
        warc_format.build_http_header(page["payload_bytes"]) + (page["payload"] or b""),
    )


def _write_archive(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    (fs, base_path), task_context = open_root(folder), TaskContext.get()
    # Attempts of a task can run concurrently, so each writes to its own temporary file and then renames it.
    name = f"part-{task_context.partitionId():06}{ARCHIVE_SUFFIX}"
    temp_path = f"{base_path}/_attempt-{task_context.taskAttemptId()}"
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder, name),
        "WARC-Date": _format_warc_date(first_page),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    fs.create_dir(base_path)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        stream.write(
            warc_format.encode_record(
                warcinfo_fields,
                b"software: stackmine\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for index, page in enumerate(chain([first_page], pages)):
            stream.write(_encode_page(page, (name, index)))
    fs.move(temp_path, f"{base_path}/{name}")
    yield pa.record_batch({"archive": [name]})


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Keep the payload on one page per ``content`` hash, and set that page as the ``original`` of its duplicates."""
    n_bytes = F.length("payload").cast("long")
    content_hash = col("content")
    # SHA-1 is not collision-resistant, so it is only used as the checksum that the WARC format expects.
    pages = pages.withColumns(
        {"payload_bytes": n_bytes, "sha1": unhex(sha1("payload"))}
    )
    dedup_key = when(n_bytes >= min_revisit_bytes, unhex(sha2("payload", 256)))
    # Wrap the digest in a generator so it is computed once, however many times a filter references it.
    pages = pages.withColumn("content", explode_outer(array(dedup_key)))
    metadata = materialize(pages.drop("payload")).where(content_hash.isNotNull())
    groups = metadata.groupBy("content").agg(
        F.max(struct(*_PAGE_COLUMNS)).alias("original"), count("*").alias("n_pages")
    )
    originals = materialize(groups.where(col("n_pages") > 1).drop("n_pages"))

    maybe_duplicate = build_bloom_filter(originals.select("content"))(content_hash)
    responses = materialize(
        max_row_per_key(pages.where(maybe_duplicate), ["content"], _PAGE_COLUMNS)
    )
    revisits = materialize(
        metadata.where(maybe_duplicate).exceptAll(responses.select(metadata.columns))
    )
    return union_all(
        [
            pages.where(~maybe_duplicate),
            responses,
            salted_join(revisits, originals, "content"),
        ],
        pad=True,
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    time_column: str | None = None,
) -> None:
    """Publish a directory of archives at ``path`` with one record per row of ``pages``, unless it already exists.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest integer id
    becomes the response, and the rest become revisits. Ties are broken by latest timestamp, then greatest URL.
    Among fully duplicate rows, exactly one becomes the response. Unique payloads are not shuffled, apart from
    Bloom filter false positives.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and null ids sort lowest.
    Missing timestamps default to the Unix epoch. Each page is written as a single record, regardless of size.
    """
    micros = (
        unix_micros(col(time_column).cast("timestamp"))
        if time_column
        else lit(None).cast("long")
    )
    columns = (
        col(id_column).cast("long"),
        zeroifnull(micros),
        clean_text(url_column),
        clean_text(html_column),
    )
    rows = (
        pages.select(*columns)
        .toDF(*_PAGE_COLUMNS, "payload")
        .withColumn("payload", col("payload").cast("binary"))
    )

    def write(staging_path: str) -> None:
        archives = _deduplicate_payloads(rows, min_revisit_bytes).mapInArrow(
            partial(_write_archive, staging_path), "archive string"
        )
        archives.write.format("noop").mode("append").save()

    Folder(pages.sparkSession, path).publish(write)


def _parse_capture(record: warc_format.Record) -> dict:
    get_field = record.fields.get
    if get_field("warc-type") == "response":
        payload = record.payload
        digest = warc_format.base32_sha1(payload)
        n_bytes = len(payload)
    else:
        algorithm, _, declared_digest = get_field("warc-payload-digest", "").partition(
            ":"
        )
        payload = None
        digest = declared_digest if algorithm == "sha1" else None
        n_bytes = None
    page_id = get_field("warc-page-id", "")
    url = get_field("warc-target-uri", "")
    timestamp = datetime.fromisoformat(get_field("warc-date", ""))
    return {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        # WARC 1.0 wraps URIs in angle brackets.
        "url": url[1:-1] if url.startswith("<") and url.endswith(">") else url,
        "captured_at": (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        ),
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "original_id": get_field("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": n_bytes,
        "payload": payload,
    }


def _read_archive(folder: str, archive: str) -> Iterator[dict]:
    fs, base_path = open_root(folder)
    with fs.open_input_stream(
        f"{base_path}/{archive}", compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        try:
            for offset, length, record in warc_format.read_records(stream):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    yield _parse_capture(record) | {
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                    }
        except ValueError as error:
            raise ValueError(f"{archive}: {error}") from error


def scan_archives(
    spark: SparkSession,
    path: str,
    process: Callable[[Iterator[dict]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Recursively list archives under ``path`` and apply ``process`` to each partition's ``CAPTURE_SCHEMA`` records."""
    root = Folder(spark, path)
    folder = root.qualified_path()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (name for batch in batches for name in batch["path"].to_pylist())
        return process(
            capture for name in names for capture in _read_archive(folder, name)
        )

    archives = list_files(root, lambda name: name.endswith(ARCHIVE_SUFFIX))
    return archives.repartition(task_count(spark)).mapInArrow(
        scan_partition, from_arrow_schema(schema)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records under ``path`` as ``CAPTURE_SCHEMA`` rows, skipping other record types.

    Responses include their ``payload``, from which the digest and length are computed. Revisits include
    their declared digest and the ``original_id`` of the response they refer to. Archives written by other
    tools are supported. A corrupt archive fails the job.
    """

    def batch_captures(captures: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        pending, n_bytes = [], 0
        for capture in captures:
            pending.append(capture)
            n_bytes += capture["length"] + (capture["payload_bytes"] or 0)
            if n_bytes >= SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(pending, CAPTURE_SCHEMA)
                pending, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pending, CAPTURE_SCHEMA)

    return scan_archives(spark, path, batch_captures, CAPTURE_SCHEMA)
