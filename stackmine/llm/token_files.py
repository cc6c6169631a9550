"""Store a tokenized corpus as range-coded blocks of token ids, sorted by document id.

A store is a directory of two Parquet tables, so Spark can write it to any file system:

- ``frames``: one file per shard and one row per batch of complete documents, with their ids, their
  lengths and the ``blocks`` encoded by ``range_coder``. Each frame can be decoded independently.
- ``shards``: one row per shard, with its token count and its global token offset.
"""

import math
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stackmine.llm.batches import iter_slices
from stackmine.llm.range_coder import MAX_BLOCK_IDS, decode_block, encode_block
from stackmine.llm.token_ids import build_ids_column, ids_type
from stackmine.llm.word_encoder import WordEncoder
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize

# Past this limit, shard size grows instead of shard count. At 100 TB, each shard holds 1 GB of text.
MAX_SHARDS = 100_000

_BYTES_PER_ROW = 16
_SAMPLES_PER_SHARD = 64
# Each distinct word is looked up once per slice of this size.
_SLICE_BYTES = 6 << 20
_FRAME_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)
_SHARD_SCHEMA = "shard int, n_ids bigint, shard_start bigint"
# Blocks are already compressed, and rows are large enough that Parquet must check sizes after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

# (document ids, concatenated token ids, token count per document)
_TokenBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _decode_utf8(raw: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, replacing invalid sequences. Arrow validates many times faster than Spark."""
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in raw.to_pylist()],
            pa.large_string(),
        )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: WordEncoder, end_id: int
) -> Iterator[_TokenBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            ids, lengths = encoder.encode(_decode_utf8(batch["text"][row_slice]))
            yield pa.concat_arrays([batch["doc_id"][row_slice]]), np.insert(
                ids, np.cumsum(lengths), end_id
            ), lengths + 1


def _coalesce_batches(
    batches: Iterable[_TokenBatch], min_ids: int
) -> Iterator[_TokenBatch]:
    """Concatenate consecutive batches until they hold at least ``min_ids`` token ids. The last may be smaller."""
    pending = []

    def flush() -> _TokenBatch:
        doc_ids, ids, lengths = zip(*pending, strict=True)
        pending.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)

    for batch in batches:
        pending.append(batch)
        if sum(len(ids) for _, ids, _ in pending) >= min_ids:
            yield flush()
    if pending:
        yield flush()


def _range_partition_docs(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition ``(doc_id, text)`` rows by ascending id, balancing partitions by text size."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    row_bytes = octet_length("text") + _BYTES_PER_ROW
    # Casting ids to double may round them, but this preserves order and can only shift a shard boundary.
    docs = docs.withColumn(
        "key", coalesce(col("doc_id").cast("double"), lit(-math.inf))
    )
    sizes = materialize(docs.select("key", row_bytes.alias("size")))
    n_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    n_shards = min(n_cores * math.ceil(n_bytes / shard_bytes / n_cores), MAX_SHARDS)
    is_sampled = pmod(
        xxhash64("key"), lit(math.ceil(n_bytes / n_shards / _SAMPLES_PER_SHARD))
    ) < col("size")
    sampled_keys = np.sort(
        sizes.where(is_sampled).select("key").distinct().toArrow()["key"].to_numpy()
    )
    split_points = {
        float(chunk[0])
        for chunk in np.array_split(sampled_keys, n_shards)[1:]
        if len(chunk)
    }
    if not split_points:
        return docs.drop("key").repartition(1)
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(split_points), math.inf],
        inputCol="key",
        outputCol="shard",
    )
    sharded_docs = bucketizer.transform(docs).select(
        "doc_id", "text", col("shard").cast("int")
    )
    return sharded_docs.repartitionById(len(split_points) + 1, "shard").drop("shard")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | os.PathLike,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 20 << 20,
    max_block_ids: int = MAX_BLOCK_IDS,
) -> None:
    """Tokenize each document without truncation, append ``end_id``, and publish the store at ``path``.

    ``tokenizer_file`` is a byte-level tokenizer in the ``tokenizers`` JSON format, and document ids
    must be integers. Null or empty text is stored as just ``end_id``. Null ids sort first, rows with
    the same id are ordered by text, and duplicate rows are preserved. The store is published
    atomically, and an existing store is left unchanged.

    As in ``tokenizers``, the literal text of an added token, such as ``<|endoftext|>``, maps to that token.
    A frame is flushed once it fills half a block, so only very long documents need multiple blocks.
    Smaller blocks limit data loss from corruption, but compress worse and are slower per token. Each
    shard holds about ``shard_bytes`` of text, or more if the shard count would exceed ``MAX_SHARDS``.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    worker_cache = spark.sparkContext.broadcast({})

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, so tokenizer threads would only add CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not worker_cache.value:
            worker_cache.value["encoder"] = WordEncoder(tokenizer_json)
        encoder = worker_cache.value["encoder"]
        shard = TaskContext.get().partitionId()
        offset = 0
        vocab_size = max(encoder.vocabulary, end_id + 1)
        for doc_ids, ids, lengths in _coalesce_batches(
            _tokenize_batches(batches, encoder, end_id), max_block_ids // 2
        ):
            chunks = np.array_split(ids, math.ceil(len(ids) / max_block_ids))
            blocks = [encode_block(chunk, vocab_size) for chunk in chunks]
            row = shard, offset, len(ids), doc_ids.to_pylist(), lengths, blocks
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_FRAME_SCHEMA.names, row, strict=True))], _FRAME_SCHEMA
            )
            offset += len(ids)

    def write(staging_path: str) -> None:
        text = coalesce(col(text_column).cast("string"), lit("")).cast("binary")
        rows = docs.select(col(id_column).cast("long"), text).toDF("doc_id", "text")
        sorted_docs = _range_partition_docs(rows, shard_bytes).sortWithinPartitions(
            "doc_id", "text"
        )
        frames = sorted_docs.mapInArrow(encode_frames, from_arrow_schema(_FRAME_SCHEMA))
        frames.write.options(**_PARQUET_OPTIONS).parquet(f"{staging_path}/frames")

        shard_sizes = (
            _read_frames(spark, staging_path)
            .groupBy("shard")
            .agg(F.sum("n_ids").alias("n_ids"))
        )
        shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
        shard_sizes.withColumn("shard_start", shard_start).write.parquet(
            f"{staging_path}/shards"
        )

    Folder(spark, path).publish(write)


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_FRAME_SCHEMA)).parquet(f"{path}/frames")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, token_ids)`` for each document in a store, including its end id.

    ``start`` is the document's global token offset. With ``packed``, ids are returned as little-endian
    32-bit integers in a binary column instead of an array. A corrupt block fails the job rather than
    producing incorrect ids.
    """

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(batch.num_rows)
        ):
            ids = np.concatenate(list(map(decode_block, frame["blocks"])))
            lengths = np.array(frame["lengths"])
            if lengths.sum() != len(ids):
                raise ValueError(
                    f"a frame of shard {frame['shard']} holds {len(ids)} ids, not {lengths.sum()}"
                )
            starts = (
                frame["shard_start"]
                + frame["start_in_shard"]
                + np.cumsum(lengths)
                - lengths
            )
            columns = [
                pa.array(frame["doc_ids"], pa.int64()),
                starts,
                lengths,
                build_ids_column(ids, lengths, packed),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "n_tokens", "token_ids"]
            )

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").drop("n_ids")
    shards = broadcast(shards) if shards.count() <= MAX_SHARDS else shards
    schema = (
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type(packed)}"
    )
    return (
        _read_frames(spark, path)
        .join(shards, "shard")
        .mapInArrow(decode_frames, schema)
    )
