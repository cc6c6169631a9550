"""Group near-duplicate documents using SimHash fingerprints of their word shingles."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lower,
    lpad,
    row_number,
    struct,
    xxhash64,
)

from stackmine.llm.batches import (
    add_columns,
    clean_text,
    to_utf8_bytes,
    iter_text_chunks,
)
from stackmine.llm.bloom import build_membership_filter
from stackmine.llm.linkage import assign_component_ids
from stackmine.llm.pivot_tables import MAX_CELL_SIZE, link_similar_fingerprints
from stackmine.operators.joins import salted_join
from stackmine.sources.scratch import materialize

SHINGLE_WORDS = 3
DEFAULT_MAX_DISTANCE = 2

_HASH_SEED = 42
# Bits are summed eight at a time in the byte lanes of a uint64, and each lane overflows above 255.
_HASHES_PER_SUM = 255


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of a text in bounded-size chunks."""
    words, has_shingle = [], False
    for chunk in iter_text_chunks(text):
        words += chunk.lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
            )
            words, has_shingle = words[len(words) - shingle_words + 1 :], True
    if words and not has_shingle:
        yield iter([b" ".join(words)])


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed 64-bit integer. A bit is set if more than half of the shingles' XXH64s set it.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle
    is counted. A text shorter than one shingle is treated as a single shingle, and one with no words returns zero.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(bits, np.arange(0, len(bits), _HASHES_PER_SUM))
        bit_counts += sums.view(np.uint8).sum(axis=0, dtype=np.int64)
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _assign_components(
    docs: DataFrame,
    row_id: Column,
    text_column: str,
    shingle_words: int,
    max_distance: int,
    max_cell_size: int,
) -> DataFrame:
    """Return ``(node, id, component_id)`` for each row, where ``node`` is the fingerprint and ``id`` is ``row_id``."""

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [[compute_simhash(text, shingle_words) for text in to_utf8_bytes(texts)]]

    rows = docs.select(row_id.alias("id"), col(text_column).alias("text"))
    fingerprints = materialize(
        add_columns(
            rows, clean_text("text"), lambda: fingerprint_batch, "node bigint"
        ).drop("text")
    )
    # Deduplicate by fingerprint first, so exact duplicates add no cost to the similarity search.
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("first_id")))
    components = assign_component_ids(
        nodes, link_similar_fingerprints(nodes, max_distance, max_cell_size)
    )
    node_components = nodes.join(components, "node", "left").select(
        "node", coalesce("component_id", "first_id")
    )
    return salted_join(
        fingerprints, node_components.toDF("node", "component_id"), "node"
    )


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return ``(id, fingerprint, component_id, kept)`` for each input row, with the fingerprint as 16 hex digits.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null. Null and empty
    texts have fingerprint zero and are linked like any other. Duplicate rows get identical results.
    Texts are never truncated. The search is exact: ``max_cell_size`` only controls how the work is partitioned.
    """
    return _assign_components(
        docs, col(id_column), text_column, shingle_words, max_distance, max_cell_size
    ).select(
        col("id").alias(id_column),
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, the one with the smallest id, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. A Bloom filter lets rows that are
    definitely unaffected bypass the shuffle.
    """
    doc_id = col(id_column)
    text_hash = xxhash64(clean_text(text_column))
    row_id = struct(
        doc_id.isNull().alias("is_unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
    components = _assign_components(
        docs, row_id, text_column, shingle_words, max_distance, MAX_CELL_SIZE
    )
    id_counts = components.groupBy(
        "id", (col("id") != col("component_id")).alias("is_dropped")
    ).count()
    affected = materialize(id_counts.where(col("is_dropped") | (col("count") > 1)))

    rows = docs.select(struct("*").alias("row"), row_id.alias("id"))
    id_hash = xxhash64("id")
    may_be_affected = build_membership_filter(affected, id_hash)(id_hash)
    rank = row_number().over(Window.partitionBy("id").orderBy("id"))
    candidates = (
        rows.where(may_be_affected).withColumn("rank", rank).where(col("rank") == 1)
    )
    deduplicated = candidates.join(affected.where("is_dropped"), "id", "left_anti")
    return (
        rows.where(~may_be_affected).select("row.*").union(deduplicated.select("row.*"))
    )
