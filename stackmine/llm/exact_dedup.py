"""Find exact duplicate documents after normalising the white space between words.

The first pass builds a Bloom filter of potentially duplicated hashes. The second shuffles only the
candidate rows and compares them by SHA-256; all other rows bypass the shuffle. A false positive
costs one extra shuffled row and never changes the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    lower,
    regexp_replace,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from stackmine.llm.batches import clean_text
from stackmine.llm.bloom import (
    MAX_FILTER_BYTES,
    build_membership_filter,
    build_duplicate_filter,
)
from stackmine.operators.joins import salted_join, skew_join
from stackmine.sources.scratch import materialize

# Matches every run of ASCII white space except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def text_digest(text_column: str) -> Column:
    """Return the 32-byte SHA-256 of a text with white space runs collapsed to one space. The text is not trimmed."""
    return unhex(
        sha2(regexp_replace(clean_text(text_column), _IRREGULAR_WHITESPACE, " "), 256)
    )


def find_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``(id, keep_id, group_size, kept, text_sha256)`` for each input row.

    Each duplicate group keeps its smallest id, or a null id if it has no other. Null and empty texts
    are duplicates of each other. Identical rows each count towards ``group_size`` and get the same
    result. Texts are compared in full, regardless of length. They are read once and never shuffled.
    """
    hashes = materialize(
        docs.select(
            col(id_column).alias("id"), text_digest(text_column).alias("digest")
        )
    )
    key = xxhash64("digest")
    is_candidate = build_duplicate_filter(hashes, key, max_filter_bytes)(key)

    unique = hashes.where(~is_candidate).withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("long")}
    )
    candidates = materialize(hashes.where(is_candidate))
    groups = candidates.groupBy("digest").agg(
        F.min("id").alias("keep_id"), count("*").alias("group_size")
    )
    return unique.unionByName(salted_join(candidates, groups, "digest")).select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def is_duplicate_candidate(
    docs: DataFrame, text_column: str = "text", max_filter_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Return a predicate on ``docs`` that is true for every duplicated row, with few false positives.

    Texts are normalised and digested once. The hashes flagged by the first Bloom filter are counted,
    and a second filter identifies the confirmed duplicates by a cheap hash of their raw text. A corpus
    that is too large for the first filter therefore shuffles more hashes, but no more texts.
    """
    key = col("key")
    raw_hash = xxhash64(text_column)
    hashes = materialize(
        docs.select(
            xxhash64(text_digest(text_column)).alias("key"), raw_hash.alias("spelling")
        )
    )
    candidates = hashes.where(
        build_duplicate_filter(hashes, key, max_filter_bytes)(key)
    )
    variant_counts = materialize(candidates.groupBy("key", "spelling").count())
    duplicate_keys = (
        variant_counts.groupBy("key")
        .agg(F.sum("count").alias("n_rows"))
        .where(col("n_rows") > 1)
    )
    duplicate_hashes = materialize(
        skew_join(variant_counts, duplicate_keys, "key", "left_semi").select("spelling")
    )
    return build_membership_filter(duplicate_hashes, col("spelling"), max_filter_bytes)(
        raw_hash
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all their columns. Identical rows are reduced to one.

    Only rows matching ``is_duplicate_candidate`` are shuffled, and each task emits only its
    top-ranked row per group, regardless of group size.
    """
    rows = docs.select(struct("*"), col(id_column), col(text_column)).toDF(
        "row", "id", "text"
    )
    is_candidate = is_duplicate_candidate(rows, "text", max_filter_bytes)
    rank = row_number().over(
        Window.partitionBy(text_digest("text")).orderBy(asc_nulls_last("id"))
    )
    deduplicated = (
        rows.where(is_candidate).withColumn("rank", rank).where(col("rank") == 1)
    )
    return rows.where(~is_candidate).select("row.*").union(deduplicated.select("row.*"))
