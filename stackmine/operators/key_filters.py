"""Prefilter join inputs to drop non-matching rows before they are parsed or shuffled.

Spark does this automatically only when it can broadcast the other side. A Bloom filter of that side's
keys takes two bytes per key regardless of key length, so it scales to much larger tables.
"""

from collections.abc import Callable
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from stackmine.functions.arrays import collect_sorted
from stackmine.operators.joins import skew_join, union_all
from stackmine.sources.scratch import materialize

MAX_FILTER_BYTES = 64 << 20

_BITS_PER_KEY = 16
_MAX_PROBES = 6
# The filter is aggregated in pages so that tasks only ever sort short lists.
_WORDS_PER_PAGE = 4096
_PAGE_BITS = 64 * _WORDS_PER_PAGE


def _approx_count_keys(keys: DataFrame) -> int:
    return max(1, keys.toDF("key").agg(approx_count_distinct("key")).first()[0])


def build_bloom_filter(
    keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES, n_keys: int = 0
) -> Callable[[Column], Column]:
    """Return a Bloom filter predicate for the single column of ``keys``, with a false positive rate of about 0.5%.

    The predicate uses only built-in expressions, so it runs during the scan of the filtered table. Each
    key sets a few bits in one 64-bit word. The words are built on the executors and sent to every task,
    using at most ``max_bytes``. The false positive rate rises beyond ``max_bytes / 2`` keys, and an exact
    join must always follow. The key count is estimated unless ``n_keys`` is given. Null keys never match.
    The predicate evaluates its argument several times, so pass a column or a cheap expression.
    """
    (key_field,) = keys.schema
    keys, n_keys = keys.toDF("key").where(
        isnotnull("key")
    ), n_keys or _approx_count_keys(keys)
    n_pages = max(
        1, min(ceil(n_keys * _BITS_PER_KEY / _PAGE_BITS), 8 * max_bytes // _PAGE_BITS)
    )
    n_probes = max(1, min(round(n_pages * _PAGE_BITS / n_keys / 2), _MAX_PROBES))

    def locate_bits(value: Column) -> tuple[Column, Column, Column]:
        key_hash = xxhash64(value.cast(key_field.dataType))
        probe_hash = xxhash64(key_hash)
        mask = lit(0).cast("long")
        for probe in range(n_probes):
            bit = shiftright(probe_hash, 6 * probe).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
        return (
            pmod(shiftright(key_hash, 32), n_pages).cast("int"),
            pmod(key_hash, _WORDS_PER_PAGE).cast("int"),
            mask,
        )

    zero_words = keys.sparkSession.range(n_pages).select(
        col("id").cast("int"),
        explode(sequence(lit(0), lit(_WORDS_PER_PAGE - 1))),
        lit(0),
    )
    pages = (
        keys.select(*locate_bits(col("key")))
        .union(zero_words)
        .toDF("page", "word", "mask")
        .groupBy("page", "word")
        .agg(bit_or("mask").alias("bits"))
        .groupBy("page")
        .agg(collect_sorted("word", "bits")["bits"].alias("words"))
        .agg(collect_sorted("page", "words")["words"])
    )

    def might_contain(value: Column) -> Column:
        page, word, mask = locate_bits(value)
        missing_bits = mask.bitwiseAND(
            bitwise_not(get(get(pages.scalar(), page), word))
        )
        return value.isNotNull() & (missing_bits == 0)

    return might_contain


def _file_or_key_column(df: DataFrame, key_col: str) -> Column:
    """Return the source file path column if available, else the key. Filtering on the path lets Spark prune files."""
    try:
        return df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return col(key_col)


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key_col: str, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Filter ``df`` to the rows whose ``key_col`` value appears in ``keys``, plus a few false positives.

    No other column of ``df`` is shuffled. If there are too many keys for one Bloom filter, the files of
    ``df`` are hashed into buckets. A semi-join on the key column alone finds the keys in each bucket, and
    each bucket is then scanned with a filter built from only those keys.
    """
    keys, key = keys.select(key_col), col(key_col)
    n_keys = _approx_count_keys(keys)
    n_buckets = ceil(n_keys * _BITS_PER_KEY / (8 * max_bytes))
    if n_buckets == 1:
        return df.where(build_bloom_filter(keys, max_bytes, n_keys)(key))
    bucket = pmod(F.hash(_file_or_key_column(df, key_col)), lit(n_buckets))
    matched_keys = materialize(
        skew_join(
            df.select(key, bucket.alias("_lot")), keys.distinct(), key_col, "left_semi"
        )
    )
    filters = (
        build_bloom_filter(
            matched_keys.where(col("_lot") == bucket_id).select(key), max_bytes
        )
        for bucket_id in range(n_buckets)
    )
    return union_all(
        materialize(df.where((bucket == bucket_id) & might_contain(key)))
        for bucket_id, might_contain in enumerate(filters)
    )
