"""Bounded, deterministic sampling for model training. Duplicates of a key count once toward the sample size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from stackmine.operators.joins import top_n_per_key

_HASH_BUCKETS = 1 << 52


def _uniform_hash(key: Column) -> Column:
    return pmod(xxhash64(key), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def approx_count_keys(key: Column) -> Column:
    """Return an aggregate that counts distinct keys to within a few percent, which is enough for prefiltering."""
    return approx_count_distinct(xxhash64(key))


def _prefilter_candidates(
    df: DataFrame, key: Column, max_rows: int, n_keys: Column | int
) -> DataFrame:
    """Return the distinct rows for about ``2 * max_rows`` keys, filtering out the rest during the scan."""
    return df.where(_uniform_hash(key) * n_keys < 2 * max_rows + 20).distinct()


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the lowest ``key`` hashes, regardless of partitioning."""
    return (
        _prefilter_candidates(
            df, key, max_rows, df.agg(approx_count_keys(key)).first()[0]
        )
        .orderBy(_uniform_hash(key))
        .limit(max_rows)
    )


def stratified_sample(
    df: DataFrame, key: Column, max_rows: int, by: str, key_counts: dict[str, int]
) -> DataFrame:
    """Take a ``bounded_sample`` per value of column ``by``. ``key_counts`` holds each value's ``approx_count_keys``."""
    n_keys = coalesce(
        *(when(col(by) == stratum, count) for stratum, count in key_counts.items()),
        lit(0)
    )
    return top_n_per_key(
        _prefilter_candidates(df, key, max_rows, n_keys),
        [by],
        [_uniform_hash(key)],
        max_rows,
    ).drop("rank_no")
