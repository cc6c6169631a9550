"""Build size-bounded Bloom filters in parallel and broadcast them.

Keys are 64-bit hashes. Each task sets its keys' bits in a *seen* bitmap, and in a *repeated* bitmap if
they were already set. These bitmap pairs merge losslessly, so only filter shards are shuffled, never rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Fits 67 million keys at full accuracy. Beyond that, false positives increase, but there are no false negatives.
MAX_FILTER_BYTES = 128 << 20

_BITS_PER_KEY = 16
_MAX_PROBES = 5
_SHARD_BYTES = 1 << 17
_SHARD_SCHEMA = "shard bigint, seen binary, repeated binary"

# Takes a column of keys and returns false only for keys that are definitely not in the filter.
Probe = Callable[[Column], Column]


@dataclass(frozen=True)
class _Shape:
    n_bytes: int
    n_probes: int

    @classmethod
    def for_keys(cls, n_keys: int, max_bytes: int) -> "_Shape":
        n_keys = max(n_keys, 1)
        n_bytes = min(n_keys * _BITS_PER_KEY // 8, max_bytes)
        return cls(
            n_bytes, max(1, min(_MAX_PROBES, round(8 * n_bytes / n_keys * math.log(2))))
        )

    def positions(self, keys: pa.Array) -> np.ndarray:
        """Compute one row of bit positions per key, using double hashing."""
        hashes = keys.to_numpy().view(np.uint64)[:, None]
        offsets = ((hashes >> 32) | 1) * np.arange(self.n_probes, dtype=np.uint64)
        return ((hashes + offsets) % (8 * self.n_bytes)).astype(np.int64)


def _test_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bits[positions >> 3] >> (positions & 7)) & 1 == 1


def _set_bits(bits: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(bits, positions >> 3, (1 << (positions & 7)).astype(np.uint8))


def _serialize_shard(
    shard: int, seen: np.ndarray, repeated: np.ndarray
) -> pa.RecordBatch:
    compressed = [[zstandard.compress(bits.tobytes(), 1)] for bits in (seen, repeated)]
    return pa.record_batch([[shard], *compressed], names=["shard", "seen", "repeated"])


def _decompress_bits(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.uint8)


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = {}
    for batch in batches:
        for row in batch.to_pylist():
            seen, repeated = merged.get(row["shard"], (0, 0))
            other_seen = _decompress_bits(row["seen"])
            merged[row["shard"]] = seen | other_seen, repeated | _decompress_bits(
                row["repeated"]
            ) | (seen & other_seen)
    for shard, (seen, repeated) in merged.items():
        yield _serialize_shard(shard, seen, repeated)


def _build_filter(df: DataFrame, key: Column, bitmap_col: str, max_bytes: int) -> Probe:
    shape = _Shape.for_keys(df.count(), max_bytes)

    def build_partial_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen, repeated = np.zeros((2, shape.n_bytes), np.uint8)
        for batch in batches:
            positions, counts = np.unique(
                shape.positions(batch.column(0)), return_counts=True
            )
            _set_bits(repeated, positions[(counts > 1) | _test_bits(seen, positions)])
            _set_bits(seen, positions)
        for shard, start in enumerate(range(0, shape.n_bytes, _SHARD_BYTES)):
            if seen[(shard_slice := slice(start, start + _SHARD_BYTES))].any():
                yield _serialize_shard(shard, seen[shard_slice], repeated[shard_slice])

    partial_shards_df = df.select(key.alias("key")).mapInArrow(
        build_partial_shards, _SHARD_SCHEMA
    )
    shards_df = partial_shards_df.repartition("shard").mapInArrow(
        _merge_shards, _SHARD_SCHEMA
    )
    bits = np.zeros(shape.n_bytes, np.uint8)
    for shard, compressed in shards_df.select("shard", bitmap_col).collect():
        bits[shard * _SHARD_BYTES : (shard + 1) * _SHARD_BYTES] = _decompress_bits(
            compressed
        )
    broadcast_bits = df.sparkSession.sparkContext.broadcast(bits)

    def probe(keys: pa.Array) -> pa.Array:
        return pa.array(
            _test_bits(broadcast_bits.value, shape.positions(keys)).all(axis=1)
        )

    return arrow_udf(probe, "boolean")


def build_membership_filter(
    df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
) -> Probe:
    """Build a Bloom filter that matches every ``key`` in ``df``, with few false positives."""
    return _build_filter(df, key, "seen", max_bytes)


def build_duplicate_filter(
    df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
) -> Probe:
    """Build a Bloom filter that matches every duplicated ``key`` in ``df``, with few false positives."""
    return _build_filter(df, key, "repeated", max_bytes)
