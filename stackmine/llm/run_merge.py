"""Distributed external merge of sorted runs of lines into a single global order.

Runs are stored as small chunks. Splitters range-partition the lines into *shards* and split each chunk into
at most one slice per shard, so whole slices are shuffled and lines are never re-sorted. Each shard's task
merges its slices with a loser tree (Knuth, volume 3, section 5.4.1). Only one slice per run is held in memory,
because slices arrive sorted by their preceding line, which is the order in which the runs need refilling.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, left, lit, pmod, size, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stackmine.operators.joins import rank_rows
from stackmine.sources.scratch import task_count

# Together these limits keep the broadcast splitters below 32 MB.
MAX_SHARDS = 1 << 16
_MAX_SPLITTER_BYTES = 512

_SAMPLES_PER_SHARD = 32
_CHUNK_LINES = 256
_CHUNKS_PER_BATCH = 64
# ``after`` is the line preceding ``lines`` in the same run, or empty. Lines must be distinct, non-empty and ASCII.
CHUNKS_SCHEMA = pa.schema({"after": pa.string(), "lines": pa.list_(pa.string())})
_SLICE_SCHEMA = CHUNKS_SCHEMA.append(pa.field("shard", pa.int32()))
_END_SENTINEL = "\x80"


def merge_sorted_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """K-way merge sorted runs with a loser tree, using one comparison per tree level for each line."""
    heads = [next(run, _END_SENTINEL) for run in runs] or [_END_SENTINEL]
    n_runs = len(heads)
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in reversed(range(1, n_runs)):
        winners[node], losers[node] = sorted(
            winners[2 * node : 2 * node + 2], key=heads.__getitem__
        )
    winner = winners[1]
    while heads[winner] != _END_SENTINEL:
        yield heads[winner]
        heads[winner], node = next(runs[winner], _END_SENTINEL), n_runs + winner
        while node := node // 2:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner


def build_sorted_runs(
    lines: Iterable[str], lines_per_run: int
) -> Iterator[pa.RecordBatch]:
    """Sort ``lines_per_run`` lines at a time and split each run into ``CHUNKS_SCHEMA`` rows."""
    for run in batched(lines, lines_per_run):
        chunks = list(batched(sorted(run), _CHUNK_LINES))
        table = pa.table(
            [["", *(chunk[-1] for chunk in chunks[:-1])], chunks], schema=CHUNKS_SCHEMA
        )
        yield from table.to_batches(_CHUNKS_PER_BATCH)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _CHUNKS_PER_BATCH):
            yield from batch.slice(start, _CHUNKS_PER_BATCH).to_pylist()


def _sample_shard_boundaries(chunks: DataFrame, lines_per_shard: int) -> list[str]:
    """Pick the lower bound of every shard but the first from a sample. The choice only affects shard balance."""
    n_lines = chunks.agg(F.sum(size("lines"))).first()[0] or 1
    n_shards = min(
        max(ceil(n_lines / lines_per_shard), task_count(chunks.sparkSession)),
        MAX_SHARDS,
    )
    is_sampled = (
        pmod(xxhash64("line"), lit(ceil(n_lines / (n_shards * _SAMPLES_PER_SHARD))))
        == 0
    )
    sample = rank_rows(
        chunks.select(explode("lines").alias("line")).where(is_sampled), [], ["line"]
    )
    is_splitter = (col("rank_no") > 1) & (
        (col("rank_no") - 1) * n_shards % col("group_size") < n_shards
    )
    splitters = sample.where(is_splitter).select(left("line", lit(_MAX_SPLITTER_BYTES)))
    return sorted(line for (line,) in splitters.collect())


def partition_into_shards(chunks: DataFrame, lines_per_shard: int) -> DataFrame:
    """Split ``CHUNKS_SCHEMA`` rows from any number of runs into slices, partitioned and sorted for ``merge_shards``."""
    splitters = chunks.sparkSession.sparkContext.broadcast(
        _sample_shard_boundaries(chunks, lines_per_shard)
    )

    def split_chunk(chunk: dict) -> Iterator[dict]:
        find_shard = partial(bisect_right, splitters.value)
        for shard, lines in groupby(chunk["lines"], find_shard):
            after = chunk["after"] if find_shard(chunk["after"]) == shard else ""
            yield {"after": after, "lines": list(lines), "shard": shard}

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_batch in batched(_iter_rows(batches), _CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [row for chunk in chunk_batch for row in split_chunk(chunk)],
                _SLICE_SCHEMA,
            )

    slices = chunks.mapInArrow(split_batches, from_arrow_schema(_SLICE_SCHEMA))
    return slices.repartitionById(
        len(splitters.value) + 1, "shard"
    ).sortWithinPartitions("shard", "after")


def _merge_slices(slices: Iterator[dict]) -> Iterator[str]:
    next_slice = next(slices, None)

    def pop_slice() -> list[str]:
        nonlocal next_slice
        lines, next_slice = next_slice["lines"], next(slices, None)
        return lines

    def iter_run(lines: list[str]) -> Iterator[str]:
        yield from lines
        while next_slice and next_slice["after"] == lines[-1]:
            yield from (lines := pop_slice())

    runs = []
    while next_slice and not next_slice["after"]:
        runs.append(iter_run(pop_slice()))
    yield from merge_sorted_runs(runs)
    if next_slice:
        raise ValueError(f"no run leads up to the line {next_slice['lines'][0]}")


def merge_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[str]]]:
    """Yield ``(shard, sorted lines)`` in ascending shard order for one partition of ``partition_into_shards``."""
    for shard, slices in groupby(_iter_rows(batches), lambda row: row["shard"]):
        yield shard, _merge_slices(slices)
