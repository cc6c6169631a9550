"""Schedule blocks earliest deadline first, processing intervals of slots (the ``stretch`` column) in parallel.

An interval depends on earlier ones only through the blocks still pending at its start, and a block is
never delayed by a lower-priority one. Three steps therefore give the same slots as a single queue:

1. Schedule each interval with only the blocks released in it. Blocks due within the interval will run
   in it. Blocks that already overflow will not, as additional blocks can only delay them.
2. Range-partition the remaining *open* blocks into priority *bands*. A pending block can use any
   free slot, so a band only needs the number of higher-priority blocks arriving in each interval.
3. Order the blocks now assigned to each interval.
"""

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from stackmine.operators.joins import skew_join, union_all
from stackmine.sources.scratch import materialize, task_count

_PRIORITY_ORDER = [("deadline", "ascending"), ("lane", "ascending")]
_BLOCK_COLUMNS = ["lane", "turn", "release", "deadline"]
_PLACEMENT_SCHEMA = ", ".join(f"{name} bigint" for name in [*_BLOCK_COLUMNS, "stretch"])
# Approximate limit on the blocks given to one task, measured in intervals.
_INTERVALS_PER_TASK = 3


def _assign_earliest_slots(releases: np.ndarray) -> np.ndarray:
    """Return the slot of each block, given release times listed from highest to lowest priority."""
    arrival_order = np.argsort(releases)
    slots = np.empty(len(releases), np.int64)
    pending = []
    slot = 0
    for block, release in zip(arrival_order.tolist(), releases[arrival_order].tolist()):
        while pending and slot < release:
            slots[heapq.heappop(pending)] = slot
            slot += 1
        slot = release
        heapq.heappush(pending, block)
    slots[sorted(pending)] = slot + np.arange(len(pending))
    return slots


def schedule_interval(blocks: pa.Table, length: int) -> pa.Table:
    """Sort the blocks of one interval of ``length`` slots by priority and add each block's ``slot``."""
    blocks, first_slot = (
        blocks.sort_by(_PRIORITY_ORDER),
        blocks["stretch"][0].as_py() * length,
    )
    return blocks.append_column(
        "slot",
        pa.array(
            _assign_earliest_slots(np.maximum(blocks["release"].to_numpy(), first_slot))
        ),
    )


def defer_overflow(blocks: pa.Table, length: int) -> pa.Table:
    """Defer blocks that overflow their interval to the next one, and flag those due after it as ``is_open``."""
    scheduled = schedule_interval(blocks, length)
    interval = blocks["stretch"][0].as_py()
    end_slot = (interval + 1) * length
    placed = scheduled.select(_BLOCK_COLUMNS).append_column(
        "stretch", pa.array(interval + (scheduled["slot"].to_numpy() >= end_slot))
    )
    return placed.append_column(
        "is_open", pa.array(scheduled["deadline"].to_numpy() > end_slot)
    )


def propagate_carryover(
    band: pa.Table, interval_counts: pa.Table, length: int
) -> pa.Table:
    """Move a band's blocks from their earliest eligible interval to the interval in which they are scheduled.

    For each interval with arrivals, ``interval_counts`` holds in ``n_ahead`` the number that take priority over the band.
    """
    band = band.sort_by(_PRIORITY_ORDER)
    interval_counts = interval_counts.sort_by("stretch")
    intervals = interval_counts["stretch"].to_numpy()
    n_ahead = interval_counts["n_ahead"].to_numpy()
    n_occupied = np.cumsum(n_ahead)
    # The band uses the slots left free by higher-priority blocks, numbered consecutively. Count those before each interval.
    n_free = np.maximum.accumulate(intervals * length - (n_occupied - n_ahead))
    free_slots = _assign_earliest_slots(
        n_free[np.searchsorted(intervals, band["stretch"].to_numpy())]
    )
    assigned_intervals = (
        free_slots + n_occupied[np.searchsorted(n_free, free_slots, side="right") - 1]
    ) // length
    return band.select(_BLOCK_COLUMNS).append_column(
        "stretch", pa.array(assigned_intervals)
    )


def _defer_all_overflow(blocks: DataFrame, length: int, n_lanes: int) -> DataFrame:
    """Apply ``defer_overflow`` to every interval.

    Each lane can add one block beyond an interval's capacity. Oversized intervals are therefore salted and
    pruned first: a block that overflows among a subset of its competitors also overflows among all of them.
    """
    n_tasks = task_count(blocks.sparkSession)
    max_group_size = _INTERVALS_PER_TASK * length
    release_interval = expr(f"release div {length}")
    deferred = []

    def defer_by_part(candidates: DataFrame) -> DataFrame:
        parts = candidates.repartition(n_tasks, "stretch", "part").groupBy(
            "stretch", "part"
        )
        return materialize(
            parts.applyInArrow(
                lambda group: defer_overflow(group, length),
                f"{_PLACEMENT_SCHEMA}, is_open boolean",
            )
        )

    blocks = blocks.select(*_BLOCK_COLUMNS, release_interval.alias("stretch"))
    max_candidates = length + n_lanes
    while max_candidates > max_group_size:
        part_counts = blocks.groupBy("stretch").agg(
            F.ceil(count("*") / max_group_size).alias("n_parts")
        )
        salt = pmod(xxhash64("lane", "turn", lit(max_candidates)), "n_parts")
        provisional = defer_by_part(
            skew_join(blocks, materialize(part_counts), "stretch").withColumn(
                "part", salt
            )
        )
        deferred.append(provisional.where(col("stretch") > release_interval))
        blocks = provisional.where(col("stretch") == release_interval)
        max_candidates = length * ceil(max_candidates / max_group_size)
    return union_all([defer_by_part(blocks.withColumn("part", lit(0))), *deferred])


def _propagate_all_carryover(provisional: DataFrame, length: int) -> DataFrame:
    """Apply ``propagate_carryover`` to all open blocks, in bands of about ``length`` blocks."""
    open_blocks = provisional.where("is_open")
    n_tasks = task_count(provisional.sparkSession)
    n_bands = max(1, ceil(open_blocks.count() / length))
    bands = open_blocks.repartitionByRange(n_bands, "deadline", "lane").withColumn(
        "band", spark_partition_id()
    )
    bands = materialize(bands)

    # Blocks due within their interval form band -1, which takes priority over all others.
    arrivals = bands.select("stretch", "band").union(
        provisional.where("NOT is_open").select("stretch", lit(-1))
    )
    band_ids = explode(sequence(lit(0), lit(bands.agg(F.max("band")).first()[0] or 0)))
    counts = arrivals.groupBy("stretch", "band").count()
    padded_counts = counts.union(
        counts.select("stretch").distinct().select("stretch", band_ids, lit(0))
    )
    preceding_bands = (
        Window.partitionBy("stretch")
        .orderBy("band")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    interval_counts = padded_counts.withColumn(
        "n_ahead", zeroifnull(F.sum("count").over(preceding_bands))
    ).where(col("count") == 0)
    bands, interval_counts = (
        df.repartition(n_tasks, "band").groupBy("band")
        for df in (bands, materialize(interval_counts))
    )
    return bands.cogroup(interval_counts).applyInArrow(
        lambda band, group: propagate_carryover(band, group, length), _PLACEMENT_SCHEMA
    )


def assign_slots(blocks: DataFrame, length: int, n_lanes: int) -> DataFrame:
    """Return ``(lane, turn, slot)`` for blocks ``(lane, turn, release, deadline)`` whose deadlines are feasible.

    Ties go to the lowest lane. Regardless of the number of lanes, a task holds the blocks of a few
    intervals of ``length`` slots, plus at most one count for every other interval.
    """
    provisional = _defer_all_overflow(blocks, length, n_lanes)
    assigned = (
        provisional.where("NOT is_open")
        .drop("is_open")
        .unionByName(_propagate_all_carryover(provisional, length))
    )
    intervals = assigned.repartition(
        task_count(blocks.sparkSession), "stretch"
    ).groupBy("stretch")
    scheduled = intervals.applyInArrow(
        lambda group: schedule_interval(group, length),
        f"{_PLACEMENT_SCHEMA}, slot bigint",
    )
    return scheduled.select("lane", "turn", "slot")
