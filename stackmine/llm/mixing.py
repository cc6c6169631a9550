"""Interleave the sources of a corpus so that every prefix of the output matches the target weights.

This implements proportionate-fair (Pfair) scheduling (Baruah et al., 1996). Block ``k`` (zero-based) of a
source with weight ``w`` is released at slot ``floor(k / w)`` and is due before slot
``ceil((k + 1) / w)``. Each slot takes the released block with the earliest deadline. All deadlines
are met, so after any number of slots every source is less than one block away from its target share.

Weights are integer shares of a period, after which the schedule repeats. A period can be as long as
the corpus, so its slots are computed as a distributed table, as are the sources and their weights.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stackmine.llm.fair_slots import assign_slots
from stackmine.sources.scratch import materialize, task_count

# Broadcasting this many buckets takes about 100 MB per executor. Larger tables use a shuffle join.
MAX_BROADCAST_BUCKETS = 1_000_000
# Broadcast threshold for the source and slot tables, which are joined several times in one plan.
MAX_BROADCAST_ROWS = 100_000

_BUCKETS_PER_TASK = 16
_RANDOM_KEY_RANGE = 1 << 40
_MAX_LANE_ID = (1 << 63) - 1
_MIN_STRETCH_SLOTS = 1 << 8
_MAX_STRETCH_SLOTS = 1 << 18
_TURNS_PER_ROW = 1 << 12
_WIDE_DECIMAL = "decimal(38, 0)"


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with exactly the same ratios as ``weights``."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    return [int(weight / total * period) for weight in exact_weights]


@dataclass(frozen=True)
class Mixture:
    """Target weights by source. ``None`` is the key for the null source, and unlisted sources share ``others``.

    ``weights`` can also be a ``(source, quota)`` DataFrame with one row per source and non-negative integer quotas.
    Sources missing from it have zero weight. Weights are never rounded; if they are so skewed that
    positions would overflow 64 bits, or their products 38 digits, they are rejected when the mixture is used.

    Weights and ``block_size`` are measured in documents, or in the unit of ``size_column`` (e.g. tokens) if set.
    A document belongs to the block in which it starts. Null sizes and sizes below 1 count as 1.
    """

    weights: Mapping[str | None, float] | DataFrame
    others: float = 0
    block_size: int = 1
    size_column: str | None = None

    def __post_init__(self):
        if isinstance(self.weights, DataFrame):
            if self.others:
                raise ValueError("a table of weights leaves no share for others")
        else:
            weights = [*self.weights.values(), self.others]
            if not (all(0 <= weight < math.inf for weight in weights) and any(weights)):
                raise ValueError(
                    "weights must be finite and not negative, and one must be positive"
                )
        if self.block_size < 1:
            raise ValueError("block_size must be at least 1")

    def lanes(self) -> tuple[list[str | None], list[int]]:
        """Return the sorted source names and their slots per period, with a final count for ``others``."""
        names = sorted(self.weights, key=lambda name: (name is None, name))
        return names, _to_integer_weights([*map(self.weights.get, names), self.others])


def _row_size(size_column: str | None) -> Column:
    return greatest(col(size_column).cast("long"), lit(1)) if size_column else lit(1)


def temperature_scaled_mixture(
    docs: DataFrame,
    source_column: str = "source",
    keep_fraction: float = 0.8,
    exponent: float = 0.5,
    block_size: int = 1,
    size_column: str | None = None,
) -> Mixture:
    """Weight each source by its size raised to ``exponent``, capped so that no document is repeated.

    Each source gets an integer quota of blocks, and the quotas sum to ``keep_fraction`` of the corpus.
    Sources that are too small for their weight are used in full, and the largest ones are downsampled.
    Partial blocks are rounded up, so even the smallest source is included.
    """
    if not 0 < keep_fraction <= 1:
        raise ValueError("keep_share must lie in (0, 1]")
    by_source = docs.groupBy(col(source_column).cast("string").alias("source"))
    totals = materialize(
        by_source.agg(
            _ceil_div(F.sum(_row_size(size_column)), block_size).alias("size")
        )
    )
    # Safe to collect: with n blocks in total, there are fewer than sqrt(2 n) distinct source sizes.
    histogram = sorted(totals.groupBy("size").count().collect())
    if not histogram:
        return Mixture({}, 1, block_size, size_column)
    sizes, counts = np.array(histogram, float).T
    budget = keep_fraction * (counts @ sizes)
    low = 0.0
    high = counts @ sizes
    for _ in range(100):
        scale = (low + high) / 2
        low, high = (
            (scale, high)
            if counts @ np.minimum(sizes, scale * sizes**exponent) < budget
            else (low, scale)
        )
    quota = least("size", greatest(ceil(F.pow("size", exponent) * float(low)), lit(1)))
    return Mixture(
        totals.select("source", quota.alias("quota")), 0, block_size, size_column
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _int_div(dividend + divisor - 1, divisor)


def _to_wide_decimal(value: int) -> Column:
    """Return ``value`` as a decimal literal so that its products can exceed 64 bits."""
    return lit(str(value)).cast(_WIDE_DECIMAL)


def _broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def _build_source_lanes(spark: SparkSession, mixture: Mixture) -> tuple[DataFrame, int]:
    """Return ``(name, share, lane)`` rows with lane ids ordered by name, and the share of all unlisted sources."""
    if isinstance(mixture.weights, DataFrame):
        quotas, others_share = mixture.weights, 0
    else:
        names, (*shares, others_share) = mixture.lanes()
        columns = {
            "source": pa.array(names, pa.string()),
            "quota": pa.array(map(str, shares), pa.string()),
        }
        quotas = spark.createDataFrame(pa.table(columns))
    df = quotas.select(
        col("source").cast("string").alias("name"),
        col("quota").cast(_WIDE_DECIMAL).alias("share"),
    )
    lanes_df = df.orderBy(asc_nulls_last("name")).withColumn(
        "lane", monotonically_increasing_id()
    )
    return materialize(lanes_df), others_share


def _start_offset(*bucket_keys: str) -> Column:
    """Return the cumulative ``size`` of the preceding rows in the lane, ordered by the random key ``draw``."""
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("draw", "id", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return col("offset") + F.sum("size").over(window) - col("size")


class _MixtureLayout:
    """A corpus partitioned into lanes: one queue per listed source, plus one for all unlisted sources.

    The random key ``draw`` orders each lane and splits it into buckets.

    ``rows`` holds ``(row, id, source, size, share, lane, draw, bucket)``, with the input row as a struct.
    ``turns`` holds ``(lane, turn, slot)`` for one period, where ``turn`` is a block's index in its lane.
    ``end`` is the first slot whose lane is exhausted.
    """

    def __init__(
        self,
        docs: DataFrame,
        mixture: Mixture,
        id_column: str,
        source_column: str,
        seed: int,
    ):
        spark = docs.sparkSession
        sources_df, others_share = _build_source_lanes(spark, mixture)
        n_sources, listed_share = sources_df.agg(count("*"), F.sum("share")).first()
        period = int(listed_share or 0) + others_share
        if period <= 0:
            raise ValueError("one of the weights must be positive")
        self.period = _to_wide_decimal(period)
        self.block_size = mixture.block_size
        self.n_tasks = task_count(spark)

        df = docs.select(
            struct("*"),
            col(id_column),
            col(source_column),
            _row_size(mixture.size_column),
        )
        df = df.toDF("row", "id", "source", "size")
        join_condition = col("source").cast("string").eqNullSafe(col("name"))
        df = df.join(
            _broadcast_if_small(sources_df, n_sources), join_condition, "left"
        ).drop("name")
        key = pmod(xxhash64("id", lit(seed)), lit(_RANDOM_KEY_RANGE))
        n_buckets = _BUCKETS_PER_TASK * self.n_tasks
        defaults = {"share": _to_wide_decimal(others_share), "lane": lit(_MAX_LANE_ID)}
        df = df.withColumns(
            {name: coalesce(name, value) for name, value in defaults.items()}
        )
        self.rows = df.withColumns(
            {
                "draw": key,
                "bucket": floor(key / _RANDOM_KEY_RANGE * n_buckets).cast("int"),
            }
        )
        self._totals = materialize(
            self.rows.groupBy("lane", "share", "bucket").agg(
                F.sum("size").alias("total")
            )
        )

        lane_sizes = self._totals.groupBy("lane").agg(
            _ceil_div(F.sum("total"), self.block_size).alias("n_blocks")
        )
        lanes = sources_df.select(*defaults).union(
            spark.range(1, numPartitions=1).select(*defaults.values())
        )
        lanes = (
            lanes.where("share > 0")
            .join(lane_sizes, "lane", "left")
            .fillna(0, "n_blocks")
        )
        # Schedule one block past the end of each lane, since its slot marks where the lane is exhausted.
        lanes = materialize(
            lanes.withColumn(
                "n_turns", least(col("n_blocks") + 1, "share").cast("long")
            )
        )
        required_blocks = (col("n_blocks") + 2).cast("double")
        stats_df = lanes.agg(
            F.sum("n_turns"),
            F.max(required_blocks),
            F.max(required_blocks / col("share")),
        )
        self.n_turns, max_blocks, max_periods = stats_df.first()
        if (
            max_blocks * period >= 1e38
            or max_periods * period * self.block_size >= 1 << 63
        ):
            raise ValueError(
                "the weights are too far apart to number the places of this corpus"
            )
        chunk_size = min(
            max(self.n_turns // self.n_tasks, _MIN_STRETCH_SLOTS), _MAX_STRETCH_SLOTS
        )
        self.turns = materialize(
            assign_slots(self._blocks(lanes), chunk_size, n_sources + 1)
        )
        self.end = (
            self.with_slot(lanes, col("n_blocks") * self.block_size)
            .agg(F.min("slot"))
            .first()[0]
        )

    def _blocks(self, lanes: DataFrame) -> DataFrame:
        """Explode lanes into one row per turn with its scheduling window, splitting long lanes across tasks first."""
        first, last = col("first"), col("n_turns") - 1
        chunks = lanes.withColumn(
            "first", explode(sequence(lit(0), last, lit(_TURNS_PER_ROW)))
        )
        turn = explode(sequence(first, least(first + _TURNS_PER_ROW - 1, last)))
        return (
            chunks.repartition(self.n_tasks)
            .withColumn("turn", turn)
            .withColumns(self.window(col("turn")))
        )

    def window(self, block: Column) -> dict[str, Column]:
        """Return the ``release`` and ``deadline`` columns for ``block`` in the row's lane."""
        share = nullif("share", lit(0))
        scaled_block = block * self.period
        return {
            "release": _int_div(scaled_block, share),
            "deadline": _ceil_div(scaled_block + self.period, share),
        }

    def buckets(self) -> DataFrame:
        """Return ``(lane, share, bucket, total, offset)``: each bucket's size and start offset within its lane."""
        offset = F.sum("total").over(
            Window.partitionBy("lane").orderBy("bucket")
        ) - col("total")
        return self._totals.withColumn("offset", offset)

    def with_slot(self, df: DataFrame, start: Column) -> DataFrame:
        """Add the ``slot`` of the block containing lane offset ``start``, or null if the lane has zero weight."""
        block = _int_div(start, self.block_size)
        share = nullif("share", lit(0))
        # Zero-weight lanes match no turn; using the block number as their join key avoids skew.
        df = df.withColumn("turn", coalesce((block % share).cast("long"), block))
        df = df.join(
            _broadcast_if_small(self.turns, self.n_turns), ["lane", "turn"], "left"
        ).drop("turn")
        return df.withColumn(
            "slot", (_int_div(block, share) * self.period).cast("long") + col("slot")
        )

    def with_task(self, df: DataFrame, start: Column) -> DataFrame:
        """Add ``slot`` and ``task``, its index among ``n_tasks`` equal slot ranges (null for unselected rows)."""
        slot = col("slot")
        slots_per_task = max(1, -(-self.end // self.n_tasks))
        task = when(slot < self.end, _int_div(slot, slots_per_task).cast("int"))
        return self.with_slot(df, start).withColumn("task", task)

    def ranked(self) -> DataFrame:
        """Return ``rows`` with each row's ``start`` offset in its lane, dropping the input row struct."""
        df = self.rows.drop("row").join(
            self.buckets().drop("share"), ["lane", "bucket"]
        )
        return df.withColumn("start", _start_offset("lane", "bucket"))

    def position(self) -> Column:
        return col("slot") * self.block_size + col("start") % self.block_size


def schedule_sources(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return ``(id, source, weight, block, release, deadline, slot, position, selected)`` for each input row.

    Each source's documents are randomly ordered by ``seed`` and split into blocks, the last of which
    may be partial. ``position`` gives the output order. The mixture ends at the first slot whose source
    is exhausted, so an empty source with a positive weight ends it within one period. Rows before that
    slot are ``selected``; the remaining rows are surplus.

    Zero-weight sources get no slots and are not selected. A null source is treated like any other. Rows
    with null or duplicate ids each get their own position. Document text is not read.
    """
    layout = _MixtureLayout(docs, mixture, id_column, source_column, seed)
    start = col("start")
    block = _int_div(start, layout.block_size)
    schedule_df = layout.with_slot(layout.ranked(), start).select(
        "id",
        "source",
        (col("share").cast("double") / layout.period.cast("double")).alias("weight"),
        block.alias("block"),
        *(bound.alias(name) for name, bound in layout.window(block).items()),
        "slot",
        layout.position().alias("position"),
        coalesce(col("slot") < layout.end, lit(False)).alias("selected"),
    )
    return schedule_df.toDF(id_column, source_column, *schedule_df.columns[2:])


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``schedule_sources`` in mixture order, with the input schema unchanged.

    Each task writes one contiguous range of the mixture. Bucket sizes determine each bucket's target
    partition, so its rows are shuffled only once, and surplus buckets are not shuffled at all.
    Only buckets that span a partition boundary, about one in sixteen, have to be ranked first.
    """
    layout = _MixtureLayout(docs, mixture, id_column, source_column, seed)
    start = col("start")
    offset = col("offset")
    routes = layout.with_task(
        layout.buckets(), offset + col("total") - 1
    ).withColumnRenamed("task", "last_task")
    routes = layout.with_task(routes.drop("slot"), offset).dropna(subset="task")
    in_one_partition = col("task").eqNullSafe(col("last_task")).alias("is_whole")
    routes = materialize(
        routes.select("lane", "bucket", "offset", "task", in_one_partition)
    )
    can_broadcast = routes.count() <= MAX_BROADCAST_BUCKETS

    def get_bucket_rows(buckets: DataFrame) -> DataFrame:
        return layout.rows.join(
            broadcast(buckets) if can_broadcast else buckets, ["lane", "bucket"]
        )

    boundary_df = get_bucket_rows(routes.where("NOT is_whole")).withColumn(
        "start", _start_offset("lane", "bucket")
    )
    boundary_df = (
        layout.with_task(boundary_df, start).dropna(subset="task").drop("slot")
    )
    routed_df = get_bucket_rows(routes.where("is_whole")).unionByName(
        boundary_df, allowMissingColumns=True
    )
    shuffled_df = routed_df.repartitionById(layout.n_tasks, "task")
    shuffled_df = shuffled_df.withColumn(
        "start", coalesce(start, _start_offset("task", "lane", "bucket"))
    )
    if layout.n_turns <= MAX_BROADCAST_ROWS:
        mixed_df = layout.with_slot(shuffled_df, start)
    else:
        # Co-partition the slots with the rows to avoid shuffling the document text again.
        keys = ["task", "lane", "start"]
        slots = (
            layout.with_task(layout.ranked(), start)
            .dropna(subset="task")
            .select(*keys, "slot")
        )
        mixed_df = shuffled_df.join(
            materialize(slots)
            .repartitionById(layout.n_tasks, "task")
            .hint("shuffle_hash"),
            keys,
        )
    return (
        mixed_df.select("row", layout.position().alias("place"))
        .sortWithinPartitions("place")
        .select("row.*")
    )
