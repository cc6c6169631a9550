"""Join and ranking operators that keep tasks balanced when keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil, sqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from stackmine.functions import ColumnOrName
from stackmine.sources.scratch import materialize, task_count

# Minimum number of output rows per salt grid cell when splitting a key.
_MIN_ROWS_PER_CELL = 250
# Cells are hash-partitioned across tasks, so each task needs several to balance the load.
_CELLS_PER_TASK = 4
_SALT_COLUMNS = ("_row_part", "_lookup_part")


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to ``lookup`` using null-safe equality.

    Adaptive query execution broadcasts a side that it measures as small and otherwise splits skewed
    partitions, but only if no other operator shares the join's shuffles. A plain equi-join shares
    them with any aggregation on the same key directly before or after it. Null-safe equality
    partitions by a different expression, which keeps the join splittable and lets a downstream
    aggregation do partial aggregation before its shuffle.
    """
    keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def compute_grid_shape(n_rows: int, n_lookup: int, n_cells: int) -> tuple[int, int]:
    """Return the salt bucket count for each side of a key, giving about ``n_cells`` cells with minimal replication.

    Each side is replicated once per bucket of the other, and neither gets more buckets than it has rows.
    """
    n_row_buckets = max(
        1, min(round(sqrt(n_cells * n_rows / n_lookup)), n_rows, n_cells)
    )
    return n_row_buckets, min(ceil(n_cells / n_row_buckets), n_lookup)


def _find_skewed_keys(key_rows: DataFrame, n_tasks: int) -> tuple[float, list[Row]]:
    """Return the average join load per task, and ``(_key, n_rows, n_lookup, weight)`` for keys that exceed it.

    ``key_rows`` holds ``(_key, is_row)`` for both sides. Fewer than ``n_tasks`` keys can exceed the average.
    """
    # A key missing from one side produces no output, but the other side's rows still have to be read.
    n_rows, n_lookup = (
        greatest(count_if(side), lit(1)) for side in (col("is_row"), ~col("is_row"))
    )
    counts = key_rows.groupBy("_key").agg(
        n_rows.alias("n_rows"), n_lookup.alias("n_lookup")
    )
    weights = counts.withColumn(
        "weight", col("n_rows").cast("double") * col("n_lookup")
    )
    total_weight = weights.agg(zeroifnull(F.sum("weight")).alias("weight"))
    stats = union_all(
        [total_weight, weights.orderBy(desc("weight")).limit(n_tasks)], pad=True
    ).collect()
    load_per_task = max(row.weight for row in stats) / n_tasks
    return load_per_task, [
        row
        for row in stats
        if row.n_rows and row.weight > max(load_per_task, _MIN_ROWS_PER_CELL)
    ]


def _salt_skewed_keys(
    df: DataFrame, key_hash: Column, grids: DataFrame, salt_col: str, replica_col: str
) -> DataFrame:
    """Hash each row of a skewed key to one ``salt_col`` bucket and replicate it to every ``replica_col`` bucket."""
    with_grid = df.withColumns({"_key": key_hash, "_draw": xxhash64("*")}).join(
        broadcast(grids), "_key", "left"
    )
    n_salts, n_replicas = (
        coalesce(col_name, lit(1)) for col_name in (salt_col, replica_col)
    )
    salted = with_grid.withColumn(salt_col, pmod("_draw", n_salts)).drop(
        "_key", "_draw"
    )
    return salted.withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    fans_out: bool = False,
) -> DataFrame:
    """Run an inner or left equi-join that spreads its output evenly across tasks, regardless of session config.

    Keys are counted first in ``rows``, and also in ``lookup`` if ``fans_out`` is set, so those sides are read
    twice. A key is *skewed* if it produces more than one task's share of the output. Both its sides are then
    salted, and each pair of salt buckets forms a grid cell that any task can process. Other keys are not
    replicated. A left join splits only ``rows``, so that each row sees all its matches.
    """
    keys = [on] if isinstance(on, str) else list(on)
    n_tasks = task_count(rows.sparkSession)
    # Grids are indexed by key hash, which bounds their size. Colliding keys simply share a grid.
    key_schema = rows.select(keys).union(lookup.select(keys)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    sides = [(rows, True), (lookup, False)] if fans_out else [(rows, True)]
    key_rows = union_all(
        side.select(key_hash.alias("_key"), lit(is_row).alias("is_row"))
        for side, is_row in sides
    )
    load_per_task, skewed_keys = _find_skewed_keys(key_rows, n_tasks)

    join_keys = keys
    if skewed_keys:
        rows_per_cell = max(load_per_task / _CELLS_PER_TASK, _MIN_ROWS_PER_CELL)
        grid_shapes = [
            (
                hash_value,
                *compute_grid_shape(
                    n_rows,
                    n_lookup if how == "inner" else 1,
                    ceil(weight / rows_per_cell),
                ),
            )
            for hash_value, n_rows, n_lookup, weight in map(
                itemgetter("_key", "n_rows", "n_lookup", "weight"), skewed_keys
            )
        ]
        grids = rows.sparkSession.createDataFrame(
            pa.table(list(zip(*grid_shapes)), ["_key", *_SALT_COLUMNS])
        )
        rows, lookup = _salt_skewed_keys(
            rows, key_hash, grids, *_SALT_COLUMNS
        ), _salt_skewed_keys(lookup, key_hash, grids, *reversed(_SALT_COLUMNS))
        join_keys = [*keys, *_SALT_COLUMNS]
    if fans_out and (skewed_keys or load_per_task > _MIN_ROWS_PER_CELL):
        # Spark would otherwise coalesce these partitions, because it only sees their small input size.
        rows, lookup = (
            side.repartition(n_tasks, *join_keys) for side in (rows, lookup)
        )
    return rows.join(lookup, join_keys, how).drop(*_SALT_COLUMNS)


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``pad``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key. Each task shuffles one row per key."""
    max_rows = rows.groupBy(*keys).agg(
        max_by(struct(*rows.columns), struct(*order_by)).alias("_best")
    )
    return max_rows.select(
        *(
            name if name in keys else col("_best")[name].alias(name)
            for name in rows.columns
        )
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with ``rank_no``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).where(col("rank_no") <= n)


def rank_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based ``rank_no`` and a ``group_size`` within each key, scaling to groups of any size.

    Range partitioning splits large groups across partitions. Rows are numbered within their partition, then
    offset by the group's row count in preceding partitions. With no keys, the whole table is one group.
    """
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_keys = [*keys, "_slice"]
    running_window = Window.partitionBy(*keys).orderBy("_slice")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_counts = partitioned.groupBy(*partition_keys).count()
    offsets = partition_counts.select(
        *partition_keys,
        (F.sum("count").over(running_window) - col("count")).alias("_offset"),
        F.sum("count").over(group_window).alias("group_size"),
    )
    local_rank = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    ranked = partitioned.join(offsets, partition_keys).withColumn(
        "rank_no", col("_offset") + local_rank
    )
    return ranked.drop("_slice", "_offset")
