"""Count frequent itemsets by pattern growth, extending each pattern one item at a time.

A projection ``(prefix, rest, weight)`` represents ``weight`` baskets that contain the frequent itemset
``prefix`` followed by the items ``rest``. The projections of a prefix form its conditional database,
from which its frequent supersets are derived. A conditional database is mined in one of two ways:

- An Apriori step counts ``rest`` with an aggregation and splits the database by the next item. This
  scales to any size, because no row ever holds more than one basket.
- A database within the size limit is mined to completion in a single task, as in parallel FP-growth.
  This saves one shuffle per level.

High-frequency prefixes are therefore split until each part is small. Both methods give exact results.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    posexplode,
    size,
)

from stackmine.functions.arrays import collect_sorted, drop_first
from stackmine.operators.baskets import TokenCounts, restrict_to_vocabulary
from stackmine.operators.joins import skew_join, union_all
from stackmine.sources.scratch import materialize, task_count

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of items, summed over all rows, in a conditional database mined by a single task.
MAX_ITEMS_PER_TASK = 500_000
_ROWS_PER_BATCH = 50_000
_ITEMSET_COUNT_TYPE = pa.struct([("ids", pa.list_(pa.int64())), ("freq", pa.int64())])


def _to_bitset(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little"), "little")


def _iter_frequent_supersets(
    prefix: list[int],
    candidates: Iterable[tuple],
    weight_bitsets: list[int],
    min_count: int,
) -> Iterator[tuple]:
    """Yield ``(itemset, freq)`` for each frequent extension of ``prefix``, depth first.

    ``candidates`` pairs each item with a bitset of its rows. ``weight_bitsets[b]`` marks the rows
    whose weight has bit b set.
    """
    frequent_items = [
        (item, row_bitset, freq)
        for item, row_bitset in candidates
        if (
            freq := sum(
                (row_bitset & mask).bit_count() << bit
                for bit, mask in enumerate(weight_bitsets)
            )
        )
        >= min_count
    ]
    for position, (item, row_bitset, freq) in enumerate(frequent_items, 1):
        yield [*prefix, item], freq
        next_candidates = (
            (other_item, row_bitset & other_bitset)
            for other_item, other_bitset, _ in frequent_items[position:]
        )
        yield from _iter_frequent_supersets(
            [*prefix, item], next_candidates, weight_bitsets, min_count
        )


def _mine_database(database: pa.Table, min_count: int) -> Iterator[tuple]:
    database = database.sort_by([("weight", "descending")])
    weights = database["weight"].to_numpy()
    suffixes = database["rest"].combine_chunks()
    row_indices = suffixes.value_parent_indices().to_numpy()
    items = suffixes.flatten().to_numpy()
    distinct_items, item_codes = np.unique(items, return_inverse=True)
    frequent_items = distinct_items[
        np.bincount(item_codes, weights[row_indices]) >= min_count
    ].tolist()
    candidates = (
        (item, _to_bitset(np.bincount(row_indices[items == item])))
        for item in frequent_items
    )
    weight_bitsets = [
        _to_bitset(weights >> bit & 1) for bit in range(int(weights[0]).bit_length())
    ]
    return _iter_frequent_supersets(
        database["prefix"][0].as_py(), candidates, weight_bitsets, min_count
    )


def _mine_in_tasks(projections: DataFrame, min_count: int) -> DataFrame:
    def mine_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            _mine_database(pa.Table.from_batches(batches), min_count), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _ITEMSET_COUNT_TYPE))

    by_prefix = projections.repartition(
        task_count(projections.sparkSession), "prefix"
    ).groupBy("prefix")
    return by_prefix.applyInArrow(mine_group, "ids array<bigint>, freq bigint")


def _split(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each item of ``rest`` but the last, keeping the subsequent items as the new ``rest``."""
    exploded = projections.select(
        "*", posexplode(F.slice("rest", 1, size("rest") - 1)).alias("index", "item")
    )
    prefix = array_append("prefix", col("item"))
    suffix = drop_first("rest", col("index") + 1)
    return exploded.select(prefix.alias("prefix"), suffix.alias("rest"), "weight")


def _find_oversized_prefixes(projections: DataFrame) -> DataFrame:
    sizes = projections.groupBy("prefix").agg(F.sum(size("rest")).alias("n_items"))
    return sizes.where(col("n_items") > MAX_ITEMS_PER_TASK)


def _grow_itemsets(
    projections: DataFrame, min_count: int, max_length: int | None, in_tasks: bool
) -> Iterator[DataFrame]:
    """Yield ``(ids, freq)`` DataFrames that together contain each frequent itemset of two or more items once."""
    for length in count(2) if max_length is None else range(2, max_length + 1):
        projections = _split(
            materialize(projections.where(size("rest") > 1), spread=True)
        )
        if in_tasks:
            oversized = _find_oversized_prefixes(projections)
            if oversized.isEmpty():
                yield _mine_in_tasks(projections, min_count)
                return
            oversized = materialize(oversized)
            yield _mine_in_tasks(
                skew_join(projections, oversized, "prefix", "left_anti"), min_count
            )
            projections = skew_join(projections, oversized, "prefix", "left_semi")

        by_prefix_item = projections.withColumn("item", explode("rest")).groupBy(
            "prefix", "item"
        )
        level_counts = materialize(
            by_prefix_item.agg(F.sum("weight").alias("freq")).where(
                col("freq") >= min_count
            )
        )
        yield level_counts.select(
            array_append("prefix", col("item")).alias("ids"), "freq"
        )
        # Apriori property: a frequent itemset at the next level needs all of its subsets to be frequent at this one.
        if length == max_length or level_counts.count() <= length:
            return
        # Only items that extended a prefix can extend it further. Pruning the others lets many rows merge.
        extensions = level_counts.groupBy("prefix").agg(
            collect_list("item").alias("extensions")
        )
        projections = (
            skew_join(projections.where(size("rest") > 1), extensions, "prefix")
            .groupBy("prefix", array_intersect("rest", "extensions").alias("rest"))
            .agg(F.sum("weight").alias("weight"))
        )


def count_itemsets(
    itemsets: DataFrame,
    tokens: TokenCounts,
    max_length: int | None = None,
    in_tasks: bool = False,
) -> DataFrame:
    """Return ``(itemset, freq)`` for the frequent itemsets, given the single-token counts in ``tokens``.

    ``in_tasks`` mines small conditional databases to completion, so it cannot be combined with ``max_length``.
    """
    # Assign ids in ascending frequency order to keep high-frequency items out of the prefixes.
    vocabulary = tokens.frequent().orderBy("freq", "token")
    vocabulary = materialize(
        vocabulary.withColumn("item", monotonically_increasing_id())
    )
    empty_prefix = array().cast("array<bigint>").alias("prefix")
    projections = restrict_to_vocabulary(itemsets, vocabulary, item="item").select(
        empty_prefix, col("itemset").alias("rest"), "weight"
    )

    singletons = vocabulary.select(array("item").alias("ids"), "freq")
    itemset_counts = union_all(
        [
            singletons,
            *_grow_itemsets(projections, tokens.min_count, max_length, in_tasks),
        ]
    )
    itemset_tokens = skew_join(
        itemset_counts.withColumn("item", explode("ids")),
        vocabulary.drop("freq"),
        "item",
    )
    return (
        itemset_tokens.groupBy("ids", "freq")
        .agg(collect_sorted("token").alias("itemset"))
        .drop("ids")
    )
