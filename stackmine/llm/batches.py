"""Run Python code over a DataFrame in Arrow batches bounded by byte size rather than row count."""

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stackmine.operators.joins import union_all
from stackmine.sources.scratch import task_count

SLICE_SIZE = 1 << 20

_WHITESPACE = re.compile(rb"\s")

# Takes a slice of one column and returns a sequence of values for each result column.
Kernel = Callable[[pa.Array], Iterable[Sequence]]


def clean_text(column: str) -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Slice a string or list array into about ``size`` bytes or elements per slice. Values are never split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def iter_text_chunks(text: bytes, size: int = SLICE_SIZE) -> Iterator[bytes]:
    """Split text at whitespace into chunks of about ``size`` bytes, to bound the size of word lists."""
    start = 0
    while boundary := _WHITESPACE.search(text, start + size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def add_columns(
    df: DataFrame, source: Column, make_kernel: Callable[[], Kernel], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, computed from ``source`` without a shuffle.

    ``make_kernel`` runs once per task, so use it for expensive setup such as building a tokenizer or an automaton.
    """
    result_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for values in batches:
            kernel = kernel or make_kernel()
            for row_slice in iter_slices(values):
                columns = zip(kernel(values[row_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )

    # Mark the UDF nondeterministic, or the optimizer would inline it into a later filter and evaluate it twice.
    kernel_udf = arrow_udf(apply_kernel, result_type).asNondeterministic()
    result_col = unique_column_name(df, "result")
    new_columns = {field.name: col(result_col)[field.name] for field in fields}
    return (
        df.withColumn(result_col, kernel_udf(source))
        .withColumns(new_columns)
        .drop(result_col)
    )


def broadcast_per_worker[T](
    spark: SparkSession, unpack: Callable[..., T], *plain_values: object
) -> Callable[[], T]:
    """Broadcast values of built-in types and return a getter that caches ``unpack(*plain_values)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"packed": plain_values})

    def get_unpacked() -> T:
        if "unpacked" not in broadcast.value:
            broadcast.value["unpacked"] = unpack(*broadcast.value["packed"])
        return broadcast.value["unpacked"]

    return get_unpacked


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of each group's first row in a batch sorted by the integer columns ``keys``."""
    values = np.stack([batch[key].to_numpy() for key in keys])
    return np.flatnonzero(
        np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys`` so that no group spans two batches. Each group must fit in memory."""
    pending_group = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending_group, batch])
        if last_start := group_starts(combined, keys)[-1]:
            yield combined[:last_start]
        pending_group = [combined[last_start:]]
    yield from pending_group


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the half-open ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def cogroup_with_header(
    headers_df: DataFrame,
    rows_df: DataFrame,
    keys: Sequence[str],
    make_handler: Callable[[dict], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema: DataType | str,
) -> DataFrame:
    """Cogroup ``rows_df`` with one large header row per key, which a join would duplicate for every row.

    ``make_handler`` takes a row of ``headers_df`` and returns a function to apply to each batch of matching
    rows. Batches are streamed, so groups can be any size. Rows without a header are dropped, and no handler
    is created for a header without rows. The ``keys`` columns must not contain nulls.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        header = header_keys = handler = None
        for batch in filter(len, batches):
            key_changes = [
                pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                    zero_copy_only=False
                )
                for key in keys
            ]
            for start, stop in pairwise(
                [0, *np.flatnonzero(np.any(key_changes, axis=0)) + 1, len(batch)]
            ):
                group_keys = [batch[key][start].as_py() for key in keys]
                if batch["head"][start].is_valid:
                    header, header_keys, handler, start = (
                        batch["head"][start].as_py(),
                        group_keys,
                        None,
                        start + 1,
                    )
                if start < stop and group_keys == header_keys:
                    handler = handler or make_handler(header)
                    yield handler(
                        pa.RecordBatch.from_struct_array(batch["row"][start:stop])
                    )

    tagged_dfs = (
        df.select(*keys, struct("*").alias(name))
        for name, df in {"head": headers_df, "row": rows_df}.items()
    )
    partitioned_df = union_all(tagged_dfs, pad=True).repartition(
        task_count(rows_df.sparkSession), *keys
    )
    return partitioned_df.sortWithinPartitions(*keys, isnull("head")).mapInArrow(
        process_partition, schema
    )
