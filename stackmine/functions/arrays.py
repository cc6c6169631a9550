"""Helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    collect_list,
    explode,
    flatten,
    get,
    size,
    sort_array,
    struct,
    transform,
)

from stackmine.functions import ColumnOrName


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside a lambda, so an expensive value that is
    used more than once there must be bound to a lambda variable.
    """
    return get(transform(F.array(value), body), 0)


def filter_map(array: ColumnOrName, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to each element and drop null results."""
    return array_compact(transform(array, func))


def flat_map(array: ColumnOrName, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to each element and flatten the results, treating null arrays as empty."""
    return flatten(filter_map(array, func))


def drop_first(array: ColumnOrName, count: Column) -> Column:
    """Return the array without its first ``count`` elements."""
    return F.slice(array, count + 1, size(array))


def coalesce_empty(array: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())


def size_as_long(array: ColumnOrName) -> Column:
    """Return the array length as a bigint, for consistency with other count columns."""
    return size(array).cast("bigint")


def explode_if_nonempty(array: Column) -> Column:
    """Generate one row containing the whole array, or no rows if it is null or empty.

    Filtering on a computed array instead would let predicate pushdown duplicate its expression in the scan.
    """
    return explode(F.filter(F.array(array), lambda items: size(items) > 0))


def collect_sorted(*cols: ColumnOrName) -> Column:
    """Aggregate a group's non-null values into a sorted array. Multiple columns are collected as structs."""
    return sort_array(collect_list(cols[0] if len(cols) == 1 else struct(*cols)))
