"""Compare query results as multisets of rows."""

import math
from datetime import UTC, datetime


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_rows(result):
    """Convert a DataFrame, an Arrow table or an iterable of rows to a list of nested tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if hasattr(result, "to_pydict"):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [_normalize_value(tuple(row)) for row in result]


def _row_sort_key(row):
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    actual = sorted(collect_rows(actual), key=_row_sort_key)
    expected = sorted(collect_rows(expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected) :] or expected[len(actual) :])[:3]}"
