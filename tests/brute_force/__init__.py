"""Plain-Python reference implementations of every query, processing one row or project at a time.

The modules mirror ``stackmine.queries``. A function named after a query takes an ``InputTables`` and
returns the expected rows as tuples. This package does not import the library under test.
"""

from tests.brute_force import (
    crawl,
    extraction,
    graph,
    inference,
    mining,
    quality,
    streams,
)
from tests.compare import assert_same_rows, collect_rows


def check(query_name, data, result):
    """Assert that ``result`` is a correct output for the query ``query_name``."""
    if hasattr(quality, query_name):
        getattr(quality, query_name)(data, collect_rows(result))
        return
    (module,) = (
        module
        for module in (crawl, extraction, graph, inference, mining, streams)
        if hasattr(module, query_name)
    )
    assert_same_rows(result, getattr(module, query_name)(data))
