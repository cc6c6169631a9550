"""Extract imports, assignments and calls from Python source using the ``ast`` module.

This is the only step with no built-in Spark equivalent. Source is parsed but never executed, and
all logic that correlates events runs downstream in Spark.
"""

import ast
import sys
import warnings
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_type

from stackmine.functions.deep_syntax import parse_in_pieces

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EVENT_TYPE = pa.struct(
    [(field, pa.string()) for field in ("kind", "module", "name", "alias", "suffix")]
)
_SYNTAX_TYPE = pa.struct(
    [("parse_status", pa.string()), ("events", pa.list_(_EVENT_TYPE))]
)
_BLOCK_FIELDS = frozenset({"body", "handlers", "orelse", "finalbody", "cases"})
_LEAF_NODE_TYPES = (ast.Name, ast.Constant, ast.expr_context, ast.alias)


def _iter_call_chain(node: ast.AST) -> Iterator[tuple[ast.Call, tuple[str, str]]]:
    """Yield each call in a chain like ``a.b().c()``, with its root name and attribute suffix."""
    chain, suffix = [], ""
    while isinstance(node, ast.Call | ast.Attribute):
        chain.append(node)
        node = node.func if isinstance(node, ast.Call) else node.value
    root = node.id if isinstance(node, ast.Name) else type(node).__name__.lower()
    for chain_node in reversed(chain):
        if isinstance(chain_node, ast.Call):
            yield chain_node, (root, suffix)
        else:
            suffix += f".{chain_node.attr}"


def _child_statements(node: ast.AST) -> list[ast.AST]:
    """Return the nodes in a statement's blocks, skipping expressions because they cannot contain imports."""
    return [
        child
        for field in node._fields
        if field in _BLOCK_FIELDS
        for child in getattr(node, field)
    ]


def _event_children(node: ast.AST) -> list[ast.AST]:
    """Return the child nodes that may be or contain an event."""
    children = []
    for field in node._fields:
        value = getattr(node, field, None)
        children += value if isinstance(value, list) else [value]
    return [
        child
        for child in children
        if isinstance(child, ast.AST) and not isinstance(child, _LEAF_NODE_TYPES)
    ]


def _iter_events(tree: ast.AST, with_calls: bool) -> Iterator[tuple]:
    get_children = _event_children if with_calls else _child_statements
    stack, callees = [tree], {}
    while stack:
        match node := stack.pop():
            case ast.Call():
                if node not in callees:
                    callees.update(_iter_call_chain(node))
                root, suffix = callees.pop(node)
                yield "call", None, root, None, suffix
            case ast.Import():
                yield from (
                    ("import", name.name, name.name, name.asname, None)
                    for name in node.names
                )
            case ast.ImportFrom(level=0):
                yield from (
                    ("from", node.module, name.name, name.asname, None)
                    for name in node.names
                )
            case ast.Assign(value=ast.Name(id=value)) if with_calls:
                for target in node.targets:
                    match target:
                        case ast.Name(id=alias) | ast.Attribute(
                            value=ast.Name(id=alias)
                        ):
                            yield "assign", None, value, alias, None
        stack += reversed(get_children(node))


def _parse(source: str) -> ast.Module:
    try:
        return ast.parse(source)
    # The parser raises these errors on chains of thousands of operators or branches.
    except (MemoryError, RecursionError):
        return parse_in_pieces(source)


def _extract_events(text: str | None, with_calls: bool) -> tuple[str, list[tuple]]:
    if text is None:
        return "unreadable", []
    try:
        tree = _parse(text.removeprefix("\N{BYTE ORDER MARK}"))
    # Valid source splits into shallow pieces, so a piece that is still too deeply nested is not valid Python.
    except (SyntaxError, ValueError, MemoryError, RecursionError):
        return "syntax_error", []
    return "ok", list(_iter_events(tree, with_calls))


def parse_python_syntax(text: Column, with_calls: bool | Column) -> Column:
    """Parse source into ``struct<parse_status, events>``, with status ``ok``, ``syntax_error`` or ``unreadable``.

    Events are listed in AST pre-order, as ``struct<kind, module, name, alias, suffix>``:

    - ``import`` and ``from``: ``name`` is imported from ``module``, optionally as ``alias``. Relative
      imports are excluded.
    - ``assign``: the bare ``name`` is assigned to ``alias`` or to one of its attributes.
    - ``call``: ``name`` followed by the attribute path ``suffix`` is called.

    The last two kinds are emitted only when ``with_calls`` is true. It may be a per-row condition.
    """

    def parse_batch(texts: pa.Array, with_calls_flags: pa.Array) -> pa.Array:
        cached_extract = cache(_extract_events)
        with warnings.catch_warnings(action="ignore"):
            return pa.array(
                list(
                    map(cached_extract, texts.to_pylist(), with_calls_flags.to_pylist())
                ),
                _SYNTAX_TYPE,
            )

    # Mark the UDF nondeterministic, or the optimizer would inline it into filters and parse each file twice.
    return arrow_udf(parse_batch, from_arrow_type(_SYNTAX_TYPE)).asNondeterministic()(
        text, lit(with_calls)
    )
