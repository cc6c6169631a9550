"""Test that chunked parsing matches ``ast.parse`` and also handles source nested too deeply for it."""

import ast
import re
import warnings
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import stackmine
from stackmine.functions.deep_syntax import parse_in_pieces

STATEMENTS = [
    "x = -a ** -b ** c * d + e @ f << g & h ^ i | j < k is not l not in m and not not not n or await o.p.q.r",
    "for a.b.c.d, *e in f if g else h if i else j if k else lambda l, /, m=lambda: n + o + p + q, *r: s: pass",
    "[a + b + c + d async for (((e, f))) in g.h.i.j if not k if l for m in n] + {**a.b.c.d, e: -f}[1:-g.h.i.j]",
    "with (a.b.c.d as ((([e]))), f(g(h(i(j))), k=l.m.n.o) as p.q.r.s): del (((t.u.v.w))), x[0][1][2]",
    "match -a.b.c.d:\n case a.b.c.d(e=[[[f]]]) | {g.h.i.j: -1 + 2j} | 1 | 2 | 3 if k.l.m.n: case.a.b.c()",
    "@a.b.c.d\ndef f[T: a.b.c.d](g=h(i(j(k)))) -> l.m.n.o: from a.b.c.d import e; return (yield from f.g.h.i)",
    "class A[T](b[c[d[e]]]):\r\n\timport a.b.c.d\r\n\ttype X[T: a[b[c]]] = a | b | c | d\r\n\t(((e))) += 1",
    "'é' f'{a.b.c.d!r:{e + f + g + h}>{ {i: {j: {k}}} }}(' '''\nü'''.a.b(  # )\n).c + \\\n 1if x else[[[y]]]",
    "if a: b\nelif c:\n  if d: e\n  elif f: g\n  elif h: i\n  elif j: k\n"
    + "elif l: m\n" * 7
    + "else:\n  if n: o",
    "match(a)(b)(c)(d); print(f'{x}'.a.b.c, (y := a + b + c + d), *e.f.g.h); raise a.b.c.d from e.f.g.h",
]
INSERTIONS = [
    "",
    *"( ) ] { , : = . - * ** not in is if else elif for lambda await as := ; x 1 's' f'{a}' or".split(),
]
DEEPLY_NESTED_SOURCES = {
    "sum": "x = f()" + " + 1" * 12_000,
    "branches": "if x: pass\n" + "elif x: pass\n" * 7_000 + "else: f()",
    "choices": "x = " + "1 if x else " * 7_000 + "f()",
    "attributes": "f()" + ".a[0]" * 7_000 + " = 1",
    "powers": "2 ** -" * 7_000 + "f()",
    "negations": "not " * 7_000 + "f()",
    "lambdas": "lambda a, b=1: " * 7_000 + "f()",
    "defaults": "lambda a=" * 2_000 + "f()" + ": 0" * 2_000,
    "brackets": "(x or 1 if x else not -" * 199 + "f()" + ")" * 199,
    "formatted": "f'{f()" + " + 1" * 12_000 + "}'",
    "pattern": "match f():\n case a" + ".b" * 12_000 + ": pass",
}


def _parse_outcome(parse, *args):
    """Return the AST dump, minus the source text echoed by f-string fields like ``{x = }``, or None on a syntax error."""
    try:
        with warnings.catch_warnings(action="ignore"):
            return re.sub(r"value='[^']* = '", "", ast.dump(parse(*args)))
    except SyntaxError:
        return None


def test_parsing_in_small_chunks_matches_ast_parse():
    package_files = sorted(Path(stackmine.__file__).parent.glob("[fo]*/*.py"))
    for source in [*STATEMENTS, *(path.read_text("utf-8") for path in package_files)]:
        assert (
            _parse_outcome(parse_in_pieces, source, 3)
            == _parse_outcome(ast.parse, source)
            is not None
        )


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    st.sampled_from(STATEMENTS),
    st.integers(0, 200),
    st.integers(0, 1),
    st.sampled_from(INSERTIONS),
)
def test_chunked_parsing_matches_ast_parse_on_mutated_source(
    statement, position, n_removed, insertion
):
    tokens = re.findall(r"(?s)\w+|.", statement)
    position %= len(tokens)
    source = "".join(
        [*tokens[:position], f" {insertion} ", *tokens[position + n_removed :]]
    )
    assert _parse_outcome(parse_in_pieces, source, 3) == _parse_outcome(
        ast.parse, source
    )


@pytest.mark.parametrize("name", DEEPLY_NESTED_SOURCES)
def test_deep_nesting_preserves_calls_and_reports_later_syntax_errors(name):
    with pytest.raises((MemoryError, RecursionError)):
        ast.parse(DEEPLY_NESTED_SOURCES[name])
    assert [
        node.func.id
        for node in ast.walk(parse_in_pieces(DEEPLY_NESTED_SOURCES[name]))
        if isinstance(node, ast.Call)
    ] == ["f"]
    with pytest.raises(SyntaxError):
        parse_in_pieces(f'{DEEPLY_NESTED_SOURCES[name]}\nprint "x"')
