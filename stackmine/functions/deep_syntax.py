"""Parse Python source that exceeds the built-in parser's depth limit, such as a generated sum of 10,000 terms.

A single pass over the tokens tracks the span and depth of each subexpression. Deep subexpressions are
extracted and replaced with short placeholders of the same precedence, so the surrounding code stays as
valid or invalid as before. Long ``elif`` chains are also split. Each fragment is then parsed separately
and the ASTs are merged. Syntax validation is left to the built-in parser.
"""

import ast
import io
import keyword
import sys
import tokenize
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Python operators from lowest to highest precedence. Prefix operators are written with `_` as their operand.
_PRECEDENCE = [
    ["lambda:_", "if _ else"],
    ["or"],
    ["and"],
    ["not _"],
    ["<", ">", "==", "!=", "<=", ">=", "in", "not", "is"],
    ["|"],
    ["^"],
    ["&"],
    ["<<", ">>"],
    ["+", "-"],
    ["*", "/", "//", "%", "@"],
    ["+ _", "- _", "~ _"],
    ["**"],
    ["await _"],
]
_OPERATOR_PRECEDENCE = {
    operator: precedence
    for precedence, operators in enumerate(_PRECEDENCE, 1)
    for operator in operators
}
# A chain of these operators parses to one n-ary node, so it is never deep and a partial chain is not a subexpression.
_FLAT_PRECEDENCES = {_OPERATOR_PRECEDENCE[operator] for operator in ("or", "and", "<")}
_TOKEN_KINDS = {
    tokenize.NUMBER: "atom",
    tokenize.STRING: "string",
    tokenize.FSTRING_START: 'f"',
    tokenize.FSTRING_END: '"',
}
_LAYOUT_TOKENS = {tokenize.NL, tokenize.COMMENT, tokenize.INDENT, tokenize.DEDENT}
_OPENERS = ("(", "[", "{", 'f"')
_CLOSERS = (")", "]", "}", '"')


class _Span(NamedTuple):
    """The source range of a token, a complete operand, or an operator with the operands consumed so far."""

    kind: str
    start: int
    end: int
    depth: int = 0


@dataclass
class _NestingLevel:
    """Parser state for an open bracket or a statement. ``lambda``, ``for`` and ``if`` stay on the operator stack until matched."""

    kind: str
    start: int = 0
    depth: int = 0
    operators: list[_Span] = field(default_factory=list)
    operand: _Span | None = None


def _token_kind(token: tokenize.TokenInfo) -> str:
    if token.type not in (tokenize.NAME, tokenize.OP):
        return _TOKEN_KINDS.get(token.type, "")
    if token.string in ("None", "True", "False", "..."):
        return "atom"
    return (
        "name"
        if token.type == tokenize.NAME and not keyword.iskeyword(token.string)
        else token.string
    )


def _logical_lines(source: str) -> Iterator[tuple[int, list[_Span]]]:
    """Yield the indentation level and tokens of each logical line."""
    line_starts = [0, 0, *accumulate(len(line) + 1 for line in source.split("\n"))]
    indent_level = 0
    tokens = []
    for token in tokenize.generate_tokens(io.StringIO(source).readline):
        indent_level += (token.type == tokenize.INDENT) - (
            token.type == tokenize.DEDENT
        )
        if token.type in (tokenize.NEWLINE, tokenize.ENDMARKER):
            if tokens:
                yield indent_level, tokens
            tokens = []
        elif token.type not in _LAYOUT_TOKENS:
            tokens.append(
                _Span(
                    _token_kind(token),
                    *(
                        line_starts[row] + column
                        for row, column in (token.start, token.end)
                    ),
                )
            )


def _expression_tokens(tokens: Iterable[_Span], in_pattern: bool) -> Iterator[_Span]:
    """Mask the kind of tokens that only resemble expressions: imports, and match patterns except for dotted names."""
    prev_kind = ";"
    in_import = False
    bracket_depth = 0
    for token in tokens:
        kind = token.kind
        bracket_depth += (kind in _OPENERS) - (kind in _CLOSERS)
        in_pattern = in_pattern and (bracket_depth > 0 or kind not in ("if", ":"))
        in_import = (
            kind == "import"
            or (kind == "from" and prev_kind in (";", ":"))
            or (in_import and kind != ";")
        )
        # Only a name may follow a dot. Replacing anything else with a placeholder would hide the syntax error.
        is_masked = in_import or (
            (in_pattern or prev_kind == ".") and kind not in ("name", ".")
        )
        if (prev_kind, kind) not in (("not", "in"), ("is", "not")):
            yield token._replace(kind="") if is_masked else token
        prev_kind = kind


class _SourceSplitter:
    """Split source into an ``outline`` and ``pieces`` keyed by placeholder name, each limited to roughly ``max_depth``."""

    def __init__(self, source: str, max_depth: int):
        self._source = source
        self._max_depth = max_depth
        self._cuts = []
        self.marker = f"_{uuid.uuid4().hex}"
        self.pieces = {}
        is_match, elif_counts = {}, {}
        for indent_level, tokens in _logical_lines(source):
            first = tokens[0]
            is_match[indent_level] = (
                source[first.start : first.end] == "match" and tokens[-1].kind == ":"
            )
            elif_counts[indent_level] = (
                elif_counts.get(indent_level, 0) + 1 if first.kind == "elif" else 0
            )
            elif_counts[indent_level + 1] = 0
            if first.kind == "elif" and elif_counts[indent_level] % max_depth == 0:
                indent = source[source.rfind("\n", 0, first.start) + 1 : first.start]
                self._cuts.append(
                    (first.start, first.start, f"if {self.marker}: pass\n{indent}")
                )
            self._levels = [_NestingLevel("statement")]
            prev_kind = ""
            for token in _expression_tokens(
                tokens[is_match[indent_level] :], is_match.get(indent_level - 1, False)
            ):
                self._take(token, prev_kind)
                prev_kind = token.kind
            self._separate()
        self.outline = self._take_text(0, len(source))

    def _take_text(self, start: int, end: int) -> str:
        parts = []
        while self._cuts and self._cuts[-1][0] >= start:
            cut_start, cut_end, placeholder = self._cuts.pop()
            parts += self._source[cut_end:end], placeholder
            end = cut_start
        return self._source[start:end] + "".join(reversed(parts))

    def _finish(
        self, start: int, end: int, depth: int, template: str | None = None
    ) -> None:
        """Set the current operand. Given a ``template``, extract a deep span and substitute its name for the first ``_``."""
        if template and depth >= self._max_depth:
            name = f"{self.marker}_{len(self.pieces)}"
            padding = " " if self._source[start - 1 : start].strip() else ""
            self.pieces[name], depth = self._take_text(start, end), 0
            self._cuts.append(
                (start, end, f"{padding}{template.replace('_', name, 1)} ")
            )
        self._levels[-1].operand = _Span("operand", start, end, depth)

    def _reduce(self, min_precedence: int) -> None:
        level = self._levels[-1]
        while (
            level.operators
            and _OPERATOR_PRECEDENCE.get(level.operators[-1].kind, 0) >= min_precedence
        ):
            kind, start, _, depth = level.operators.pop()
            template = (
                None
                if _OPERATOR_PRECEDENCE[kind] in _FLAT_PRECEDENCES
                else kind if kind.endswith("_") else f"_ {kind} _"
            )
            if level.operand:
                self._finish(
                    start,
                    level.operand.end,
                    max(depth, level.operand.depth) + 1,
                    template,
                )

    def _push(self, kind: str, first_span: _Span) -> None:
        self._levels[-1].operators.append(first_span._replace(kind=kind))
        self._levels[-1].operand = None

    def _awaits(self, kind: str) -> bool:
        return [operator.kind for operator in self._levels[-1].operators[-1:]] == [kind]

    def _separate(self) -> None:
        """End the current expression. An unmatched ``if`` belongs to a comprehension or a guard."""
        level = self._levels[-1]
        self._reduce(1)
        level.depth, level.operand = (
            max(level.depth, level.operand.depth if level.operand else 0),
            None,
        )
        while self._awaits("if"):
            level.depth = max(level.depth, level.operators.pop().depth)

    def _open(self, token: _Span, extends_operand: bool) -> None:
        is_field = self._levels[-1].kind in ('f"', "format")
        if not extends_operand:
            self._separate()
        self._levels.append(
            _NestingLevel("field" if is_field else token.kind, token.start)
        )

    def _close(self, end: int) -> None:
        self._separate()
        inner = self._levels.pop()
        outer = self._levels[-1]
        _, start, _, depth = outer.operand or _Span("", inner.start, end)
        # The outermost brackets may belong to a def, class or with statement, so they must not trigger a split.
        depth = max(depth, inner.depth if len(self._levels) > 1 else 0) + 1
        self._finish(start, end, depth, "_._" if inner.kind in "([{" else None)

    def _take(self, token: _Span, prev_kind: str) -> None:
        level, kind = self._levels[-1], token.kind
        operand = level.operand
        is_string_concat = (
            operand and prev_kind in ("string", '"') and kind in ("string", 'f"')
        )
        if kind in _OPENERS:
            self._open(token, is_string_concat or kind in ("(", "[") or not operand)
        elif kind in _CLOSERS and len(self._levels) > 1:
            self._close(token.end)
        elif is_string_concat:
            self._finish(operand.start, token.end, operand.depth)
        elif operand and (prev_kind, kind) == (".", "name"):
            self._finish(operand.start, token.end, operand.depth + 1, "_._")
        elif kind in ("name", "atom", "string"):
            if operand:
                self._separate()
            self._finish(token.start, token.end, 0)
        elif not operand and (kind == "lambda" or f"{kind} _" in _OPERATOR_PRECEDENCE):
            self._push(kind if kind == "lambda" else f"{kind} _", token)
        elif operand and (kind in _OPERATOR_PRECEDENCE or kind in ("if", "else")):
            self._take_infix(kind)
        elif not (operand and kind == "."):
            self._take_separator(token)

    def _take_infix(self, kind: str) -> None:
        level = self._levels[-1]
        # Conditional expressions and ** are right-associative, so operators of equal precedence stay on the stack.
        self._reduce(_OPERATOR_PRECEDENCE.get(kind, 1) + (kind in ("if", "**")))
        if kind == "in" and self._awaits("for"):
            self._take_separator(level.operand._replace(kind=kind))
        elif kind != "else":
            self._push(kind, level.operand)
        elif self._awaits("if"):
            if_span = level.operators.pop()
            self._push(
                "if _ else",
                if_span._replace(depth=max(if_span.depth, level.operand.depth)),
            )
        else:
            self._separate()

    def _take_separator(self, token: _Span) -> None:
        level = self._levels[-1]
        self._separate()
        if token.kind == "for":
            self._push("for", token)
        elif token.kind == "in" and self._awaits("for"):
            level.operators.pop()
        elif token.kind == ":" and self._awaits("lambda"):
            self._push("lambda:_", level.operators.pop()._replace(depth=level.depth))
        elif token.kind == ":" and level.kind == "field":
            level.kind = "format"


def _parse_fragment(text: str, context: ast.expr_context | None) -> ast.expr:
    match context:
        case ast.Store():
            return ast.parse(f"[{text}] = 0").body[0].targets[0].elts[0]
        case ast.Del():
            return ast.parse(f"del [{text}]").body[0].targets[0].elts[0]
    return ast.parse(f"({text})", mode="eval").body


def _resolve_placeholder(node: object, fragments: dict[str, str]) -> object:
    """Return the parsed fragment for a placeholder node, or any other node unchanged."""
    while isinstance(node, ast.expr):
        names = [
            child.id
            for child in ast.iter_child_nodes(node)
            if isinstance(child, ast.Name) and child.id in fragments
        ]
        if not names:
            break
        node = _parse_fragment(fragments.pop(names[0]), getattr(node, "ctx", None))
    return node


def _merge_elif_chains(nodes: Iterable[object], marker: str) -> Iterator[object]:
    """Yield the nodes, reattaching each ``elif`` chain that starts at ``marker`` to the end of the previous chain."""
    tail = None
    for node in nodes:
        if isinstance(node, ast.If) and getattr(node.test, "id", None) == marker:
            while tail.orelse:
                (tail,) = tail.orelse
            tail.orelse = node.orelse
        else:
            yield (tail := node)


def parse_in_pieces(source: str, max_depth: int = 16) -> ast.Module:
    """Parse ``source`` with the same result or error as ``ast.parse``, but without its depth limit.

    Only node positions and the label text of self-documenting f-string fields such as ``{x=}`` differ.
    """
    try:
        splitter = _SourceSplitter(io.StringIO(source, newline=None).read(), max_depth)
    except tokenize.TokenError as error:
        raise SyntaxError(error.args[0]) from error
    nodes = [ast.parse(splitter.outline)]
    for node in nodes:
        for name, value in ast.iter_fields(node):
            if isinstance(value, list):
                value[:] = _merge_elif_chains(
                    [_resolve_placeholder(item, splitter.pieces) for item in value],
                    splitter.marker,
                )
            else:
                setattr(node, name, _resolve_placeholder(value, splitter.pieces))
        if isinstance(node, ast.AugAssign | ast.AnnAssign) and isinstance(
            node.target, ast.Tuple | ast.List
        ):
            raise SyntaxError("this assignment takes a single target")
        nodes += ast.iter_child_nodes(node)
    return nodes[0]
