"""Extract imports with regular expressions from Python source that fails to parse, typically Python 2."""

import keyword

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, regexp_replace, transform, translate

from stackmine.functions.arrays import flat_map
from stackmine.functions.text import find_all, strip_bom

_LONG_STRINGS = [
    rf"{quote}{{3}}(?:[^{quote}\\]++|\\.|(?!{quote}{{3}}){quote})*+(?:{quote}{{3}})?"
    for quote in "'\""
]
_SHORT_STRINGS = [
    rf"{quote}(?:[^{quote}\\\r\n]++|\\\r\n|\\.)*+{quote}?" for quote in "'\""
]
_COMMENT_OR_STRING = (
    r"(?s)#[^\r\n]*+|\\(?:\r\n?|\n)|"
    + rf"""(?=(['"]))(?:{"|".join(_LONG_STRINGS + _SHORT_STRINGS)})"""
)

# Keywords reserved in both Python 2.7 and Python 3.
_KEYWORDS = sorted(
    set(keyword.kwlist) - {"False", "True", "async", "await", "nonlocal"}
)
_GAP, _ANY_GAP = r"[ \t\f]*+", r"[ \t\f\r\n]*+"
_NAME = rf"(?!(?:{'|'.join(_KEYWORDS)})\b)(?!\d)\w++"
_MODULE = rf"{_NAME}(?:{_GAP}\.{_GAP}{_NAME})*+"


def _list_pattern(item: str, whitespace: str = _GAP) -> str:
    aliased = (
        rf"{whitespace}{item}(?:{whitespace}as\b{whitespace}{_NAME})?+{whitespace}"
    )
    return rf"{aliased}(?:,{aliased})*+"


_STATEMENT_END = rf"{_GAP}(?![^\r\n;])"
_IMPORT_TARGETS = rf"{_GAP}(?:\*|\({_list_pattern(_NAME, _ANY_GAP)},?+{_ANY_GAP}\)|{_list_pattern(_NAME)})"
# Matches an import statement through its module names. A lookahead checks that the rest is well-formed.
_IMPORT_STATEMENT = (
    rf"(?U)(?<![^\r\n;:]){_GAP}"
    rf"(?:import\b{_list_pattern(_MODULE)}(?={_STATEMENT_END})|from\b{_GAP}{_MODULE}(?={_GAP}import\b{_IMPORT_TARGETS}{_STATEMENT_END}))"
)


def scan_imports(text: Column) -> Column:
    """Return the distinct modules in well-formed absolute import statements, ignoring strings and comments."""

    def extract_modules(statement: Column) -> Column:
        names = find_all(
            statement, rf"(?U)(?:\A{_GAP}(?:import|from)|,){_GAP}({_MODULE})", 1
        )
        return transform(names, lambda name: translate(name, " \t\f", ""))

    # Keep each string's opening quote so that an import statement containing a string literal stays invalid.
    code = regexp_replace(strip_bom(text), _COMMENT_OR_STRING, " $1")
    return array_distinct(flat_map(find_all(code, _IMPORT_STATEMENT), extract_modules))
