"""Parse pip requirements files. Each file stays in a single row, so no shuffle is needed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
)

from stackmine.functions import installs
from stackmine.functions.arrays import flat_map
from stackmine.functions.text import find_all, trim_blanks, strip_bom

# Captures a line up to its comment, environment marker or version specifier. Skips lines that start
# with a long option or with three digits, which is how saved HTTP error pages start.
_REQUIREMENT_LINE = (
    r"(?<![^\r\n])[ \t]*+(?!--|[0-9]{3})((?:[^\r\n#;<>=!~]++|[=!~](?!=))*+)[^\r\n]*+"
)


def parse_lines(text: Column) -> Column:
    """Return requirement lines as ``array<struct<line_no, line_text>>``; ``line_no`` also counts skipped lines."""

    def clean_line(line: Column, index: Column) -> Column:
        line_text = trim_blanks(regexp_extract(line, _REQUIREMENT_LINE, 1))
        return struct((index + 1).alias("line_no"), line_text.alias("line_text"))

    all_lines = transform(split(strip_bom(text), r"\r\n?|\n"), clean_line)
    return F.filter(all_lines, lambda line: line["line_text"] != "")


def _parse_line_operands(arguments: Column) -> Column:
    return installs.parse_pip_operands(regexp_replace(arguments, r"[ \t]++", "\n"))


def parse_operands(text: Column) -> Column:
    """Return the pip operands of every line as ``array<struct<marker, mention, line_no>>``."""

    def parse_line(line: Column) -> Column:
        return transform(
            _parse_line_operands(line["line_text"]),
            lambda operand: operand.withField("line_no", line["line_no"]),
        )

    return flat_map(parse_lines(text), parse_line)


def extract_mentions(text: Column) -> Column:
    """Return the file's package mentions, in order, as ``array<struct<pkg_system, kind, mention>>``."""
    # Parse the file as one command. An empty word after each line stops an option from consuming the next line.
    arguments = array_join(find_all(strip_bom(text), _REQUIREMENT_LINE, 1), "\n\n")
    return installs.classify_pip(_parse_line_operands(arguments))
