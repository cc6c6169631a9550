"""String column helpers. "Blank" means a space or a tab, and no other whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_extract_all,
    substr,
    try_validate_utf8,
    when,
)

from stackmine.functions import ColumnOrName


def find_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def split_blanks(text: ColumnOrName) -> Column:
    """Split text on spaces and tabs into non-empty words."""
    return find_all(text, r"[^ \t]++")


def trim_blanks(text: ColumnOrName) -> Column:
    return btrim(text, lit(" \t"))


def strip_bom(text: Column) -> Column:
    """Remove a leading byte-order mark, if present."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8; return null if they are invalid."""
    return try_validate_utf8(data.cast("string"))
