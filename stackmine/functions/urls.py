"""URL and path helpers. Values are never escaped, trimmed or case-folded."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    substring_index,
    when,
)

from stackmine.functions import ColumnOrName

_SCHEME_AND_HOST = r"\A(?:[^/]*://)?[^/]*+"


def parent_path(path: ColumnOrName) -> Column:
    """Return the part of the path before the last slash."""
    return regexp_replace(path, r"/[^/]*+\z", "")


def last_segment(path: ColumnOrName) -> Column:
    """Return the part after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def strip_trailing_slashes(path: ColumnOrName) -> Column:
    return rtrim(path, lit("/"))


def file_url() -> Column:
    """Build the file URL of a corpus row."""
    return concat("remote_path", lit("/"), "fname")


def resolve_path(folder_url: ColumnOrName, relative_path: ColumnOrName) -> Column:
    """Resolve a path against a folder URL. A leading slash is treated as relative, and ``..`` stops at the host."""

    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), path)
            .when(segment == "..", parent_path(path))
            .otherwise(concat(path, lit("/"), segment))
        )

    base_path = regexp_replace(folder_url, _SCHEME_AND_HOST, "")
    path = aggregate(split(relative_path, "/"), base_path, apply_segment)
    return concat(regexp_extract(folder_url, _SCHEME_AND_HOST, 0), path)
