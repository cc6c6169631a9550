"""Extract the visible text, declared language and URL components of a web page."""

import re
from html import unescape

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    when,
)

# An unclosed comment, script or style element extends to the end of the page, as in a browser.
_HIDDEN_PATTERN = r"!--.*?(?:-->|\z)|(script|style)(?=[\s/>]).*?(?:</\1\s*+>|\z)"
# A nav element matches only if it closes before another opens, so no part of a page is scanned more than twice.
_NAVIGATION_PATTERN = r"nav(?=[\s>])(?:[^<]++|<(?!/?nav[\s/>]))*+</nav\s*+>"
_MARKUP_PATTERN = rf"(?is)<(?:{_HIDDEN_PATTERN}|{_NAVIGATION_PATTERN}|[a-z/!?][^>]*+>?)"
_CHARACTER_REFERENCE = re.compile(rb"&#?\w{1,10};")
_PRIMARY_SUBTAG_PATTERN = r"""\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])"""
_LANGUAGE_PATTERNS = (
    rf"(?i)<html(?=\s)[^<>]*?\s(?:xml:)?lang{_PRIMARY_SUBTAG_PATTERN}",
    rf"(?i)<meta(?=\s[^<>]*?content-language)[^<>]*?\scontent{_PRIMARY_SUBTAG_PATTERN}",
)
_HOST_PATTERN = (
    r"^\s*+(?:[a-z][a-z0-9+.-]*+:(?=//))?(?://)?(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)"
)
# Second-level domains that act as public suffixes under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|go|gob|gouv|gov|ne|net|or|org"


def extract_visible_text(html: Column) -> Column:
    """Strip the markup from a page, leaving character references for ``decode_character_references``."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def decode_character_references(text: bytes) -> bytes:
    """Decode references to letters, such as ``&eacute;``, in UTF-8 text and replace all others with spaces."""

    def decode_match(match: re.Match) -> bytes:
        decoded = unescape(match[0].decode())
        return decoded.encode() if decoded.isalpha() else b" "

    return _CHARACTER_REFERENCE.sub(decode_match, text)


def extract_declared_language(html: Column) -> Column:
    """Return the language code (e.g. ``en``) of the ``html`` tag, else of a Content-Language ``meta`` tag, or null."""
    matches = array(
        *(regexp_extract(html, pattern, 1) for pattern in _LANGUAGE_PATTERNS)
    )
    return lower(get(array_remove(matches, ""), 0))


def extract_host(url: Column) -> Column:
    """Return the lowercase host name, or an empty string if there is none."""
    return rtrim(
        regexp_extract(lower(coalesce(url, lit(""))), _HOST_PATTERN, 1), lit(".")
    )


def extract_tld(host_name: Column) -> Column:
    """Return the top-level domain, or an empty string for an IP address or a name without dots."""
    return regexp_extract(host_name, r"\.([a-z][a-z0-9-]*+)$", 1)


def extract_registered_domain(host_name: Column) -> Column:
    """Return the registered domain, or the full host name if it has no suffix."""
    has_second_level_suffix = host_name.rlike(
        rf"\.(?:{_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}$"
    )
    domain = when(has_second_level_suffix, substring_index(host_name, ".", -3))
    return domain.when(
        extract_tld(host_name) != "", substring_index(host_name, ".", -2)
    ).otherwise(host_name)
