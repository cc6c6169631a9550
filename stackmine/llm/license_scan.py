"""Find short license notices in text, tolerating typos and OCR errors.

Texts and notices are normalised before matching: A to Z are lower-cased, and every run of
non-alphanumeric ASCII characters becomes one space. A notice that tolerates ``k`` edits is split into
``k + 1`` seeds, so any match contains at least one seed unchanged. An Aho-Corasick automaton finds all
seeds in a single pass, and fuzzy matching runs only on the few characters around each seed.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stackmine.llm.batches import Kernel, add_columns, clean_text, to_utf8_bytes

_SPACE = ord(" ")
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in range(256)
).lower()
# Letters and the digits that OCR commonly misreads them as.
_HOMOGLYPHS = {"b": "8", "g": "6", "i": "1", "l": "1", "o": "0", "s": "5"}


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies the license ``label``, matched within an edit distance of ``max_errors``.

    ``guard`` is a regex that must match at the start of the notice in the normalised text, where a space follows each word.
    ``short_name`` is a word in the phrase that a single edit could turn into a different name. It must
    be present, although its letters may be replaced by look-alike digits.
    """

    label: str
    wording: str
    max_errors: int = 0
    guard: str = ""
    short_name: str = ""


# License names, matched exactly wherever their words appear consecutively.
LICENSE_NAMES = (
    Notice("mit", "MIT License"),
    Notice("apache", "Apache License"),
    Notice("gpl", "General Public License"),
)

# Common notice wordings. Licenses that differ by only a few characters are all listed, and the closest match wins.
LICENSE_NOTICES = (
    Notice("agpl", "GNU Affero General Public License", 3),
    Notice("all-rights-reserved", "All rights reserved", 2),
    Notice("apache", "Apache License", 1),
    Notice("apache", "Licensed under the Apache License", 3),
    Notice("apache", "Apache License, Version 2.0", 2),
    Notice("boost", "Boost Software License", 2),
    Notice("bsd", "BSD 2-Clause License", 2, short_name="BSD"),
    Notice("bsd", "BSD 3-Clause License", 2, short_name="BSD"),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice("cc-by", "Licensed under CC BY 4.0", 2),
    Notice("cc-by", "Creative Commons Attribution", 3),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", 2),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 3),
    Notice("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0", 2),
    Notice(
        "cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives", 4
    ),
    Notice("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0", 2),
    Notice("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike", 4),
    Notice("cc-by-nd", "Licensed under CC BY-ND 4.0", 2),
    Notice("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 3),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", 2),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    Notice("cc0", "CC0 1.0 Universal", 1),
    Notice("epl", "Eclipse Public License", 2),
    Notice("gfdl", "GNU Free Documentation License", 3),
    Notice("gpl", "General Public License", 2),
    Notice("gpl", "GNU General Public License", 3),
    Notice("lgpl", "GNU Lesser General Public License", 3),
    Notice("lgpl", "GNU Library General Public License", 3),
    # The guard rejects false positives one edit away, such as "it license", "omit license" or the plural.
    Notice("mit", "MIT License", 1, guard="mit (?!licenses )"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        5,
    ),
    Notice("mpl", "Mozilla Public License", 2),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 5
    ),
    *(
        Notice(name.lower(), f"{prefix} {name} License", max_errors, short_name=name)
        for name in ("AGPL", "BSD", "EPL", "GPL", "ISC", "LGPL", "MIT", "MPL")
        for prefix, max_errors in (("under the", 1), ("Released under the", 2))
    ),
)


class _NoticeMatch(NamedTuple):
    start: int
    end: int
    errors: int
    number: int


def _normalise_text(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's bytes with case and separators normalised, and a mask that collapses runs of spaces."""
    codes = np.frombuffer(text.translate(_NORMALISATION_TABLE), np.uint8)
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    return codes, keep_mask


def _decode_normalised(codes: np.ndarray, keep_mask: np.ndarray) -> str:
    return codes[keep_mask].tobytes().decode().rstrip(" ")


def _short_name_pattern(wording: str, name: str) -> str:
    """Build a regex that matches ``name`` as a whole word or joined to its adjacent words in ``wording``."""
    if not name:
        return ""
    before, found, after = f" {wording} ".partition(f" {name.lower()} ")
    if not found:
        raise ValueError(f"{name} is not a word of '{wording}'")
    name_pattern = "".join(
        f"[{regex.escape(letter)}{_HOMOGLYPHS.get(letter, '')}]"
        for letter in name.lower()
    )
    return f" (?:{before.rpartition(' ')[2]})?{name_pattern}(?:{after.partition(' ')[0]})? "


class NoticeFinder:
    """Match a list of notices using a seed automaton and per-notice verification patterns."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._wordings = [
            _decode_normalised(*_normalise_text(notice.wording.encode()))
            for notice in notices
        ]
        self._patterns, seeds = [], defaultdict(list)
        for notice_index, (notice, wording) in enumerate(
            zip(notices, self._wordings, strict=True)
        ):
            if not 0 <= notice.max_errors < len(wording):
                raise ValueError(f"{notice} must be longer than its number of errors")
            boundaries = [
                len(wording) * seed // (notice.max_errors + 1)
                for seed in range(notice.max_errors + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                seeds[wording[start:end]].append((notice_index, end))
            fuzzy = regex.compile(
                f"(?:{regex.escape(wording)}){{e<={notice.max_errors}}}",
                regex.BESTMATCH,
            )
            conditions = notice.guard, _short_name_pattern(wording, notice.short_name)
            self._patterns.append((fuzzy, *map(regex.compile, conditions)))
        if not seeds:
            raise ValueError("there must be a notice to look for")
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def _matches(
        self, padded: str, notice_index: int, start: int
    ) -> Iterator[_NoticeMatch]:
        """Yield the whole-word spans near ``start`` that match a notice. ``padded`` has a space at both ends."""
        (fuzzy, guard, short_name), max_errors = (
            self._patterns[notice_index],
            self._notices[notice_index].max_errors,
        )
        stop = start + len(self._wordings[notice_index]) + 1

        def find_nearby_spaces(offset: int) -> list[int]:
            return [
                i
                for i in range(max(offset - max_errors, 0), offset + max_errors + 1)
                if padded.startswith(" ", i)
            ]

        for left, right in product(find_nearby_spaces(start), find_nearby_spaces(stop)):
            # Shifting either boundary by one character costs one edit.
            is_close = (
                left < right and abs(left - start) + abs(right - stop) <= max_errors
            )
            if (
                is_close
                and guard.match(padded, left + 1)
                and short_name.search(padded, left, right + 1)
            ):
                if match := fuzzy.fullmatch(padded, left + 1, right):
                    yield _NoticeMatch(
                        left, right - 1, sum(match.fuzzy_counts), notice_index
                    )

    def _verified(self, normalised: str) -> Iterator[_NoticeMatch]:
        """Yield the best verified match around each seed occurrence."""
        padded = f" {normalised} "
        candidates = {
            (notice_index, last + 1 - end)
            for last, postings in self._seeds.iter(normalised)
            for notice_index, end in postings
        }
        for candidate in candidates:
            if best := min(
                self._matches(padded, *candidate),
                key=lambda hit: hit.errors,
                default=None,
            ):
                yield best

    def _closest(self, hits: set[_NoticeMatch]) -> list[_NoticeMatch]:
        """Keep every hit of an exact notice, and resolve overlapping fuzzy hits to the highest-scoring one."""

        def ranking_key(hit: _NoticeMatch) -> tuple[int, int]:
            return len(self._wordings[hit.number]) - 3 * hit.errors, -hit.number

        def dedup_key(hit: _NoticeMatch) -> tuple[int, int, str]:
            return hit.start, hit.end, self._notices[hit.number].label

        exact_hits = [hit for hit in hits if not self._notices[hit.number].max_errors]
        fuzzy_hits = []
        # A wording can be listed as both exact and fuzzy, so deduplicate by span and label.
        exact_keys = set(map(dedup_key, exact_hits))
        for hit in sorted(hit for hit in hits if dedup_key(hit) not in exact_keys):
            if fuzzy_hits and hit.start < fuzzy_hits[-1].end:
                fuzzy_hits[-1] = max(fuzzy_hits[-1], hit, key=ranking_key)
            else:
                fuzzy_hits.append(hit)
        return sorted(exact_hits + fuzzy_hits)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and its notices, in the format described in ``scan_licenses``."""
        codes, keep_mask = _normalise_text(text)
        normalised = _decode_normalised(codes, keep_mask)
        n_words = normalised.count(" ") + bool(normalised)
        hits = self._closest(set(self._verified(normalised)))
        if not hits:
            return n_words, []
        source_offsets = np.flatnonzero(keep_mask[(codes & 0xC0) != 0x80])
        results, word_index, previous_start = [], 0, 0
        for start, end, errors, notice_index in hits:
            word_index = word_index + normalised.count(" ", previous_start, start)
            previous_start = start
            notice = self._notices[notice_index]
            score = 1 - errors / len(self._wordings[notice_index])
            results.append(
                (
                    notice.label,
                    notice.wording,
                    source_offsets[start],
                    source_offsets[end - 1] + 1,
                    word_index,
                    errors,
                    score,
                )
            )
        return n_words, results


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = LICENSE_NAMES + LICENSE_NOTICES,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``notices``: every ``(label, wording, start, end, word, errors, score)`` match in the full text.

    A match spans whole words. ``start`` and ``end`` (exclusive) are code point offsets into the
    original text, and ``word`` is the zero-based index of its first word. ``score`` is one minus the
    edits per character of the wording. Every occurrence of an exact notice is reported. Among overlapping
    fuzzy matches only the closest is reported, with ties going to the notice listed first. A null or
    empty text has no words and no notices, and duplicate rows get identical results.
    """
    notices = tuple(notices)
    # Validate the notices on the driver to fail before any task starts.
    NoticeFinder(notices)

    def make_kernel() -> Kernel:
        finder = NoticeFinder(notices)

        def kernel(texts: pa.Array) -> Iterator[tuple]:
            return zip(*map(finder.scan, to_utf8_bytes(texts)), strict=True)

        return kernel

    match_schema = "label: string, wording: string, start: bigint, end: bigint, word: bigint, errors: int, score: double"
    return add_columns(
        docs,
        clean_text(text_column),
        make_kernel,
        f"n_words bigint, notices array<struct<{match_schema}>>",
    )
