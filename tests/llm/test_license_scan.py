"""The license notices in this file contain intentional misspellings."""

import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stackmine.llm import queries
from stackmine.llm.license_scan import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    Notice,
    NoticeFinder,
    scan_licenses,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_documents_df,
    read_sample_rows,
)

FINDER = NoticeFinder(LICENSE_NAMES + LICENSE_NOTICES)
TOLERANT_FINDER = NoticeFinder(LICENSE_NOTICES)
LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
LICENSE_TEXTS = [
    "MIT License",
    "é😀 mit\n\n--LICENSE mit_license, Apache license; general public license",
    "submit license, mit licenses, mit license, émit license, MİT license, general license",
    LONG_TEXT + "Apache License",
]


def _expected_phrase_matches(doc_id, text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    label_by_start = {
        start: label
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if tuple(words[start : start + len(phrase)]) == phrase
    }
    labels = ",".join(sorted(set(label_by_start.values())))
    return (
        doc_id,
        len(words),
        len(label_by_start),
        min(label_by_start, default=None),
        max(label_by_start, default=None),
        labels,
    )


def _edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_query_finds_all_exact_matches_without_false_positives(spark, tmp_path):
    rows = [
        *EDGE_CASE_DOCS,
        *enumerate(
            [*LICENSE_TEXTS, *(doc["text"] for doc in read_sample_rows("documents"))],
            50,
        ),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    findings = queries.license_findings(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in findings], [_expected_phrase_matches(*row) for row in rows]
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in findings
    )
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in findings
    )
    ids_with_notice = {
        doc_id
        for doc_id, text in rows
        if re.search("(?i)licen|rights reserved", text or "")
    }
    assert {row.doc_id for row in findings if row.labels} == ids_with_notice - {52}


def test_standalone_misspelled_name_is_a_fuzzy_match_but_not_an_exact_match(
    spark, tmp_path
):
    # These texts are synthetic and the typos are intentional.
    expected = {
        "The MIT Licence": (0, "", "mit", 1 - 1 / 11, "mit:4:15"),
        "Apache Licence 2.0": (0, "", "apache", 1 - 1 / 14, "apache:0:14"),
        "General Public Licence": (0, "", "gpl", 1 - 1 / 22, "gpl:0:22"),
        "the Genral Public Licence": (0, "", "gpl", 1 - 2 / 22, "gpl:4:25"),
        "GNU Lesser General Public Licence": (0, "", "lgpl", 1 - 1 / 33, "lgpl:0:33"),
        "MIT License, MIT Licnse": (1, "mit", "mit", 1.0, "mit:0:11,mit:13:23"),
        "omit license, it license, kit license, submit licence, mit licenses": (
            0,
            "",
            "",
            0.0,
            "",
        ),
    }
    create_documents_df(spark, list(enumerate(expected))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings_df = queries.license_findings(spark, str(tmp_path)).orderBy("doc_id")
    assert findings_df.select(
        "n_base", "base_labels", "labels", "score", "spans"
    ).collect() == list(expected.values())


@pytest.mark.parametrize(
    ("notice", "label", "errors"),
    [
        ("Releasd under the M1T\nLicense", "mit", 2),
        ("GNU Genral Pubblic Licence", "gpl", 3),
        ("Licensed under CC BY-NC 4.0", "cc-by-nc", 0),
        ("Licensed under CC BY-ND 4.0", "cc-by-nd", 0),
        ("Creative Commons Atribution-ShareAlike", "cc-by-sa", 1),
        ("ALL RÍGHTS  RESERVED", "all-rights-reserved", 1),
    ],
)
def test_reports_closest_match_with_span_in_original_text(notice, label, errors):
    text = f" …Ünïcode 😀 -- first; ({notice}). And more."
    n_words, (hit,) = NoticeFinder(LICENSE_NAMES + LICENSE_NOTICES).scan(text.encode())
    assert (hit[0], text[hit[2] : hit[3]], hit[4], hit[5]) == (label, notice, 3, errors)
    assert n_words == _expected_phrase_matches(None, text)[1]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 19), st.integers(0, 1), st.sampled_from(["", "x", "r", " "])
        ),
        max_size=4,
    )
)
def test_seeded_search_matches_brute_force(edits):
    pattern = text = "all rights reserved"
    for position, n_deleted, inserted in edits:
        text = text[:position] + inserted + text[position + n_deleted :]
    words = f"so {text} a end".split()
    ngrams = (
        " ".join(words[start:stop])
        for start in range(len(words))
        for stop in range(start + 1, len(words) + 1)
    )
    min_distance = min(_edit_distance(ngram, pattern) for ngram in ngrams)
    _, hits = NoticeFinder([Notice("arr", pattern, 2)]).scan(" ".join(words).encode())
    assert [hit[5] for hit in hits] == ([min_distance] if min_distance <= 2 else [])


def test_fuzzy_matching_does_not_confuse_similar_license_names():
    expected = {
        f"Released under the {name} License": [name.lower()]
        for name in ("GPL", "LGPL", "AGPL", "EPL", "MPL")
    }
    expected |= {
        "certified under the ISO license": [],
        "Released under the ZPL License": [],
    }
    expected |= {
        "Relesed under theLGPL License": ["lgpl"],
        "under the 8SD License": ["bsd"],
    }
    assert {
        text: [hit[0] for hit in FINDER.scan(text.encode())[1]] for text in expected
    } == expected


def _best_matching_notice(words):
    """Return ``[(label, edit distance)]`` for the best notice over all word n-grams, or ``[]`` if none matches."""
    candidates = []
    for index, notice in enumerate(LICENSE_NOTICES):
        pattern = " ".join(re.findall("[a-z0-9]+", notice.wording.lower()))
        short_name = notice.short_name.lower()
        for start, stop in combinations(range(len(words) + 1), 2):
            ngram = " ".join(words[start:stop])
            has_name = not short_name or re.search(
                rf"\b(the)?{short_name}(license|\d)?\b", ngram
            )
            if (
                has_name
                and abs(len(ngram) - len(pattern)) <= notice.max_errors
                and re.match(notice.guard, f"{ngram} ")
            ):
                if (distance := _edit_distance(ngram, pattern)) <= notice.max_errors:
                    candidates.append(
                        (len(pattern) - 3 * distance, -index, notice.label, distance)
                    )
    return [max(candidates)[2:]] if candidates else []


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(LICENSE_NOTICES),
    st.lists(
        st.tuples(
            st.integers(0, 40), st.integers(0, 1), st.sampled_from(["", " ", *"acdglm"])
        ),
        max_size=3,
    ),
)
def test_best_overlapping_notice_matches_brute_force(notice, edits):
    text = notice.wording.lower()
    for position, n_deleted, inserted in edits:
        text = text[:position] + inserted + text[position + n_deleted :]
    words = re.findall("[a-z0-9]+", text)
    _, hits = TOLERANT_FINDER.scan(text.encode())
    assert [(hit[0], hit[5]) for hit in hits] == _best_matching_notice(words)


def test_empty_input_returns_no_rows_and_invalid_notices_are_rejected(spark):
    empty_df = create_documents_df(spark, [])
    assert scan_licenses(empty_df).collect() == []
    for notices in (
        [],
        [Notice("any", "a", 1)],
        [Notice("any", "some words", short_name="word")],
    ):
        with pytest.raises(ValueError):
            scan_licenses(empty_df, notices)
