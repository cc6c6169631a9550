"""All keys, tokens and passwords in this file are fake test data."""

import hashlib
import math
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stackmine.llm import queries
from stackmine.llm.secret_scan import (
    fit_secret_model,
    generate_labelled_samples,
    scan_secrets,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_documents_df,
    sample_dir,
    read_sample_rows,
)

HEX = "0123456789abcdef01234567"
UNLABELED_SECRET = "q7Zp2LxV9rTb4KmW8sYd1NcF6hJg3RuE"
TEXTS_WITH_SECRETS = [
    f'é😀 TOKEN = "{HEX}" and {HEX[:-1]} and {HEX.upper()}',
    "api_key:'abc.def' apikey=short Passwd\"  =  x+y/z== secret\n=abcdefgh",
    "token=token=abcdefgh toKen=abcdefgh ſecret=abcdefgh",
    "AKIA" + "MADEUP0123456789 AKIA" + "TOOSHORT0123456 xAKIAAKIA" + "MADEUP012345",
    LONG_TEXT + "password: hunter2",
    "f" * 1_200_000,
]


def _find_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(
        generate_labelled_samples(queries.read_table(spark, sample_dir(), "documents"))
    )


def test_pattern_spans_match_reference_regex_search(spark, model):
    rows = [*EDGE_CASE_DOCS, *enumerate(TEXTS_WITH_SECRETS, 100)]
    scanned_rows = (
        scan_secrets(create_documents_df(spark, rows), model)
        .select("doc_id", "secrets")
        .collect()
    )
    actual = [
        (doc_id, [span[:3] for span in spans if span.kind != "random"])
        for doc_id, spans in scanned_rows
    ]
    assert_same_rows(
        actual, [(doc_id, _find_pattern_spans(text or "")) for doc_id, text in rows]
    )


def test_detects_unlabelled_key_and_ignores_long_identifier(spark, model):
    text = f"Über getCustomerAccountBalanceHistory2 use {UNLABELED_SECRET}, and secret={UNLABELED_SECRET}"
    spans = scan_secrets(create_documents_df(spark, [(1, text)]), model).first().secrets
    assert [(span.kind, text[span.value_start : span.end]) for span in spans] == [
        ("random", UNLABELED_SECRET),
        ("assign", UNLABELED_SECRET),
    ]


def test_distinguishes_unseen_keys_from_real_identifiers(model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 48)))
        for _ in range(1000)
    ]
    identifiers = sorted(
        {
            name
            for module in (np, np.testing, pa, pytest, F)
            for name in dir(module)
            if len(name) >= 20
        }
    )
    assert len(identifiers) > 50
    assert np.mean(model.evidence(keys) >= 12) > 0.95
    assert np.mean(model.evidence(identifiers) >= 12) < 0.03


def test_model_learns_from_provided_labels(spark):
    samples = [
        ("abab" * 50, True),
        ("cdcd" * 50, False),
        (None, True),
        ("", False),
        ("abab", None),
    ]
    model = fit_secret_model(
        spark.createDataFrame(samples, "text string, is_random boolean")
    )
    positive_score, negative_score, empty_score = model.evidence(
        ["ababab", "cdcdcd", ""]
    )
    assert negative_score < empty_score == 0 < positive_score


def _reference_log_likelihood(text, samples):
    """Return the log2-likelihood of ``text`` under a 68-symbol Markov model trained on ``samples``."""
    training_trigrams = [
        f"^^{sample}"[position : position + 3]
        for sample in samples
        for position in range(len(sample))
    ]
    log_likelihood = 0
    for position in range(len(text)):
        trigram, probability = f"^^{text}"[position : position + 3], 1 / 68
        for context_start in (2, 1, 0):
            next_chars = [
                other[2]
                for other in training_trigrams
                if other[context_start:2] == trigram[context_start:2]
            ]
            probability = (next_chars.count(trigram[2]) + 40 * probability) / (
                len(next_chars) + 40
            )
        log_likelihood += math.log2(0.85 * probability + 0.15 / 68)
    return log_likelihood


def test_likelihood_ratio_matches_reference_implementation(spark):
    keys = [UNLABELED_SECRET, HEX, HEX, "a+b/c"]
    identifiers = ["getUserName", "set_user-name2", "a"]
    samples = [(text, text in keys) for text in keys + identifiers]
    model = fit_secret_model(
        spark.createDataFrame(samples, "text string, is_random boolean")
    )
    texts = ["userName", UNLABELED_SECRET[5:], "0123get+", "Q"]
    expected = [
        _reference_log_likelihood(text, keys)
        - _reference_log_likelihood(text, identifiers)
        for text in texts
    ]
    assert model.evidence(texts) == pytest.approx(expected, abs=1e-4)


def test_query_reports_injected_keys_that_match_no_pattern(spark, tmp_path):
    rng = random.Random(2)
    docs = [(doc["doc_id"], doc["text"]) for doc in read_sample_rows("documents")[:300]]
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(20)
    ]
    injected_docs = [(-n, f"Use {key} to log in.") for n, key in enumerate(keys, 1)]
    create_documents_df(spark, docs + injected_docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings_df = queries.secret_findings(spark, str(tmp_path)).where("n_random > 0")
    assert_same_rows(
        findings_df.select("doc_id", "spans"),
        [(doc_id, "random:4:36") for doc_id, _ in injected_docs],
    )


def test_empty_input_trains_neutral_model_and_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_secret_model(generate_labelled_samples(empty_df))
    assert model.evidence([UNLABELED_SECRET]) == [0]
    assert scan_secrets(empty_df, model).collect() == []


def test_query_counts_and_hashes_spans_without_false_positives(spark):
    def build_expected_row(doc):
        spans = _find_pattern_spans(doc["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
            0,
        )

    assert_same_rows(
        queries.secret_findings(spark, sample_dir()),
        map(build_expected_row, read_sample_rows("documents")),
    )
