import re
from bisect import bisect_left
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stackmine.llm import divergence, queries, sql, transducer, vocabulary
from stackmine.llm.transducer import PackedTransducers
from tests.brute_force.data import group_by_key
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)

SCHEMA = "lang string, source string, text string"
WORDS = st.lists(st.sampled_from(b"\x00?@ab\x80\xff"), max_size=5).map(bytes)


def _tokenize(text):
    return [
        term.lower()
        for term in re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode()
        )
    ]


def _smoothed_frequencies(counts, vocab):
    smoothed_total = sum(counts[term] for term in vocab) + 2 * len(vocab)
    return {term: 1 + 10**9 * (counts[term] + 2) // smoothed_total for term in vocab}


def _divergence_term(p, q):
    return (p - q) ** 2 // (p + q)


def _expected_divergences(rows, min_docs=10):
    for lang, docs in group_by_key(
        (lang or "", (source or "", _tokenize(text))) for lang, source, text in rows
    ).items():
        doc_freqs = Counter(term for _, terms in docs for term in set(terms))
        vocab = [term for term in doc_freqs if doc_freqs[term] >= min_docs]
        counts = {
            source: Counter(term for terms in source_docs for term in terms)
            for source, source_docs in group_by_key(docs).items()
        }
        lang_freqs = _smoothed_frequencies(
            Counter(term for _, terms in docs for term in terms), vocab
        )
        freqs_by_source = {
            source: _smoothed_frequencies(counts[source], vocab) for source in counts
        }
        for source, freqs in freqs_by_source.items():
            other_sources = {
                other.encode(): freqs_by_source[other]
                for other in freqs_by_source
                if other != source
            }
            pair_scores = {
                other: sum(
                    _divergence_term(freqs[term], other_freqs[term]) for term in vocab
                )
                for other, other_freqs in other_sources.items()
            }
            term_scores = {
                t: _divergence_term(freqs[t], lang_freqs[t])
                for t in vocab
                if counts[source][t] and freqs[t] > lang_freqs[t]
            }
            for part, scores, limit in [
                ("pair", pair_scores, None),
                ("term", term_scores, 10),
            ]:
                for rank, item in enumerate(
                    sorted(scores, key=lambda item: (-scores[item], item))[:limit], 1
                ):
                    yield lang, source, part, item.decode(), scores[item], rank


def _edge_case_rows():
    tied_terms = "z é É ￿ 😀 b_a1c D-E f g h i j k " + "w" * 30_000
    rows = [
        ("en", "hot" if n % 3 == 0 else f"s{n % 7}", generate_text(n, 5 + n % 40))
        for n in range(120)
    ]
    rows += [
        (lang, source, text)
        for lang, source in [(None, "a"), ("", None), ("", "")]
        for text in EDGE_CASE_TEXTS[:-1]
    ]
    rows += [
        ("en", "long", EDGE_CASE_TEXTS[-1]),
        ("en", "silent", None),
        ("en", "rare", "qqq 123"),
        ("alone", "a", "a"),
    ]
    return [
        *rows,
        *[("tie", "x", tied_terms)] * 3,
        *[("tie", "y", "a")] * 3,
        *[("none", name, name) for name in "ab😀￿"],
    ]


@given(
    st.lists(st.sets(WORDS), min_size=1, max_size=3),
    st.lists(WORDS),
    st.sampled_from([1, 5, 40]),
)
def test_transducers_rank_known_and_unknown_words(vocabularies, extra_words, n_repeats):
    vocabularies = list(map(sorted, vocabularies))
    lookups = [
        (vocab_id, word)
        for vocab_id, terms in enumerate(vocabularies)
        for word in [*terms, *extra_words, b"a"] * n_repeats
    ]
    end_offsets = np.cumsum([len(word) for _, word in lookups])
    text = np.frombuffer(b"".join(word for _, word in lookups), np.uint8)
    vocab_ids = np.array([n for n, _ in lookups])
    result = PackedTransducers(list(map(transducer.build, vocabularies))).rank(
        vocab_ids, text, np.append(0, end_offsets[:-1]), end_offsets
    )
    assert list(zip(*result)) == [
        (bisect_left(vocabularies[n], word), word in vocabularies[n])
        for n, word in lookups
    ]


@given(st.sets(WORDS, min_size=1))
def test_transducer_has_one_state_per_distinct_suffix_set(terms):
    prefixes = {term[:length] for term in terms for length in range(len(term) + 1)}
    suffix_sets = {
        frozenset(term[len(prefix) :] for term in terms if term.startswith(prefix))
        for prefix in prefixes
    }
    assert PackedTransducers([transducer.build(sorted(terms))]).n_states == len(
        suffix_sets
    )


def test_build_rejects_unsorted_terms():
    with pytest.raises(ValueError, match="sorted"):
        transducer.build([b"b", b"a"])


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_sharded_and_tiled_result_matches_reference(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(divergence, "PANEL_SOURCES", 3)
    for module in (divergence, vocabulary):
        monkeypatch.setattr(module, "BAND_TERMS", 50)
    docs_df = with_conflicting_columns(spark.createDataFrame(_edge_case_rows(), SCHEMA))
    result_df = divergence.compute_source_divergences(
        docs_df, min_docs=3, shard_terms=7, max_broadcast_bytes=max_broadcast_bytes
    )
    assert_same_rows(result_df, _expected_divergences(_edge_case_rows(), 3))


def test_smoothed_frequency_is_exact_beyond_64_bits(spark):
    count, total = 9 * 10**12 + 1, 27 * 10**12 + 7
    df = spark.createDataFrame([(total, 1)], "total bigint, n_terms bigint")
    assert df.select(divergence._share(lit(count), 2)).first()[0] == 1 + 10**9 * (
        count + 2
    ) // (total + 2)


def test_empty_input_returns_expected_columns_and_no_rows(spark):
    result_df = divergence.compute_source_divergences(spark.createDataFrame([], SCHEMA))
    assert (result_df.columns, result_df.collect()) == (
        ["lang", "source", "part", "item", "value", "rank"],
        [],
    )


def test_query_matches_reference_and_duckdb(spark):
    rows = [
        (row["lang"], row["source"], row["text"])
        for row in read_sample_rows("documents")
    ]
    result = queries.source_divergences(spark, sample_dir()).toArrow()
    assert_same_rows(result, _expected_divergences(rows))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir()}/documents.parquet").create_view("documents")
        assert_same_rows(result, conn.sql(sql.SOURCE_DIVERGENCES).fetchall())
