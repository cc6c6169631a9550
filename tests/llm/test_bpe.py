import base64
import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from stackmine.llm import bpe, queries
from stackmine.llm.token_ids import SPLIT_PATTERN, safe_pieces, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_documents_df,
    sample_dir,
    read_sample_rows,
)

RANKS = resolve_tokenizer_path(queries.RANK_FILE)


@pytest.fixture(scope="module")
def library():
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, RANKS.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def cutting_often():
    return bpe.BpeCodec(RANKS.read_bytes(), piece_chars=2)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, library):
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, EDGE_CASE_DOCS), RANKS), RANKS
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(decoded_df.select("doc_id", "token_ids", "decoded"), expected)


@settings(max_examples=500, deadline=None, database=None)
@given(st.text(" \n\t\r\x1c\u0085 'stlre.,!9é語。😀", max_size=30))
def test_chunking_preserves_token_ids(library, cutting_often, text):
    assert cutting_often.encode(text).tolist() == library.encode_ordinary(text)


def test_long_texts_are_chunked_with_or_without_spaces():
    for text in (LONG_TEXT, "日本語のテキスト。" * 50_000):
        assert max(map(len, safe_pieces(text, 1000))) < 1020


def test_texts_without_safe_boundaries_round_trip():
    codec = bpe.BpeCodec(RANKS.read_bytes())
    for text in (" " * 1_200_000 + "x", "a" * 300_000, "\n" * 300_000):
        assert codec.decode(codec.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, library):
    partial_emoji_ids = library.encode_ordinary("😀")[:1]
    rows = list(enumerate([partial_emoji_ids, [], None, [1, None], [10**6], [-1]]))
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "n int, token_ids array<int>"), RANKS
    )
    assert_same_rows(
        decoded_df.select("n", "decoded"),
        enumerate([b"\xf0\x9f\x98", b"", None, None, None, None]),
    )


def test_packed_round_trip_replaces_invalid_utf8(spark):
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, RANKS, packed=True), RANKS)
        .first()
        .decoded
        == "a�b".encode()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(bpe.encode(create_documents_df(spark, []), RANKS), RANKS).collect()
        == []
    )


def test_query_hashes_token_ids_and_decoded_bytes(spark, library):
    def build_expected_row(doc):
        ids = library.encode_ordinary(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert_same_rows(
        queries.bpe_round_trip(spark, sample_dir()),
        map(build_expected_row, read_sample_rows("documents")),
    )
