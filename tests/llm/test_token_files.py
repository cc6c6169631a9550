import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stackmine.llm import queries, token_files, word_encoder
from stackmine.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from stackmine.llm.token_ids import resolve_tokenizer_path
from stackmine.llm.word_encoder import WordEncoder
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_text,
    sample_dir,
    read_sample_rows,
)

TOKENIZER = resolve_tokenizer_path(queries.TOKENIZER_FILE)
RNG = np.random.default_rng(0)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(TOKENIZER.read_text("utf-8"))


def _expected_stored_rows(tokenizer, rows):
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


def _bits_per_id(ids, vocab_size):
    block = encode_block(ids, vocab_size)
    np.testing.assert_array_equal(decode_block(block), ids)
    return 8 * len(block) / max(len(ids), 1)


@pytest.mark.parametrize("length", [0, 1, 33, 512, 513, 100_001])
@pytest.mark.parametrize("vocabulary", [1, 256, MAX_VOCABULARY])
def test_random_token_ids_round_trip(length, vocabulary):
    bits = _bits_per_id(RNG.integers(vocabulary, size=length), vocabulary)
    assert length < 100_000 or bits < np.log2(vocabulary) + 1


def test_each_context_order_improves_compression():
    skewed = RNG.choice([7, 4000, 50_000, 9], 50_000)
    cyclic = np.resize(RNG.choice(50_000, 50, replace=False), 50_000)
    # Every second ID is constant, so predicting the ID after it requires an order-2 context.
    interleaved = np.stack([cyclic, np.full(50_000, 50_001)], axis=1).ravel()
    assert _bits_per_id(skewed, 50_257) < 2.4
    assert _bits_per_id(cyclic, 50_257) < 0.8
    assert _bits_per_id(interleaved, 50_257) < 0.9


def test_block_encoding_is_stable():
    """Pin the encoded bytes, since any change in model behaviour makes existing blocks unreadable."""
    assert (
        zlib.crc32(encode_block(np.arange(20_000) ** 2 // 7 % 1000, 1000)) == 2790367423
    )


def test_detects_corrupt_blocks():
    block = encode_block(RNG.zipf(1.3, 200) % 50_000, 50_000)
    # These blocks are intentionally corrupted.
    offsets = 0, 3, 5, 7, 8, 12, 60, len(block) - 12
    bit_flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 0x40]) + block[offset + 1 :]
        for offset in offsets
    ]
    for corrupt_block in (
        *bit_flipped_blocks,
        block[:42],
        block[:5],
        block + bytes(3),
        block[:12] + b"\xff" * (len(block) - 12),
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.array([1, 5]), 5)


FRAGMENTS = [
    *" \n\t\x1c\u0085 　'st.,!9é語😀",
    "  ",
    "'ll",
    "the",
    " The",
    "<|endoftext|>",
]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4)
)
def test_word_encoder_matches_reference_tokenizer(library, encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    ids, lengths = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_encodes_words_when_cache_is_full(library, monkeypatch):
    monkeypatch.setattr(word_encoder, "_MAX_KNOWN_WORDS", 3)
    encoder = WordEncoder(TOKENIZER.read_text("utf-8"))
    for text in [
        "one two three four",
        "five four six two",
        "one two",
        "five four six two",
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == library.encode(text, add_special_tokens=False).ids
        )


def test_rejects_context_dependent_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        WordEncoder(resolve_tokenizer_path("word_bpe_49k.json").read_text("utf-8"))


def test_edge_case_documents_round_trip_in_order_across_frames_and_shards(
    spark, library, tmp_path
):
    rows = [*EDGE_CASE_DOCS, *((900 - n, generate_text(n, 40 * n)) for n in range(40))]
    store_path = str(tmp_path / "store")
    token_files.write_token_files(
        create_documents_df(spark, rows),
        store_path,
        TOKENIZER,
        shard_bytes=1 << 18,
        max_block_ids=100_000,
    )
    expected = list(_expected_stored_rows(library, rows))
    assert_same_rows(token_files.read_token_files(spark, store_path), expected)

    files = sorted((tmp_path / "store" / "frames").glob("part-*"))
    blocks = [
        block
        for file in files
        for frame in pq.read_table(file)["blocks"].to_pylist()
        for block in frame
    ]
    assert len(blocks) > len(files) >= 4
    assert np.concatenate(list(map(decode_block, blocks))).tolist() == [
        token_id for *_, ids in expected for token_id in ids
    ]


def test_invalid_utf8_bytes_are_stored_as_replacement_characters(
    spark, library, tmp_path
):
    # The text is synthetic and intentionally contains invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    token_files.write_token_files(docs_df, f"{tmp_path}/store", TOKENIZER)
    assert_same_rows(
        token_files.read_token_files(spark, f"{tmp_path}/store"),
        _expected_stored_rows(library, [(1, "a\ufffdb")]),
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    token_files.write_token_files(
        create_documents_df(spark, []), str(tmp_path / "store"), TOKENIZER
    )
    assert token_files.read_token_files(spark, str(tmp_path / "store")).collect() == []


def test_query_round_trips_all_documents(spark, library):
    stored_rows = _expected_stored_rows(
        library, [(doc["doc_id"], doc["text"]) for doc in read_sample_rows("documents")]
    )
    expected = [
        (*metadata, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *metadata, ids in stored_rows
    ]
    assert_same_rows(queries.token_file_round_trip(spark, sample_dir()), expected)
