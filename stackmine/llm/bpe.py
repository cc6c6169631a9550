"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The file is read on the driver and shipped in the task closure, so executors do not need a local copy.
There are no special tokens: a string such as ``<|endoftext|>`` is encoded as ordinary text.
"""

import base64
from array import array
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stackmine.llm.batches import Kernel, add_columns, clean_text
from stackmine.llm.token_ids import (
    ID_TYPE,
    PIECE_CHARS,
    SPLIT_PATTERN,
    build_ids_column,
    ids_type,
    safe_pieces,
)


class BpeCodec:
    """BPE encoder and decoder for a rank file, where each line holds a base64-encoded token and its id."""

    def __init__(self, rank_data: bytes, piece_chars: int = PIECE_CHARS):
        fields = rank_data.split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        self._piece_chars = piece_chars
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._whole_words = None

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _encode_unbroken(self, piece: str) -> list[int]:
        """Pre-tokenize with ``regex`` and encode, since very long unbroken runs overflow tiktoken's regex stack."""
        self._whole_words = self._whole_words or self._encoding("(?s).+")
        words = regex.findall(SPLIT_PATTERN, piece)
        return [
            token for word in words for token in self._whole_words.encode_ordinary(word)
        ]

    def encode(self, text: str) -> array:
        ids = array("I")
        for piece in safe_pieces(text, self._piece_chars):
            is_within_limit = len(piece) <= 2 * self._piece_chars
            ids.fromlist(
                self._splitting.encode_ordinary(piece)
                if is_within_limit
                else self._encode_unbroken(piece)
            )
        return ids

    def decode(self, ids: array | np.ndarray) -> bytes:
        step = self._piece_chars
        return b"".join(
            self._splitting.decode_bytes(ids[i : i + step].tolist())
            for i in range(0, len(ids), step)
        )


def encode(
    docs: DataFrame,
    rank_file: str | PathLike,
    text_column: str = "text",
    packed: bool = False,
    with_decoded: bool = False,
    decoded_column: str = "decoded",
) -> DataFrame:
    """Tokenize each text without truncation and add ``token_ids`` and ``n_tokens``. Null or empty text has no ids.

    ``packed`` stores the ids as packed little-endian 32-bit integers instead of an array. ``with_decoded``
    also decodes them back to bytes in ``decoded_column``, in the same pass, for round-trip validation.
    Long texts are encoded in chunks, which does not change the result. Rows are processed independently,
    so duplicates are preserved.
    """
    rank_data = Path(rank_file).read_bytes()

    def make_kernel() -> Kernel:
        codec = BpeCodec(rank_data)

        def kernel(texts: pa.Array):
            encoded = [codec.encode(text) for text in texts.to_pylist()]
            lengths = np.fromiter(map(len, encoded), np.int64)
            yield build_ids_column(
                np.frombuffer(b"".join(encoded), np.uint32), lengths, packed
            )
            yield lengths
            if with_decoded:
                yield [codec.decode(ids) for ids in encoded]

        return kernel

    schema = f"token_ids {ids_type(packed)}, n_tokens bigint" + (
        f", `{decoded_column}` binary" if with_decoded else ""
    )
    return add_columns(docs, clean_text(text_column), make_kernel, schema)


def decode(
    df: DataFrame, rank_file: str | PathLike, ids_column_name: str = "token_ids"
) -> DataFrame:
    """Decode an array or packed column of token ids and add the raw bytes as ``decoded``.

    The bytes are not converted to a string, because a token sequence may end in the middle of a character.
    The result is null if the ids are null, or contain a null or an out-of-vocabulary id.
    """
    rank_data = Path(rank_file).read_bytes()

    def make_kernel() -> Kernel:
        codec = BpeCodec(rank_data)

        def decode_row(ids: pa.Scalar) -> bytes | None:
            is_array = isinstance(ids, pa.ListScalar)
            if not ids.is_valid or (is_array and ids.values.null_count):
                return None
            try:
                return codec.decode(
                    ids.values.to_numpy()
                    if is_array
                    else np.frombuffer(ids.as_buffer(), ID_TYPE)
                )
            except (KeyError, OverflowError, ValueError):
                return None

        return lambda column: [[decode_row(ids) for ids in column]]

    return add_columns(df, col(ids_column_name), make_kernel, "decoded binary")
