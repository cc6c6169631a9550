"""Encode texts with a byte-level tokenizer from the tokenizers library, caching the token ids of each word.

A byte-level tokenizer splits text with a fixed regex before merging bytes. If a text is split only
at boundaries that the regex guarantees, its token ids are the concatenation of the ids of its parts.
Most parts repeat, so most ids can be served from the cache.
"""

from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from stackmine.llm.token_ids import ID_TYPE, safe_pieces

_MAX_KNOWN_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_CALL = 64


def _byte_mask(*ranges: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(chain(*ranges)))


_IS_LETTER = _byte_mask(range(0x41, 0x5B), range(0x61, 0x7B))
_IS_WORD_DELIMITER = _byte_mask(b" \t\r\n,.")
# UTF-8 lead bytes of characters that cannot be whitespace.
_IS_VISIBLE_LEAD_BYTE = _byte_mask(
    range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5)
)


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets (including the end offset) of a string array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _from_buffers(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _is_space_before_word(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (data[places] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE[
        data.take(places + 1, mode="clip")
    ]


class WordEncoder:
    """Caching encoder that produces the same ids as the given tokenizer, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder()
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if not is_byte_level or pre_tokenizer.add_prefix_space or tokenizer.normalizer:
            raise ValueError(
                "the tokenizer must be byte-level, with no normalizer and no prefix space"
            )
        if any(
            t.lstrip or t.rstrip or _IS_WORD_DELIMITER[list(t.content.encode())].any()
            for t in added.values()
        ):
            raise ValueError(
                "the tokenizer's added tokens must not hold or strip white space, commas or full stops"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()

        n_bytes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        n_bytes |= {
            token_id: len(token.content.encode()) for token_id, token in added.items()
        }
        self.vocabulary = max(n_bytes) + 1
        self._n_bytes = np.array(
            [n_bytes.get(token_id, 0) for token_id in range(self.vocabulary)]
        )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def _ask(self, words: pa.Array) -> pa.Array:
        """Tokenize words and return the packed ids of each.

        Words are concatenated into chunks, and word boundaries are recovered from the tokens' byte lengths.
        """
        data, offsets = _to_buffers(words)
        can_concat = _is_space_before_word(data, offsets[:-1]) & (np.diff(offsets) > 1)
        can_concat[::_WORDS_PER_CALL] = False
        chunks = _from_buffers(
            data, offsets[np.append(~can_concat, True)], pa.large_string()
        ).to_pylist()
        ids = []
        for batch in batched(chain.from_iterable(map(safe_pieces, chunks)), 16):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
        ids = np.array(ids, ID_TYPE)
        id_offsets = np.searchsorted(
            np.cumsum(self._n_bytes[ids]), offsets, side="right"
        )
        return _from_buffers(ids, id_offsets * ID_TYPE.itemsize, pa.large_binary())

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words, tokenizing any cache misses.

        The hash table is built on ``words`` because it is smaller than the cache.
        """
        hit_indices = pc.index_in(self._known_words, words)
        is_hit = hit_indices.is_valid()
        hit_indices = hit_indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hit_indices] = False
        new_words = words.filter(is_new)
        cached_ids = self._known_ids.filter(is_hit)
        new_ids = self._ask(new_words)
        if len(self._known_words) < _MAX_KNOWN_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
            )
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.filter(is_cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_cacheable)]
            )
        take_indices = np.empty(len(words), np.intp)
        take_indices[np.append(hit_indices, np.flatnonzero(is_new))] = np.arange(
            len(words)
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(take_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. ``texts`` must not contain nulls."""
        data, offsets = _to_buffers(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        positions = np.flatnonzero(data <= ord("."))
        is_word_end = (
            _IS_WORD_DELIMITER[data[positions]] & _IS_LETTER[data[positions - 1]]
        )
        is_start[
            positions[
                is_word_end
                | (_is_space_before_word(data, positions) & ~is_start[positions + 1])
            ]
        ] = True
        starts = np.flatnonzero(is_start)

        words = _from_buffers(data, starts, pa.large_binary()).dictionary_encode()
        packed, word_offsets = _to_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            packed.view(ID_TYPE),
            np.diff(word_offsets[np.searchsorted(starts, offsets)]) // ID_TYPE.itemsize,
        )
