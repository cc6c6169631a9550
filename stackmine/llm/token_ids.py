"""What the tokenizing operators share: the two forms of a column of ids, and where a text may be cut."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

ID_TYPE = np.dtype("<u4")
PIECE_CHARS = 1 << 16

# How byte-level BPE vocabularies split a text into the words within which bytes are merged.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No match of the split pattern runs from a visible character into white space, or from a letter or digit into
# punctuation, and none looks across such a place. Cutting a text there changes no id.
_SAFE_BOUNDARY_PATTERN = r"(?<=[^\s\x1C-\x1F])[\x20\x09-\x0D]|(?<=[\p{L}\p{N}])\p{P}"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """The path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text after every ``size`` characters, at the next place where ``SPLIT_PATTERN`` must split it."""
    start = 0
    while len(text) - start > size and (
        boundary := regex.search(_SAFE_BOUNDARY_PATTERN, text, pos=start + size)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def ids_type(packed: bool) -> str:
    """Ids are an array, or packed: the little-endian 32-bit integers that a data loader maps into memory."""
    return "binary" if packed else "array<int>"


def build_ids_column(ids: np.ndarray, lengths: np.ndarray, packed: bool) -> pa.Array:
    """Cut consecutive ``ids`` into one value of ``ids_type(packed)`` per length, without copying them."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    if packed:
        offsets = pa.array(ends * ID_TYPE.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)]
        )
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.view(np.int32))
