"""Text quality features that distinguish prose from junk in any whitespace-delimited language."""

import math
import string
from collections import Counter
from operator import eq

import numpy as np
import zstandard

from stackmine.llm.batches import iter_text_chunks

# Repetition is measured per window of this size, so that it is comparable between short and long texts.
_WINDOW_BYTES = 1 << 14

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "bracket": b"()[]{}<>",
    "divider": b"|/\\_=~",
    "symbol": b"#$%&*+@^`",
}
_CLASS_MEMBERS = np.array(
    [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
    float,
)
_N_PROSE_CLASSES = list(_BYTE_CLASSES).index("exclamation")
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

STATISTICS = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "non_prose_share",
    "byte_entropy",
    "compressed_share",
    "log_bytes",
    "log_words",
    "bytes_per_word",
    "log_words_per_line",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "short_word_share",
    "distinct_line_share",
    "ended_line_share",
)


def _window_counts(window: bytes, compressor: zstandard.ZstdCompressor) -> list[int]:
    words = window.split()
    lines = [line for line in map(bytes.strip, window.splitlines()) if line]
    frequencies = Counter(words)
    return [
        len(compressor.compress(window)),
        len(words),
        len(frequencies),
        max(frequencies.values(), default=0),
        sum(map(eq, words, words[1:])),
        np.count_nonzero(np.fromiter(map(len, words), np.intp, len(words)) <= 3),
        len(lines),
        len(set(lines)),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines),
    ]


def _compute_statistics(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    histogram, counts = np.zeros(256), []
    for window in iter_text_chunks(text, _WINDOW_BYTES):
        histogram += np.bincount(np.frombuffer(window, np.uint8), minlength=256)
        counts.append(_window_counts(window, compressor))
    (
        compressed_bytes,
        n_words,
        *word_counts,
        n_lines,
        n_distinct_lines,
        n_terminated_lines,
    ) = map(sum, zip(*counts, strict=True))
    byte_shares = histogram / max(len(text), 1)
    class_shares = _CLASS_MEMBERS @ byte_shares
    nonzero_shares = byte_shares[byte_shares > 0]
    return [
        *class_shares,
        1 - class_shares[:_N_PROSE_CLASSES].sum(),
        -nonzero_shares @ np.log2(nonzero_shares),
        min(compressed_bytes / max(len(text), 1), 1),
        math.log1p(len(text)),
        math.log1p(n_words),
        len(text) / max(n_words, 1),
        math.log1p(n_words / max(n_lines, 1)),
        *(count / max(n_words, 1) for count in word_counts),
        n_distinct_lines / max(n_lines, 1),
        n_terminated_lines / max(n_lines, 1),
    ]


def compute_text_statistics(texts: list[bytes]) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, without truncation. All values are finite, even for empty text."""
    compressor = zstandard.ZstdCompressor(level=1)
    return (
        np.array([_compute_statistics(text, compressor) for text in texts], float)
        .reshape(-1, len(STATISTICS))
        .round(9)
    )
