"""Detect credentials in text using three fixed regexes and a classifier for random-looking strings.

The classifier compares two character-level Markov models, one trained on random strings and one on
ordinary identifiers. A candidate is reported if it is much more likely under the random-string model.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    elt,
    get,
    initcap,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    stack,
    translate,
    unhex,
    upper,
    xxhash64,
)

from stackmine.llm.batches import SLICE_SIZE, add_columns, clean_text, iter_slices
from stackmine.llm.sampling import bounded_sample

# Span kinds, in tie-break order for spans with the same start. The last kind comes from the Markov models.
SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": "(AKIA[A-Z0-9]{16,})",
    "hex": "([0-9a-f]{24,})",
}
_MIN_VALUE_LENGTH = 6

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Two extra symbols represent out-of-alphabet characters and the start of a string.
_OTHER, _START, _N_SYMBOLS = range(len(_ALPHABET), len(_ALPHABET) + 3)
_BYTE_TO_SYMBOL = np.uint8(
    [
        _ALPHABET.index(chr(byte)) if chr(byte) in _ALPHABET else _OTHER
        for byte in range(128)
    ]
)
# Pseudocount given to the next lower-order distribution when smoothing.
_BACKOFF_WEIGHT = 40
# Interpolation weight of the uniform distribution, which limits the influence of a single unusual character.
_SURPRISE = 0.15

# Words that are common in source code identifiers, regardless of the corpus language.
_IDENTIFIER_WORDS = (
    "abstract access account action adapter add address api app array async auth base batch buffer build button "
    "cache call change channel check child class client close code column command common component config connection "
    "content context controller copy count create current data database date default delete description directory "
    "document download element empty enable error event exception execute export factory field file filter find "
    "first format from function get global group handler header http image import index info initialize input "
    "instance interface item java json key last length library line link list load local log main manager map max "
    "message method model module name network new next node null number object open option order output package page "
    "parameter parse path point position process project property provider public python query queue read remove "
    "request resource response result return row run save search security select server service session set size "
    "source start state status stream string support system table task test text thread time type update url user "
    "util validate value version view window with worker write xml zone"
).split()


def _iter_trigrams(strings: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(string indices, trigram ids)`` for the trigram ending at each character, in bounded-size chunks."""
    symbols = _BYTE_TO_SYMBOL[
        np.frombuffer("".join(strings).encode("ascii", "replace"), np.uint8)
    ]
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    padded = np.insert(symbols, np.repeat(np.cumsum(lengths) - lengths, 2), _START)
    ends = np.cumsum(lengths + 2)
    for start in range(2, len(padded), SLICE_SIZE):
        chunk = padded[start - 2 : start + SLICE_SIZE].astype(np.intp)
        offsets = np.flatnonzero(chunk[2:] != _START)
        trigram_ids = (
            chunk[offsets] * _N_SYMBOLS + chunk[offsets + 1]
        ) * _N_SYMBOLS + chunk[offsets + 2]
        yield np.searchsorted(ends, start + offsets, side="right"), trigram_ids


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return log2 P(symbol | previous two symbols), smoothing each order towards the next lower one."""
    probabilities = uniform = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probabilities = (ngram_counts + _BACKOFF_WEIGHT * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _BACKOFF_WEIGHT
        )
    return np.log2((1 - _SURPRISE) * probabilities + _SURPRISE * uniform)


@dataclass(frozen=True)
class SecretModel:
    """Log2 likelihood ratios (random string vs. identifier) of each trigram's last symbol given its first two."""

    log_ratios: np.ndarray

    def evidence(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's total log-likelihood ratio in bits. Positive values indicate a random string."""
        total = np.zeros(len(strings))
        for string_indices, trigram_ids in _iter_trigrams(strings):
            total += np.bincount(
                string_indices, self.log_ratios[trigram_ids], len(strings)
            )
        return total


def fit_secret_model(
    samples: DataFrame, text_column: str = "text", label_column: str = "is_random"
) -> SecretModel:
    """Fit both Markov models from trigram counts over all labelled ``samples``. Rows with a null label are ignored.

    With no samples the two models are identical, so nothing is classified as random.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _N_SYMBOLS**3, np.int64)
        for batch in (
            full_batch[row_slice]
            for full_batch in batches
            for row_slice in iter_slices(full_batch["text"])
        ):
            is_random = batch["is_random"].to_numpy(zero_copy_only=False)
            for string_indices, trigram_ids in _iter_trigrams(
                batch["text"].to_pylist()
            ):
                counts += np.bincount(
                    is_random[string_indices] * _N_SYMBOLS**3 + trigram_ids,
                    minlength=len(counts),
                )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], names=["cell", "n"]
        )

    labelled = samples.select(
        clean_text(text_column).alias("text"),
        col(label_column).cast("boolean").alias("is_random"),
    )
    trigram_counts = (
        labelled.dropna()
        .mapInArrow(count_trigrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    flat_indices, totals = (
        column.to_numpy() for column in trigram_counts.toArrow().columns
    )
    identifier_counts, random_counts = np.bincount(
        flat_indices, totals, 2 * _N_SYMBOLS**3
    ).reshape(2, *[_N_SYMBOLS] * 3)
    return SecretModel(
        (_log_probabilities(random_counts) - _log_probabilities(identifier_counts))
        .astype(np.float32)
        .ravel()
    )


def _random_choice(random_value: Column, choices: Sequence[Column]) -> Column:
    return elt(pmod(random_value, lit(len(choices))).cast("int") + 1, *choices)


def generate_labelled_samples(
    docs: DataFrame, text_column: str = "text", max_docs: int = 500
) -> DataFrame:
    """Generate ``(text, is_random)`` samples from up to ``max_docs`` texts, for a corpus with no labelled secrets.

    Identifiers combine words from those texts with programming terms, using common naming conventions.
    Each identifier is paired with a random string: a hash in one of the encodings typically used for keys.
    """
    texts = bounded_sample(
        docs.select(clean_text(text_column).alias("text")), col("text"), max_docs
    )
    repartitioned = texts.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    words = repartitioned.select(
        xxhash64("text").alias("seed"),
        regexp_extract_all("text", lit("([A-Za-z]{2,24})")),
    )
    words = words.toDF("seed", "words").select(
        "seed", posexplode("words").alias("place", "word")
    )

    def salted_hash(salt: str) -> Column:
        return xxhash64("seed", "place", lit(salt))

    def pick_identifier_word(salt: str) -> Column:
        return get(
            split(lit(" ".join(_IDENTIFIER_WORDS)), " "),
            pmod(F.hash(salted_hash(salt)), len(_IDENTIFIER_WORDS)),
        )

    parts = [pick_identifier_word("first"), lower("word"), pick_identifier_word("last")]
    number = pmod(salted_hash("number"), lit(10_000)).cast("string")
    styles = [
        col("word"),
        upper("word"),
        concat(*parts),
        concat(parts[0], *map(initcap, parts[1:])),
        concat(*map(initcap, parts)),
        upper(concat_ws("_", *parts)),
        *(concat_ws(separator, *parts) for separator in "_-/"),
        *(concat_ws(separator, *parts[:2], number) for separator in ("", "_", "/")),
        concat_ws("-", number, pmod(salted_hash("serial"), lit(10**12)).cast("string")),
    ]
    digest = sha2(salted_hash("key").cast("string"), 256)
    base64 = regexp_replace(F.base64(unhex(digest)), "=", "")
    alphanumeric = translate(base64, "+/", "")
    encodings = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
    ]
    encodings += [
        regexp_replace(alphanumeric, char_class, "")
        for char_class in ("[a-z]", "[A-Z]")
    ]
    identifier = _random_choice(salted_hash("style"), styles)
    key = _random_choice(salted_hash("encoding"), encodings)
    return words.select(stack(lit(2), identifier, lit(False), key, lit(True))).toDF(
        "text", "is_random"
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_column: str = "text",
    min_length: int = 20,
    min_bits: float = 12.0,
    min_bits_per_char: float = 0.5,
) -> DataFrame:
    """Add a ``secrets`` array of all ``(kind, start, end, value_start, bits)`` spans, sorted by start, then kind.

    - ``assign``: a password, secret, token or API key assigned a value of six or more
      characters. The span starts at the name, and ``value_start`` is the offset of the value.
    - ``access``: ``AKIA`` followed by sixteen or more uppercase letters and digits.
    - ``hex``: twenty-four or more lowercase hex digits.
    - ``random``: a run of ``min_length`` or more letters, digits and ``+/_-`` that is not covered by
      a span above and whose log-likelihood ratio meets both ``min_bits`` and ``min_bits_per_char``.

    The full text is scanned. Offsets are in code points, and ends are exclusive. Spans of the same kind
    never overlap. ``bits`` is the value's log-likelihood ratio, which is informational only for the
    first three kinds. Null or empty texts have no spans, and duplicate rows get identical spans.
    """
    patterns = _PATTERNS | {"random": f"([{re.escape(_ALPHABET)}]{{{min_length},}})"}

    def iter_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
        for kind, pattern in patterns.items():
            # Prefilter with Arrow's regex engine, which rejects non-matching texts many times faster than Python's.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
                yield from (
                    (row, kind, match)
                    for match in matches
                    if len(match[1]) >= _MIN_VALUE_LENGTH
                )

    def scan_batch(texts: pa.Array) -> list[list]:
        candidates = sorted(
            iter_matches(texts),
            key=lambda hit: (hit[0], hit[2].start(), SECRET_KINDS.index(hit[1])),
        )
        spans = [[] for _ in range(len(texts))]
        max_end = [0] * len(texts)
        for (row, kind, match), bits in zip(
            candidates,
            model.evidence([match[1] for *_, match in candidates]),
            strict=True,
        ):
            is_random = bits >= max(min_bits, min_bits_per_char * len(match[1]))
            if kind != "random" or (is_random and match.end() > max_end[row]):
                spans[row].append((kind, *match.span(), match.start(1), bits))
                max_end[row] = max(max_end[row], match.end())
        return [spans]

    schema = "secrets array<struct<kind: string, start: bigint, end: bigint, value_start: bigint, bits: double>>"
    return add_columns(docs, clean_text(text_column), lambda: scan_batch, schema)
