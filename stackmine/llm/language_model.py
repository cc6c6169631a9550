"""A naive Bayes language classifier over hashed byte trigrams of words."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from stackmine.llm.batches import clean_text, to_utf8_bytes, iter_text_chunks
from stackmine.llm.sampling import approx_count_keys, stratified_sample

MAX_DOCS_PER_LANGUAGE = 1_000
MAX_LANGUAGES = 256

_BUCKET_BITS = 15
_SPACE = ord(" ")
_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_NORMALISATION_TABLE = bytes(
    byte if byte in _LETTER_BYTES else _SPACE for byte in range(256)
).lower()
# Smoothing weight: the share of trigrams expected to come from other languages, as in names and quotations.
_FOREIGN_SHARE = 0.05
# Trigrams overlap and words repeat, so each trigram is down-weighted to this fraction of an independent observation.
_TRIGRAM_WEIGHT = 0.2


def _trigram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash bucket of the trigram centred on each letter byte, in chunks of bounded size."""
    for chunk in iter_text_chunks(text, 1 << 16):
        codes = np.frombuffer(
            b" " + chunk.translate(_NORMALISATION_TABLE) + b" ", np.uint8
        ).astype(np.uint32)
        trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[
            codes[1:-1] != _SPACE
        ]
        yield trigrams * np.uint32(2654435761) >> (32 - _BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``log_probabilities`` has one row per trigram bucket and one column per entry in ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray:
        """Return the text's log-likelihood per language, shifted so the maximum is zero. All are zero if it has no letters."""
        total = np.zeros(len(self.languages))
        for buckets in _trigram_buckets(text):
            total += np.ones(len(buckets)) @ self.log_probabilities.take(
                buckets, axis=0
            )
        return _TRIGRAM_WEIGHT * (total - total.max())


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_docs: int = MAX_DOCS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit the model on a deterministic sample of at most ``max_docs`` distinct, untruncated texts per language.

    Rows with a null language are ignored. If no rows remain, the only language is ``und`` (undetermined).
    More than ``max_languages`` distinct labels raise ``ValueError``, as each adds 256 KB to the model.
    """
    language = lower(col(language_column).cast("string")).alias("language")
    labelled = docs.select(language, clean_text(text_column).alias("text")).dropna()
    doc_counts = dict(
        labelled.groupBy("language")
        .agg(approx_count_keys(col("text")))
        .take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{language_column} has more than {max_languages} different values"
        )
    sample = stratified_sample(labelled, col("text"), max_docs, "language", doc_counts)
    sample = sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    languages = sorted(doc_counts) or ["und"]
    shape = len(languages), 1 << _BUCKET_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for label, text in zip(
                batch["language"].to_pylist(), to_utf8_bytes(batch["text"]), strict=True
            ):
                for buckets in _trigram_buckets(text):
                    np.add.at(counts[languages.index(label)], buckets, 1)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], names=["cell", "n"]
        )

    sparse_counts = (
        sample.mapInArrow(count_trigrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n"))
        .toArrow()
    )
    flat_indices, totals = (column.to_numpy() for column in sparse_counts.columns)
    counts = np.bincount(flat_indices, totals, shape[0] * shape[1]).reshape(shape)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = (frequencies.sum(axis=0) + 1 / shape[1]) / (len(languages) + 1)
    return LanguageModel(
        tuple(languages),
        np.log(
            (1 - _FOREIGN_SHARE) * frequencies + _FOREIGN_SHARE * background
        ).T.copy(),
    )
