"""Build a transducer-indexed vocabulary of frequent terms per language, and count term frequencies per source.

A *term* is a sequence of ASCII letters and non-ASCII characters, with ``A-Z`` lowercased. A corpus is a
``(lang, source, text)`` table of valid strings. Each language's sorted terms are range-partitioned into
*shards*, and each shard's transducer is built by a single task. A routing transducer per language, built
from the first terms of its shards, maps each word to its shard.

Counts are shuffled in *bands* of consecutive ordinals. Each row covers one source and band: ``places`` holds
the offsets of the source's terms within the band, and ``counts`` holds their frequencies.
"""

import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, octet_length

from stackmine.llm import transducer
from stackmine.llm.batches import (
    broadcast_per_worker,
    iter_slices,
    cogroup_with_header,
    to_utf8_bytes,
)
from stackmine.llm.transducer import PackedTransducers
from stackmine.operators.joins import rank_rows
from stackmine.sources.scratch import materialize, task_count

SHARD_TERMS = 1 << 16
# Each shard's first term is broadcast to every task, so past this limit shard size grows instead of shard count.
MAX_FULL_SHARDS = 1 << 16
BAND_TERMS = 1 << 12
# Transducers take about three times their serialized size in worker memory.
MAX_BROADCAST_BYTES = 32 << 20

_SPACE = ord(" ")
_TERM_BYTES = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _TERM_BYTES else _SPACE for byte in range(256)
).lower()
_COUNTS_SCHEMA = (
    "lang string, source string, band bigint, places array<int>, counts array<bigint>"
)


class Words(NamedTuple):
    """Word spans ``text[start:stop]`` for a batch of texts. ``owners`` holds the input row index of each word."""

    text: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        text = np.frombuffer(
            b" ".join([b"", *to_utf8_bytes(texts), b""]).translate(
                _NORMALIZATION_TABLE
            ),
            np.uint8,
        )
        boundaries = np.flatnonzero(np.diff(text != _SPACE)) + 1
        starts = boundaries[::2].copy()
        stops = boundaries[1::2].copy()
        n_words = np.diff(
            np.searchsorted(starts, np.cumsum(pc.binary_length(texts).to_numpy() + 1)),
            prepend=0,
        )
        return cls(text, starts, stops, np.repeat(np.arange(len(texts)), n_words))

    def as_strings(self) -> pa.Array:
        offsets = np.append(0, np.cumsum(self.stops - self.starts))
        word_bytes = self.text[self.text != _SPACE]
        return pa.LargeStringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )


def _iter_word_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for row_slice in iter_slices(batch[column]):
            yield batch[row_slice], Words.of(batch[column][row_slice])


def _first_row_indices(docs: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """For each document, return the index of the first row with the same ``keys``."""
    first_row_by_key = {}
    group_keys = zip(*(docs[key].to_pylist() for key in keys), strict=True)
    return np.array(
        [
            first_row_by_key.setdefault(group_key, row)
            for row, group_key in enumerate(group_keys)
        ]
    )


def _count_pairs(
    rows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(row, item)`` pairs and their counts."""
    n_items = items.max(initial=0) + 1
    pairs, counts = np.unique(rows * n_items + items, return_counts=True)
    return *np.divmod(pairs, n_items), counts


def _pack_bands(
    docs: pa.RecordBatch, rows: np.ndarray, ordinals: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack counts into bands. Inputs must be sorted by their source's row index in ``docs``, then by ordinal."""
    bands, band_offsets = np.divmod(ordinals, BAND_TERMS)
    starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(bands, prepend=-1))
    flat_columns = {"places": band_offsets.astype(np.int32), "counts": counts}
    list_columns = {
        name: pa.ListArray.from_arrays(np.append(starts, len(rows)), values)
        for name, values in flat_columns.items()
    }
    key_columns = {name: docs[name].take(rows[starts]) for name in ("lang", "source")}
    return pa.record_batch(key_columns | {"band": bands[starts]} | list_columns)


def sum_band_counts(bands: DataFrame) -> DataFrame:
    """Aggregate partial counts into one row per language, source and band."""

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BAND_TERMS, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                batch["places"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
        offsets = np.flatnonzero(totals)
        yield _pack_bands(
            batch,
            np.zeros_like(offsets),
            batch["band"][0].as_py() * BAND_TERMS + offsets,
            totals[offsets],
        )

    return bands.groupBy("lang", "source", "band").applyInArrow(
        sum_counts, _COUNTS_SCHEMA
    )


def _count_words(
    corpus: DataFrame, keys: Sequence[str], once_per_document: bool
) -> DataFrame:
    """Return ``(*keys, term, count)`` for all words, regardless of frequency."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, words in _iter_word_slices(batches):
            encoded = words.as_strings().dictionary_encode()
            rows, term_ids = words.owners, encoded.indices.to_numpy()
            if once_per_document:
                rows, term_ids, _ = _count_pairs(rows, term_ids)
            rows, term_ids, counts = _count_pairs(
                _first_row_indices(docs, keys)[rows], term_ids
            )
            term_counts = {
                "term": encoded.dictionary.take(term_ids).cast(pa.string()),
                "count": counts,
            }
            yield pa.record_batch(
                {key: docs[key].take(rows) for key in keys} | term_counts
            )

    schema = "".join(f"{key} string, " for key in keys) + "term string, count bigint"
    partial_counts = corpus.select(*keys, "text").mapInArrow(count_partition, schema)
    return partial_counts.groupBy(*keys, "term").agg(F.sum("count").alias("count"))


class _VocabularyReader:
    """Worker-side lookup of each word's shard and, if ``shards`` is populated, its ordinal.

    A language's ``split_points`` are the first terms of all its shards except shard 0. ``shards`` must be sorted by key.
    """

    def __init__(
        self,
        split_points: Mapping[str, list[bytes]],
        shards: Mapping[tuple[str, int], bytes],
        shard_terms: int,
    ):
        # Both lists end with an empty transducer, which is the fallback for unknown languages.
        self._routers = PackedTransducers(
            [transducer.build(terms) for terms in (*split_points.values(), [])]
        )
        self._counters = PackedTransducers([*shards.values(), transducer.build([])])
        self._router_of = {lang: index for index, lang in enumerate(split_points)}
        self._first_counter_of = {
            lang: index for index, (lang, shard) in enumerate(shards) if shard == 0
        }
        self._shard_terms = shard_terms

    @staticmethod
    def _chosen(
        index_by_lang: Mapping[str, int], langs: pa.Array, words: Words
    ) -> np.ndarray:
        return np.array([index_by_lang.get(lang, -1) for lang in langs.to_pylist()])[
            words.owners
        ]

    def shards_of(self, langs: pa.Array, words: Words) -> np.ndarray:
        transducer_ids = self._chosen(self._router_of, langs, words)
        ranks, is_split_point = self._routers.rank(
            transducer_ids, words.text, words.starts, words.stops
        )
        return ranks + is_split_point

    def ordinals_of(
        self, langs: pa.Array, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and ordinal of each in-vocabulary word."""
        shards = self.shards_of(langs, words)
        transducer_ids = self._chosen(self._first_counter_of, langs, words) + shards
        ranks, is_term = self._counters.rank(
            transducer_ids, words.text, words.starts, words.stops
        )
        return words.owners[is_term], (shards * self._shard_terms + ranks)[is_term]


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary: ``terms (lang, term, ordinal)`` and ``shards (lang, shard, first_term, n_terms, transducer)``.

    Ordinals are zero-based within each language and follow the terms' UTF-8 byte order.
    """

    terms: DataFrame
    shards: DataFrame
    shard_terms: int

    @classmethod
    def fit(
        cls, corpus: DataFrame, min_docs: int, shard_terms: int = SHARD_TERMS
    ) -> "Vocabulary":
        """Build a vocabulary of the terms that occur in at least ``min_docs`` documents of a language."""

        def build_shard(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            sorted_terms = sorted(to_utf8_bytes(group["term"]))
            fields = {
                "first_term": sorted_terms[0],
                "n_terms": len(sorted_terms),
                "transducer": transducer.build(sorted_terms),
            }
            return pa.Table.from_pylist(
                [{"lang": key[0].as_py(), "shard": key[1].as_py()} | fields]
            )

        frequent = _count_words(corpus, ["lang"], once_per_document=True).where(
            col("count") >= min_docs
        )
        frequent = materialize(frequent.drop("count"))
        ranked = rank_rows(frequent, ["lang"], ["term"])
        shard_terms = max(shard_terms, frequent.count() // MAX_FULL_SHARDS)
        terms = materialize(
            ranked.select("lang", "term", (col("rank_no") - 1).alias("ordinal"))
        )
        sharded = terms.withColumn("shard", expr(f"ordinal div {shard_terms}"))
        sharded = sharded.repartition(
            task_count(corpus.sparkSession), "lang", "shard"
        ).groupBy("lang", "shard")
        schema = "lang string, shard bigint, first_term binary, n_terms bigint, transducer binary"
        return cls(
            terms, materialize(sharded.applyInArrow(build_shard, schema)), shard_terms
        )

    def sizes(self) -> DataFrame:
        """Return ``(lang, n_terms)`` for each language with at least one term."""
        return self.shards.groupBy("lang").agg(F.sum("n_terms").alias("n_terms"))

    def _fences(self) -> dict[str, list[bytes]]:
        split_points = {}
        for lang, term in sorted(
            self.shards.where(col("shard") > 0).select("lang", "first_term").collect()
        ):
            split_points.setdefault(lang, []).append(bytes(term))
        return split_points

    def _count_in_place(self, corpus: DataFrame) -> DataFrame:
        shard_rows = sorted(self.shards.select("lang", "shard", "transducer").collect())
        shards = {(lang, shard): bytes(arcs) for lang, shard, arcs in shard_rows}
        get_reader = broadcast_per_worker(
            corpus.sparkSession,
            _VocabularyReader,
            self._fences(),
            shards,
            self.shard_terms,
        )

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for docs, words in _iter_word_slices(batches):
                doc_indices, ordinals = get_reader().ordinals_of(docs["lang"], words)
                yield _pack_bands(
                    docs,
                    *_count_pairs(
                        _first_row_indices(docs, ["lang", "source"])[doc_indices],
                        ordinals,
                    ),
                )

        return corpus.mapInArrow(count_partition, _COUNTS_SCHEMA)

    def _count_at_shards(self, corpus: DataFrame) -> DataFrame:
        shard_terms = self.shard_terms
        get_reader = broadcast_per_worker(
            corpus.sparkSession, _VocabularyReader, self._fences(), {}, shard_terms
        )

        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, words in _iter_word_slices(batches, "term"):
                yield rows.append_column(
                    "shard", pa.array(get_reader().shards_of(rows["lang"], words))
                )

        def load_shard(shard: dict) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
            shard_transducer = PackedTransducers([shard["transducer"]])

            def encode_counts(rows: pa.RecordBatch) -> pa.RecordBatch:
                words = Words.of(rows["term"])
                ranks, is_term = shard_transducer.rank(
                    np.zeros(len(rows), int), words.text, words.starts, words.stops
                )
                source_rows = _first_row_indices(rows, ["source"])
                ordinals = shard["shard"] * shard_terms + ranks
                matches = np.stack([source_rows, ordinals, rows["count"].to_numpy()])[
                    :, is_term
                ]
                return _pack_bands(rows, *matches[:, np.lexsort(matches[::-1])])

            return encode_counts

        word_counts = _count_words(corpus, ["lang", "source"], once_per_document=False)
        sharded_counts = word_counts.mapInArrow(
            assign_shards, f"{word_counts.schema.toDDL()}, shard bigint"
        )
        return cogroup_with_header(
            self.shards, sharded_counts, ["lang", "shard"], load_shard, _COUNTS_SCHEMA
        )

    def recount(
        self, corpus: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return term frequencies as ``(lang, source, band, places, counts)``, one row per source and non-empty band.

        If the transducers total at most ``max_broadcast_bytes``, they are broadcast and terms are
        counted map-side. Otherwise, each source's distinct words are shuffled to their shards.
        """
        n_bytes = (
            self.shards.agg(F.sum(length("transducer") + octet_length("lang"))).first()[
                0
            ]
            or 0
        )
        partial_counts = (
            self._count_in_place(corpus)
            if n_bytes <= max_broadcast_bytes
            else self._count_at_shards(corpus)
        )
        return sum_band_counts(partial_counts)
