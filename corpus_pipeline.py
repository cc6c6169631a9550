"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of the corpus tables. All stages but the last preserve the columns of ``docs``.
Every stage passes extra columns through regardless of name or value, and returns no rows for empty input.

    spark-submit corpus_pipeline.py --tables /data/corpus --output /data/run1
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stackmine.llm import bpe, exact_dedup, mixing, quality, queries, simhash
from stackmine.llm.batches import clean_text, unique_column_name
from stackmine.llm.token_ids import resolve_tokenizer_path
from stackmine.session import build_session
from stackmine.sources.folders import Folder, open_job_folder
from stackmine.sources.scratch import IterationCheckpoint, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Text is scored without truncation, and null text is treated as empty. Documents scoring exactly at the
    threshold are kept. Duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the smallest id.

    Text is compared without truncation, and null text is treated as empty. Null ids sort last.
    Exactly one row is kept among tied or duplicate rows.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the document with the smallest id in each cluster.

    Fingerprints cover the full text. Null, empty and blank texts share the same fingerprint. Null ids sort
    last, ties are broken by a hash of the text, and exactly one row is kept among duplicate rows.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, downsampling the overrepresented ones.

    Null is treated as its own source, and the text is ignored. Every row counts, even with a null or
    duplicate id. Ties in the interleaving order are broken by source name, ascending.
    """
    return mixing.mix_sources(docs, mixing.temperature_scaled_mixture(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with packed ``token_ids``, an ``n_tokens`` count and a ``round_trips`` flag.

    Existing columns with these names are overwritten, and no rows are dropped. Null or empty text yields no
    token ids. Very long text is encoded in chunks, which does not affect the result.
    """
    decoded_col = unique_column_name(docs, "decoded")
    rank_file = resolve_tokenizer_path(queries.RANK_FILE)
    encoded = bpe.encode(
        docs, rank_file, packed=True, with_decoded=True, decoded_column=decoded_col
    )
    return encoded.withColumn(
        "round_trips", col(decoded_col) == clean_text("text").cast("binary")
    ).drop("text", decoded_col)


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is written as Parquet to the shared checkpoint directory and read back. The previous
    checkpoint is then deleted, so the directory never holds more than two versions of the corpus.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.write(stage(spark, docs, sf_dir))
    return docs


def build_corpus(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Write each stage's result to its own subdirectory of ``output``, and return input and per-stage row counts.

    Each stage is published atomically. Rerunning an interrupted job resumes after the last completed
    stage. An output directory created from different input tables is rejected.
    """
    folder = open_job_folder(
        spark,
        output,
        "corpus",
        Folder(spark, sf_dir).qualified_path(),
        [name for name, _ in STAGES],
    )
    docs = queries.read_table(spark, sf_dir, "documents")
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = (folder / name).table(partial(stage, spark, docs, sf_dir))
        row_counts[name] = docs.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, or that of a stopped run to resume it",
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    for name, row_count in build_corpus(spark, options.tables, options.output).items():
        print(f"{name:20}{row_count:>15,}")


if __name__ == "__main__":
    main()
