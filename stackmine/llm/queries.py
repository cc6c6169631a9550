"""Predefined ``(spark, data_dir)`` queries, each applying one operator to a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from stackmine.llm import (
    bpe,
    exact_dedup,
    license_scan,
    mixing,
    quality,
    secret_scan,
    simhash,
    token_files,
)
from stackmine.llm.boosting import Forest
from stackmine.llm.capture_index import read_index, resolve_revisits, write_index
from stackmine.llm.divergence import compute_source_divergences
from stackmine.llm.embedding_dedup import find_near_duplicate_vectors
from stackmine.llm.language_id import identify_languages
from stackmine.llm.language_model import fit_language_model
from stackmine.llm.token_ids import resolve_tokenizer_path
from stackmine.llm.warc import write_archives
from stackmine.sources.scratch import scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_held_out() -> Column:
    """Return true for the deterministic 25% holdout split, whose labels must not be used for training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Train the corpus quality classifier, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return exact_dedup.find_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, resolve_tokenizer_path(RANK_FILE), packed=True, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts by kind, a digest of the regex-matched spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.fit_secret_model(secret_scan.generate_labelled_samples(docs))
    *pattern_kinds, model_kind = secret_scan.SECRET_KINDS

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans(model_kind),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches (cosine similarity >= 0.98) and its near-duplicate group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate group (Hamming distance <= 2)."""
    return simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a text model trained on the documents table."""
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, then read back each document's offset, length and checksum."""
    path = scratch_path(spark)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(TOKENIZER_FILE),
    )
    stored = token_files.read_token_files(spark, path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that weights sources by the square root of their size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.schedule_sources(docs, mixing.temperature_scaled_mixture(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize licenses per document: positions of exact name matches, plus the labels and spans of all notices."""
    license_names = [notice.wording for notice in license_scan.LICENSE_NAMES]
    notices = col("notices")
    exact_matches = F.filter(
        notices,
        lambda notice: notice["wording"].isin(license_names) & (notice["errors"] == 0),
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    spans = transform(
        notices, lambda notice: concat_ws(":", notice.label, notice.start, notice.end)
    )
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches["word"]).alias("first_word"),
        array_max(exact_matches["word"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
        array_join(spans, ",").alias("spans"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and index the pages as WARC archives, then return each page's record and capture history position."""
    archive_path = scratch_path(spark)
    index_path = scratch_path(spark)
    write_archives(
        read_table(spark, data_dir, "pages"), archive_path, min_revisit_bytes=0
    )
    write_index(spark, archive_path, index_path)
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return resolve_revisits(read_index(spark, index_path)).select(
        *record_columns, "url_key", "capture_no", "position"
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences within each language, and each source's ten most distinctive terms."""
    return compute_source_divergences(
        read_table(spark, data_dir, "documents"),
        min_docs=10,
        smoothing=2,
        n_top_terms=10,
    )
