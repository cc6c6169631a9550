import hashlib
import re

import duckdb
import pytest
from pyspark.sql.functions import xxhash64

from stackmine.llm import bloom, queries, sql
from stackmine.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicates,
    is_duplicate_candidate,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCS, create_documents_df, sample_dir

WHITESPACE_VARIANT_DOCS = [
    (50, "a b"),
    (51, "a \n\tb"),
    (52, "a\x0bb"),
    (53, " a b"),
    (54, "a b"),
    (55, "A b"),
    (56, "\n a  b"),
]
ROWS = [
    *EDGE_CASE_DOCS,
    *WHITESPACE_VARIANT_DOCS,
    (60, LONG_TEXT + "x"),
    *((100 + n, "hot" if n % 3 else f"cold {n}") for n in range(600)),
]


def _expected_dedup_rows(rows):
    digests = [
        hashlib.sha256(
            re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
        ).hexdigest()
        for _, text in rows
    ]
    for (doc_id, _), digest in zip(rows, digests):
        group_ids = [
            other_id
            for (other_id, _), other_digest in zip(rows, digests)
            if other_digest == digest
        ]
        keep_id = min(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, digest


@pytest.mark.parametrize("max_filter_bytes", [bloom.MAX_FILTER_BYTES, 8])
def test_duplicate_groups_are_exact_even_with_undersized_bloom_filter(
    spark, max_filter_bytes
):
    assert_same_rows(
        find_duplicates(
            create_documents_df(spark, ROWS), max_filter_bytes=max_filter_bytes
        ),
        _expected_dedup_rows(ROWS),
    )


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {row for row, expected in zip(ROWS, _expected_dedup_rows(ROWS)) if expected[3]},
    )


def test_bloom_filter_flags_duplicates_across_tasks_and_shards_with_few_false_positives(
    spark,
):
    keys_df = spark.range(200_000, numPartitions=3).selectExpr(
        "if(id >= 199000, id - 199000, id) AS key"
    )
    key_hash = xxhash64("key")
    flagged_keys = (
        keys_df.where(bloom.build_duplicate_filter(keys_df, key_hash)(key_hash))
        .toArrow()["key"]
        .to_numpy()
    )
    assert (flagged_keys < 1000).sum() == 2000
    assert (flagged_keys >= 1000).sum() < 1000


def test_few_candidates_are_shuffled_when_first_bloom_filter_saturates(spark):
    docs_df = spark.range(20_000, numPartitions=3).selectExpr(
        "id", "concat('text ', id % 19950) AS text"
    )
    candidate_ids = set(
        docs_df.where(is_duplicate_candidate(docs_df, max_filter_bytes=128))
        .toArrow()["id"]
        .to_pylist()
    )
    assert candidate_ids >= {*range(50), *range(19_950, 20_000)}
    assert len(candidate_ids) < 400


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        find_duplicates(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )


def test_query_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir()}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            queries.exact_duplicates(spark, sample_dir()),
            connection.sql(sql.EXACT_DUPLICATES).fetchall(),
        )
