import re
from functools import cache

import numpy as np
import pytest
import xxhash

from stackmine.llm import queries
from stackmine.llm.pivot_tables import PivotTable, link_similar_fingerprints
from stackmine.llm.simhash import drop_near_duplicates, find_near_duplicates
from stackmine.operators.components import local_connected_components
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_text,
    sample_dir,
    read_sample_rows,
    min_reachable_ids,
)

NEAR_DUPLICATE_DOCS = [
    (100 + n, generate_text("original", 600) + generate_text(n, n % 12))
    for n in range(150)
]
ROWS = [
    *EDGE_CASE_DOCS,
    *NEAR_DUPLICATE_DOCS,
    *((500 + n, "Copied again and AGAIN") for n in range(150)),
]


@cache
def _reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def _expected_dedup_rows(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [_reference_simhash(text) for _, text in rows]
    component_ids = min_reachable_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        (doc_id, f"{fingerprint:016x}", component_id, doc_id == component_id)
        for doc_id, fingerprint, component_id in zip(ids, fingerprints, component_ids)
    ]


def test_fingerprints_and_components_match_brute_force(spark):
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, ROWS)),
        _expected_dedup_rows(ROWS),
    )


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {row for row, expected in zip(ROWS, _expected_dedup_rows(ROWS)) if expected[3]},
    )


@pytest.mark.parametrize(
    ("max_distance", "max_cell_size"),
    [(0, 512), (1, 2), (2, 512), (2, 3), (3, 512), (4, 30)],
)
def test_components_match_brute_force_with_and_without_oversized_cells(
    spark, max_distance, max_cell_size
):
    rng = np.random.default_rng(max_distance)
    fingerprints = [0, 2**64 - 1, 0x0123456789ABCDEF]
    for _ in range(600):
        flipped_bits = rng.choice(64, rng.integers(1, 6), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64))
    nodes = fingerprints.view(np.int64)
    src, dst = np.nonzero(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )

    nodes_df = spark.createDataFrame(
        [(node,) for node in nodes.tolist()], "node bigint"
    )
    edges = link_similar_fingerprints(nodes_df, max_distance, max_cell_size).toArrow()
    actual = local_connected_components(
        edges["src"].to_numpy(), edges["dst"].to_numpy()
    )
    np.testing.assert_array_equal(
        actual, local_connected_components(nodes[src], nodes[dst])
    )


def test_unrelated_fingerprints_rarely_share_a_cell():
    cells = PivotTable(2).cells(
        np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    )
    assert cells.size - len(np.unique(cells)) < 1000


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        find_near_duplicates(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )


def test_query_matches_brute_force_for_all_documents(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_sample_rows("documents")]
    assert_same_rows(
        queries.near_duplicate_documents(spark, sample_dir()),
        _expected_dedup_rows(rows),
    )
