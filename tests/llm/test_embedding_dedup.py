from functools import cache
from itertools import product

import numpy as np
import pytest

from stackmine.llm import embedding_dedup, queries
from stackmine.llm.cap_filters import CentredCodes, ProductCodes, list_decode
from stackmine.llm.embedding_dedup import find_near_duplicate_vectors
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    sample_dir,
    read_sample_rows,
    min_reachable_ids,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _random_vectors_at_cosine(vectors, cosine, rng):
    """For each input vector, return a random unit vector with exactly the given cosine similarity."""
    vectors = vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
    noise = rng.standard_normal(vectors.shape)
    noise -= (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=-1, keepdims=True
    )


def _expected_dedup_rows(rows, min_cosine=0.98):
    ids = [row[0] for row in rows]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    vectors_by_label_and_dim = {}
    for index, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], np.float32).astype(float)
        if label is not None and values.any() and np.isfinite(values).all():
            vectors_by_label_and_dim.setdefault((label, len(values)), {})[index] = (
                values / np.linalg.norm(values)
            )
    for members in vectors_by_label_and_dim.values():
        unit_vectors = np.stack(list(members.values()))
        adjacency[np.ix_(list(members), list(members))] = (
            unit_vectors @ unit_vectors.T >= min_cosine
        )
    np.fill_diagonal(adjacency, False)
    component_ids = min_reachable_ids(ids, lambda a, b: adjacency[a, b])
    return [
        (vec_id, int(degree), component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(ids, adjacency.sum(1), component_ids)
    ]


def _edge_case_rows():
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((120, 64))
    chain = [base_vectors[0]]
    for _ in range(15):
        chain.append(_random_vectors_at_cosine(chain[-1], 0.981, rng))
    cluster = _random_vectors_at_cosine(np.tile(base_vectors[1], (150, 1)), 0.9901, rng)
    above_threshold = _random_vectors_at_cosine(base_vectors[10:50], 0.9801, rng)
    below_threshold = _random_vectors_at_cosine(base_vectors[50:90], 0.9799, rng)
    vectors = [
        *base_vectors,
        *chain,
        *cluster,
        *above_threshold,
        *below_threshold,
        *[base_vectors[1]] * 130,
        base_vectors[2] * 1e30,
        base_vectors[2] * 1e-30,
        -base_vectors[2],
    ]
    rows = [(1000 - index, vector.tolist(), 1) for index, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows += [
        (2000 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)
    ]
    low_dim_rows = [
        ([1.0, 0.0], 1),
        ([1.0, 0.1], 1),
        ([1.0, 0.0, 0.0], 1),
        ([1.0, 0.0], 2),
        ([2.0], 1),
        ([3.0], 1),
    ]
    rows += [
        (3000 + index, *row)
        for index, row in enumerate([*low_dim_rows, ([1.0], None), ([1.0], None)])
    ]
    return [*rows, rows[3], (None, base_vectors[4].tolist(), 1), (None, [5.0], 7)]


@pytest.mark.parametrize("part_size", [512, 40])
def test_edges_and_components_match_brute_force(spark, part_size):
    rows = _edge_case_rows()
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)),
        part_size=part_size,
    )
    assert_same_rows(result_df, _expected_dedup_rows(rows))


def test_list_decode_returns_exactly_the_filters_meeting_threshold():
    scores = np.random.default_rng(1).standard_normal((50, 3, 6))
    expected = {
        (row, filter_id)
        for row in range(50)
        for filter_id, codeword in enumerate(product(range(6), repeat=3))
        if scores[row, range(3), codeword].sum() >= 3
    }
    rows, filters, _ = list_decode(scores, 3)
    assert sorted(zip(rows, filters)) == sorted(expected) != []


@pytest.mark.parametrize(
    ("n_vectors", "n_dimensions", "cosine"),
    [(999, 8, 0.98), (10**9, 64, 0.98), (500, 300, 0.9)],
)
def test_pairs_at_threshold_share_a_filter_for_any_code_size(
    n_vectors, n_dimensions, cosine
):
    rng = np.random.default_rng(2)
    codes = ProductCodes.tuned(n_vectors, cosine, miss_rate=1e-5)
    vectors = rng.standard_normal((1000, n_dimensions))
    cached_rotation = cache(codes.rotation)
    left_filters, right_filters = (
        codes.passed_filters(side, cached_rotation)
        for side in (vectors, _random_vectors_at_cosine(vectors, cosine, rng))
    )
    assert (
        len({row for row, _ in set(zip(*left_filters)) & set(zip(*right_filters))})
        >= 999
    )


def test_unrelated_vectors_rarely_share_a_filter():
    codes = ProductCodes.tuned(5000, 0.98, miss_rate=1e-5)
    _, filters = codes.passed_filters(
        np.random.default_rng(3).standard_normal((5000, 64)), codes.rotation
    )
    assert len(filters) - len(set(filters)) < 1000


def _sample_around_axis(axis, n_vectors, mean_cosine, rng):
    noise = rng.standard_normal((n_vectors, len(axis))) / np.sqrt(len(axis))
    return (
        np.sqrt(mean_cosine) * axis / np.linalg.norm(axis)
        + np.sqrt(1 - mean_cosine) * noise
    )


@pytest.mark.parametrize("mean_cosine", [0.5, 0.8])
def test_candidate_pairs_grow_linearly_for_anisotropic_vectors(mean_cosine):
    rng = np.random.default_rng(4)
    axis = np.arange(64.0)
    for n_vectors in (1000, 10_000):
        codes = CentredCodes.over(ProductCodes.tuned(n_vectors, 0.98, 1e-5), 0.98, 1e-5)
        vectors = _sample_around_axis(axis, n_vectors, mean_cosine, rng)
        _, bucket_sizes = np.unique(
            codes.passed_filters(vectors, axis[None], codes.plain.rotation)[1],
            return_counts=True,
        )
        assert (bucket_sizes * (bucket_sizes - 1) // 2).sum() < 3 * n_vectors


def test_pairs_at_threshold_share_a_filter_at_any_angle_from_axis():
    rng = np.random.default_rng(6)
    axes = np.ones((2000, 64))
    codes = CentredCodes.over(ProductCodes.tuned(20_000, 0.98, 1e-5), 0.98, 1e-5)
    vectors = _random_vectors_at_cosine(
        axes, np.cos(np.linspace(0, np.pi, len(axes)))[:, None], rng
    )
    sides = (vectors, _random_vectors_at_cosine(vectors, 0.98, rng))
    cached_rotation = cache(codes.plain.rotation)
    left_filters, right_filters = (
        codes.passed_filters(side, axes, cached_rotation) for side in sides
    )
    assert (
        len({row for row, _ in set(zip(*left_filters)) & set(zip(*right_filters))})
        >= 1999
    )


def test_finds_all_edges_with_few_comparisons_for_anisotropic_labels(
    spark, monkeypatch
):
    rng, rows = np.random.default_rng(7), []
    for label, mean_cosine in enumerate([0, 0.5, 0.8]):
        axis = rng.standard_normal(64)
        base_vectors = _sample_around_axis(axis, 500, mean_cosine, rng)
        for vector in [
            *base_vectors,
            *_random_vectors_at_cosine(base_vectors[:100], 0.9801, rng),
            *_sample_around_axis(axis, 10, 0.98, rng),
        ]:
            rows.append((len(rows), vector.tolist(), label))
    captured_dfs = []
    original_links = embedding_dedup._links
    monkeypatch.setattr(
        embedding_dedup,
        "_links",
        lambda df, cosine: captured_dfs.append(df) or original_links(df, cosine),
    )
    assert_same_rows(
        find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)),
        _expected_dedup_rows(rows),
    )
    bucket_sizes = np.array(
        captured_dfs[0].groupBy("bucket").count().toArrow()["count"]
    )
    assert (bucket_sizes * (bucket_sizes - 1) // 2).sum() < 4 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], SCHEMA), label_column=None
        ).collect()
        == []
    )


def test_query_matches_brute_force_for_all_embeddings(spark):
    rows = [tuple(row.values()) for row in read_sample_rows("embeddings")]
    assert_same_rows(
        queries.near_duplicate_vectors(spark, sample_dir()), _expected_dedup_rows(rows)
    )
