import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stackmine.llm import queries
from stackmine.llm.boosting import BoostingOptions, fit_forest
from stackmine.llm.quality import drop_low_quality, fit_quality_model, score_quality
from stackmine.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_documents_df,
    sample_dir,
    read_sample_rows,
)


def _is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def _reference_score(forest, row):
    margin = forest.bias
    n_internal_nodes = forest.features.shape[1]
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < n_internal_nodes:
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - n_internal_nodes]
    return 1 / (1 + np.exp(-margin))


@pytest.fixture(scope="module")
def model(spark):
    return queries.quality_model(spark, sample_dir())


def test_predicts_held_out_labels(spark, model):
    scored_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir()).collect()
    }
    assert len(scored_by_id) == len(read_sample_rows("documents"))
    assert all(
        (row.held_out, row.predicted) == (_is_held_out(row.doc_id), row.score >= 0.7)
        for row in scored_by_id.values()
    )
    for doc in read_sample_rows("documents"):
        (statistics,) = compute_text_statistics([doc["text"].encode()])
        assert scored_by_id[doc["doc_id"]].score == pytest.approx(
            _reference_score(model, statistics)
        )
    labels = [
        label for label in read_sample_rows("labels") if _is_held_out(label["doc_id"])
    ]
    for quality in (0, 1):
        is_correct = [
            scored_by_id[label["doc_id"]].predicted == quality
            for label in labels
            if label["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, model, tmp_path):
    flipped_labels = [
        label | {"quality": label["quality"] ^ _is_held_out(label["doc_id"])}
        for label in read_sample_rows("labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_sample_rows("documents")[::-1]),
        tmp_path / "documents.parquet",
    )
    np.testing.assert_array_equal(
        queries.quality_model(spark, str(tmp_path)).leaves, model.leaves
    )


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    rows = np.random.default_rng(0).random((3000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)
    forest = fit_forest(
        rows[:2000], labels[:2000], BoostingOptions(n_trees=30, feature_share=1)
    )
    assert np.mean((forest.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.96
    np.testing.assert_allclose(
        forest.probabilities(rows[:50]),
        [_reference_score(forest, row) for row in rows[:50]],
    )


def test_splits_maximise_gain_and_leaves_are_newton_steps():
    rng = np.random.default_rng(1)
    options = BoostingOptions(n_trees=4, depth=3, feature_share=1)
    rows = rng.integers(0, 9, (200, 3)).astype(float)
    labels = (rows[:, 0] * rows[:, 1] + rng.normal(0, 8, 200) > 15).astype(float)
    forest = fit_forest(rows, labels, options)
    margins = np.full(len(rows), forest.bias)
    for tree in range(options.n_trees):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )

        def score_nodes(*masks):
            return sum(
                gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)
                for mask in masks
            )

        def split_node(mask, feature, threshold):
            return mask & (rows[:, feature] <= threshold), mask & (
                rows[:, feature] > threshold
            )

        node_masks = [np.full(len(rows), True)]
        for node in range(7):
            candidate_splits = (
                split_node(node_masks[node], feature, value)
                for feature in range(3)
                for value in range(9)
            )
            best_score = max(
                score_nodes(node_masks[node]),
                0,
                *(
                    score_nodes(*split)
                    for split in candidate_splits
                    if min(map(sum, split)) >= 3
                ),
            )
            node_masks += split_node(
                node_masks[node],
                forest.features[tree, node],
                forest.thresholds[tree, node],
            )
            assert score_nodes(*node_masks[-2:]) == pytest.approx(best_score)
        for mask, leaf_value in zip(node_masks[7:], forest.leaves[tree], strict=True):
            assert leaf_value == pytest.approx(
                -0.15 * gradients[mask].sum() / (hessians[mask].sum() + 1)
            )
            margins[mask] += leaf_value


def test_statistics_are_computed_over_full_text():
    texts = [b"Go go go.\nGo go go.", b"a b " * 10**5 + b"#" * 10**5]
    short_stats, long_stats = (
        dict(zip(STATISTICS, row)) for row in compute_text_statistics(texts)
    )
    assert (
        short_stats["distinct_line_share"],
        short_stats["ended_line_share"],
        short_stats["distinct_word_share"],
    ) == (0.5, 1, 0.5)
    assert long_stats["symbol_share"] == 0.2


def test_scores_edge_case_texts_and_filters_by_prediction(spark, model):
    high_quality_id = next(
        label["doc_id"] for label in read_sample_rows("labels") if label["quality"]
    )
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_DOCS,
            (50, read_sample_rows("documents")[high_quality_id]["text"]),
            (51, "BUY!! NOW!! " * 99),
        ],
    )
    scored_rows = (
        score_quality(docs_df, model)
        .select("doc_id", "text", "score", "predicted")
        .collect()
    )
    assert len(scored_rows) == len(EDGE_CASE_DOCS) + 2 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {row.text or "" for row in scored_rows}
    )
    assert {
        row.doc_id: row.predicted for row in scored_rows if row.doc_id in (50, 51)
    } == {50: 1, 51: 0}

    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row[:2] for row in scored_rows if row.predicted],
    )


def test_ignores_invalid_labels_and_caps_training_sample(spark):
    docs_df = create_documents_df(
        spark, [(1, LONG_TEXT), (2, None), *((n, f"text {n}") for n in range(3, 200))]
    )
    invalid_labels_df = spark.createDataFrame(
        [(None, 1), (1, None), (2, 7), (999, 1)], "doc_id bigint, quality int"
    )
    assert {
        row.score
        for row in score_quality(
            docs_df, fit_quality_model(docs_df, invalid_labels_df)
        ).collect()
    } == {0.5}
    positive_labels_df = spark.range(200).selectExpr("id AS doc_id", "1 AS quality")
    assert fit_quality_model(
        docs_df, positive_labels_df.union(positive_labels_df), max_rows=10
    ).bias == pytest.approx(np.log(10.5 / 0.5))


def test_empty_input_returns_no_rows(spark, model):
    assert drop_low_quality(create_documents_df(spark, []), model).collect() == []
