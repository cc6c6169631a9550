"""Each stream must match the batch result when rows arrive out of order, in micro-batches, and across restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest

from stackmine.operators.baskets import SupportThreshold
from stackmine.plans.knowledge import KnowledgeBase
from stackmine.sources.tables import Tables
from stackmine.streaming.extraction import BasketStream
from stackmine.streaming.fetch_match import FetchMatchStream
from stackmine.streaming.inference import InferenceStream
from stackmine.streaming.pair_rules import PairRuleStream
from stackmine.streaming.popularity import WeeklySupportStream
from stackmine.streaming.registry import RegistryStream
from tests import brute_force
from tests.compare import assert_same_rows
from tests.odd_rows import utc_day
from tests.stops import stopped_at
from tests.tables import create_arrow_table

_MONTH_SECONDS = 30 * 86_400


class StreamingInputs:
    """Input tables that gain one Parquet file per ``deliver`` call. Each file's mtime is a month earlier than the previous one's."""

    def __init__(self, spark, input_dir):
        self.tables = Tables(spark, str(input_dir))
        self._folder = input_dir
        self._delivered = 0

    def deliver(self, table_name, rows):
        self._delivered += 1
        path = (
            self._folder / f"{table_name}.parquet" / f"part-{self._delivered}.parquet"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(table_name, rows), path)
        os.utime(path, (0, path.stat().st_mtime - self._delivered * _MONTH_SECONDS))


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamingInputs(spark, tmp_path / "input")


@pytest.fixture
def run(data, arrivals):
    def run_stream(start_query, table_names, output_table, n_batches=3):
        """Inject a failure before batch 0 of ``output_table`` is published and after batch 1 is, restarting each time."""
        shuffled_tables = {
            name: random.Random(1).sample(rows := getattr(data, name), len(rows))
            for name in table_names
        }

        def process_available_input():
            start_query(
                *(arrivals.tables.stream(name) for name in table_names)
            ).awaitTermination()

        for batch_id in range(n_batches):
            for name, rows in shuffled_tables.items():
                arrivals.deliver(name, rows[batch_id::n_batches])
            if batch_id < 2:
                with stopped_at(
                    f"{output_table}/batch={batch_id}", published=batch_id == 1
                ):
                    process_available_input()
        process_available_input()

    return run_stream


def test_basket_stream_matches_batch(spark, data, run, tmp_path):
    stream = BasketStream(spark, str(tmp_path))
    fetch_log_df = Tables(spark, data.folder).read("fetch_log")
    run(
        lambda build_files_df: stream.start(build_files_df, fetch_log_df),
        ["build_files"],
        "baskets",
        n_batches=2,
    )
    brute_force.check("stream_extract_baskets", data, stream.read())


def test_inference_stream_matches_batch(spark, data, run, tmp_path):
    stream = InferenceStream(spark, str(tmp_path))
    tables = Tables(spark, data.folder)
    static_inputs = tables.read("source_files"), KnowledgeBase.load(tables)
    run(
        lambda projects_df: stream.start(projects_df, *static_inputs),
        ["projects"],
        "answers",
        n_batches=2,
    )
    brute_force.check("stream_infer_environments", data, stream.read())


def test_weekly_support_stream_matches_batch(spark, data, run, tmp_path):
    stream = WeeklySupportStream(spark, str(tmp_path))
    run(stream.start, ["install_baskets"], "counts")
    brute_force.check("stream_weekly_item_support", data, stream.read())


def test_pair_rule_stream_matches_batch(spark, data, run, tmp_path):
    stream = PairRuleStream(spark, str(tmp_path))
    run(stream.start, ["install_baskets"], "versions")
    brute_force.check("stream_pair_rules", data, stream.read())


def test_fetch_match_stream_matches_batch(spark, data, run, tmp_path):
    stream = FetchMatchStream(spark, str(tmp_path))
    run(stream.start, ["manifest_rows", "fetch_log"], "entries")
    brute_force.check("stream_fetch_match", data, stream.read())


def test_registry_stream_matches_batch(spark, data, run, tmp_path):
    stream = RegistryStream(spark, str(tmp_path))
    run(stream.start, ["registry_log"], "snapshot")
    brute_force.check("stream_registry_upsert", data, stream.read())
    assert stream.quarantine.read().count() == sum(
        not brute_force.graph.parse_registry_record(row) for row in data.registry_log
    )


def test_pair_count_is_preserved_when_support_temporarily_drops_below_threshold(
    spark, arrivals, tmp_path
):
    stream = PairRuleStream(spark, str(tmp_path), SupportThreshold(2, 0.3))
    batches = [(["ab"] * 2, 2), (["ab"] + ["x"] * 27, None), (["ab"] * 9, 12)]
    for baskets, expected_freq in batches:
        arrivals.deliver(
            "install_baskets", [(1, list(tokens), utc_day(0)) for tokens in baskets]
        )
        stream.start(arrivals.tables.stream("install_baskets")).awaitTermination()
        expected = (
            [("a", "b", expected_freq), ("b", "a", expected_freq)]
            if expected_freq
            else []
        )
        assert_same_rows(
            stream.read().select("antecedent", "consequent", "freq"), expected
        )


def test_large_basket_does_not_inflate_pair_state_and_small_batch_writes_only_changed_counts(
    spark, arrivals, tmp_path
):
    """All 30,000 tokens in the large basket are frequent, so expanding it would produce 450 million pairs."""
    stream = PairRuleStream(spark, str(tmp_path), SupportThreshold(5, 0))
    tokens = [f"t{n}" for n in range(30_000)]
    for baskets in (
        [tokens] + [tokens[n : n + 2] for n in range(0, len(tokens), 2)] * 4,
        [tokens[:2]],
    ):
        arrivals.deliver(
            "install_baskets", [(1, basket, utc_day(0)) for basket in baskets]
        )
        stream.start(arrivals.tables.stream("install_baskets")).awaitTermination()
    assert_same_rows(
        stream.read().groupBy("freq").count(), [(5, len(tokens) - 2), (6, 2)]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/pairs").groupBy("batch").count(),
        [(0, len(tokens) // 2), (1, 1)],
    )
    assert spark.read.parquet(f"{tmp_path}/items/batch=1").count() == 3
