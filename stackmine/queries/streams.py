"""Queries that stream the input tables until all available data is processed, then return the result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stackmine.sources.scratch import scratch_path
from stackmine.sources.tables import Tables
from stackmine.streaming.extraction import BasketStream
from stackmine.streaming.fetch_match import FetchMatchStream
from stackmine.streaming.inference import InferenceStream
from stackmine.streaming.pair_rules import PairRuleStream
from stackmine.streaming.popularity import WeeklySupportStream
from stackmine.streaming.registry import RegistryStream
from stackmine.streaming.runner import StreamingJob


def _run_stream_to_completion(
    job: Callable[[SparkSession, str], StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    stream = job(spark, scratch_path(spark))
    stream.follow(Tables(spark, data_dir)).awaitTermination()
    return stream.read()


def stream_extract_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract baskets as build files arrive."""
    return _run_stream_to_completion(BasketStream, spark, data_dir)


def stream_weekly_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update weekly package support as baskets arrive."""
    return _run_stream_to_completion(WeeklySupportStream, spark, data_dir)


def stream_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update pairwise association rules as baskets arrive."""
    return _run_stream_to_completion(PairRuleStream, spark, data_dir)


def stream_fetch_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which listed files were fetched within a day and which are overdue."""
    return _run_stream_to_completion(FetchMatchStream, spark, data_dir)


def stream_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lookups into the registry snapshot as they arrive."""
    return _run_stream_to_completion(RegistryStream, spark, data_dir)


def stream_infer_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process inference requests as projects are submitted."""
    return _run_stream_to_completion(InferenceStream, spark, data_dir)
