"""Run the independent stages of a job concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *stages: Callable[[], Any]) -> list[Any]:
    """Call each stage in its own thread and return the results in order.

    Spark runs actions from a single thread sequentially, which leaves the cluster idle during query
    planning and while waiting for straggler tasks. The threads inherit the caller's job group and
    scratch scope. If a stage fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(len(stages)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(stage))
            for stage in stages
        ]
    return [future.result() for future in futures]
