"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 10


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run actions in a thread pool so small jobs can use the cores a large job leaves idle.

    Results are returned in input order. All actions finish before any exception is raised. Each
    inherits the caller's job group, so cancelling that group also cancels these jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
