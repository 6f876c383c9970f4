"""Concurrent execution of independent Spark jobs, so that one job's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Argument = TypeVar("Argument")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 4


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Run ``job`` on each argument and return the results in order. Jobs inherit the caller's job group and tags."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Wrap once per job to copy the caller's local properties; threads sharing a copy would overwrite each other's.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), arg)
            for arg in arguments
        ]
        return [future.result() for future in futures]
