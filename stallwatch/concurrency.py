"""Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``job(name)`` concurrently for each name in the caller's job group, and raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
