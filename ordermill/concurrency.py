"""Run independent Spark jobs concurrently so that small tables do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Value = TypeVar("Value")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Key, Value], Result],
    inputs: Mapping[Key, Value],
) -> dict[Key, Result]:
    """Run ``job`` on all inputs concurrently. A failure is raised only after all jobs finish."""
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key, value)
            for key, value in inputs.items()
        }
    return {key: future.result() for key, future in futures.items()}
