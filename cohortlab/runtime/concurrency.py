"""Helpers for submitting independent Spark jobs concurrently to improve core utilization."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession,
    function: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Map ``function`` over ``items`` concurrently under the caller's job group and tags, preserving order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each thread needs its own copy of the local properties, so the target is wrapped per item.
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Call all ``steps`` concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
