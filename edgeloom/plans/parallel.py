"""Helpers for running Spark jobs concurrently and choosing task counts based on data size."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
_MIN_TASKS = 4
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 4_000_000


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to independent items in a thread pool and return results in input order.

    Spark jobs inherit the caller's job group and scheduler pool, so cancelling the group also
    cancels them.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(spark: SparkSession, row_count: int) -> int:
    """Choose a task count that caps rows per task and balances parallelism with task overhead."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    return max(_MIN_TASKS, target_parallelism, ceil(row_count / _MAX_ROWS_PER_TASK))
