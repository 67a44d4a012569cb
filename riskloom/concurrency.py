"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 16


@contextmanager
def started(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[dict[Item, Future[Result]]]:
    """Submit ``action`` for each item, yield the futures, and wait for all of them on exit."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        yield {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on all items concurrently, so a small table does not leave the cluster idle.

    Jobs inherit the caller's job group and tags. Errors are raised after all jobs have finished.
    """
    with started(spark, action, items) as futures:
        return {item: future.result() for item, future in futures.items()}
