"""Concurrent submission of independent Spark jobs, so that small jobs share the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def for_each(
    spark: SparkSession,
    keys: Iterable[Key],
    func: Callable[[Key], Result],
    max_workers: int = 4,
) -> dict[Key, Result]:
    """Call ``func`` for each key concurrently. On failure, skip unstarted calls and re-raise."""
    failed = Event()

    def run_unless_failed(key: Key) -> Result | None:
        if failed.is_set():
            return None
        try:
            return func(key)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        # Propagate the caller's scratch scope and copy its Spark local properties (e.g. job group).
        futures = {
            key: pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_unless_failed),
                key,
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
