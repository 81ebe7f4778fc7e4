"""Concurrent submission of independent Spark jobs, so that small jobs can use idle cores."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run the steps in a thread pool and return their results in input order.

    All steps finish before any exception is re-raised. Each step inherits the caller's job group
    and scratch scope.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
