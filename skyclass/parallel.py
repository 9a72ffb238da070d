"""Run independent Spark actions concurrently to use executor cores that would otherwise be idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K", bound=Hashable)
V = TypeVar("V")

MAX_THREADS = 8


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run each action in a thread that inherits the caller's context and job group; return the results by name."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = {
            name: pool.submit(copy_context().run, wrap_target(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
