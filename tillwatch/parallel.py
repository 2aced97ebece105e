"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_ACTIONS = 8

K = TypeVar("K")
V = TypeVar("V")


def run_in_parallel(spark: SparkSession, *actions: Callable[[], V]) -> list[V]:
    """Run the actions concurrently and return their results in order.

    A single action's short jobs would leave most of a cluster idle. The threads inherit the caller's
    job group and scratch scope. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def run_per_key(
    spark: SparkSession, keys: Collection[K], action: Callable[[K], V]
) -> dict[K, V]:
    """Run the action for each key concurrently and return the results by key."""
    return dict(
        zip(
            keys,
            run_in_parallel(spark, *[partial(action, key) for key in keys]),
            strict=True,
        )
    )


class ResourceBudget:
    """A weighted semaphore for a resource shared by concurrent actions, such as executor cache capacity."""

    def __init__(self) -> None:
        self._in_use, self._freed = 0, Condition()

    @contextmanager
    def using(self, amount: int, limit: int) -> Iterator[None]:
        """Reserve ``amount`` for the ``with`` block, waiting until it fits within ``limit`` or nothing else is reserved."""
        with self._freed:
            self._freed.wait_for(
                lambda: not self._in_use or self._in_use + amount <= limit
            )
            self._in_use += amount
        try:
            yield
        finally:
            with self._freed:
                self._in_use -= amount
                self._freed.notify_all()
