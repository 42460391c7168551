"""Submit independent Spark jobs concurrently to keep the cluster busy between stages."""

import operator
from collections.abc import Callable, Generator, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        return list(pool.map(operator.call, thread_targets))


def prefetch[T](spark: SparkSession, items: Iterator[T]) -> Generator[T]:
    """Yield each item while computing the next in a background thread. Items must not be None."""
    fetch_next = inheritable_thread_target(spark)(partial(next, items, None))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fetch_next)
        while (item := future.result()) is not None:
            future = pool.submit(fetch_next)
            yield item
