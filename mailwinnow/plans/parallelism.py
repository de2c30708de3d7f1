"""Improve cluster utilization for small inputs and independent model fits."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import batched
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_STORAGE_REQUESTS = 32


def repartition_small_scan(scan: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small file scan across all cores before expensive text processing.

    A scan with more partitions than cores is already parallel and is not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores, *unique_key)
        if scan.rdd.getNumPartitions() <= cores
        else scan
    )


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Submit the Spark jobs of independent steps concurrently and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def run_storage_requests[Item](
    items: Iterable[Item], request: Callable[[Item], object]
) -> None:
    """Run one storage request per item in a thread pool, since the requests are I/O-bound.

    Items are consumed in bounded batches, and no further batches are read after an error.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STORAGE_REQUESTS) as pool:
        for batch in batched(items, 32 * MAX_CONCURRENT_STORAGE_REQUESTS):
            list(pool.map(request, batch))
