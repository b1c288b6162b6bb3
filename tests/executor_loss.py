"""Helpers for running queries under repeated, simulated executor loss."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows

Query = Callable[[SparkSession, str], DataFrame]


def simulate_executor_loss(spark: SparkSession) -> None:
    """Report the worker hosting a local session's only executor as lost, so Spark unregisters its shuffle output.

    Reporting the executor itself would also unregister the block manager, which later tests need.
    """
    context = spark._jsc.sc()
    host = context.env().blockManager().shuffleServerId().host()
    context.dagScheduler().workerRemoved("local", host, "lost by the test")


def assert_recovers_from_executor_loss(
    spark: SparkSession, queries: Sequence[Query], data_dir: str
) -> int:
    """Assert that each query matches a failure-free run under repeated executor loss, and return the loss count.

    Each job is disrupted at most once, since Spark aborts a stage after several consecutive failures.
    """

    def collect_rows(query: Query) -> list:
        return query(spark, data_dir).collect()

    tracker = spark.sparkContext.statusTracker()
    rng = random.Random(0)
    disrupted_jobs = set()
    n_losses = 0
    with ThreadPoolExecutor(len(queries)) as pool:
        baseline_results = list(pool.map(collect_rows, queries))
        futures = [pool.submit(collect_rows, query) for query in queries]
        while wait(futures, rng.uniform(0.1, 0.9)).not_done:
            if (
                active_jobs := set(tracker.getActiveJobsIds())
            ) and not active_jobs & disrupted_jobs:
                simulate_executor_loss(spark)
                disrupted_jobs, n_losses = (
                    active_jobs | set(tracker.getActiveJobsIds()),
                    n_losses + 1,
                )
    for future, expected in zip(futures, baseline_results):
        assert_rows(future.result(), expected)
    return n_losses
