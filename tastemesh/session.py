"""Spark session setup and helpers for running jobs concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Argument = TypeVar("Argument")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("tastemesh").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(master: str) -> bool:
    """Return whether a master URL runs Spark in local (single-process) mode."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for expensive stages: the shuffle partition count, or one per core locally if unset."""
    for config_key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        SHUFFLE_PARTITIONS,
    ):
        if num_partitions := spark.conf.get(config_key, None):
            return int(num_partitions)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark.sparkContext.master)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Argument], Result],
    arguments: Iterable[Argument],
    at_once: int = 4,
) -> list[Result]:
    """Run a Spark job for each argument, up to ``at_once`` concurrently, so straggler tasks do not leave cores idle."""
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run a few independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs, len(jobs))
