"""Tests for searches, iterative jobs, global row numbering and published tables under repeated shuffle output loss."""

from __future__ import annotations
from tests.executor_loss import simulate_executor_loss


def test_executor_loss_recomputes_completed_tasks(spark):
    n_mapped = spark.sparkContext.accumulator(0)
    sums_rdd = (
        spark.sparkContext.range(10, numSlices=2)
        .map(lambda n: (n_mapped.add(1), n))
        .reduceByKey(int.__add__)
    )
    assert sums_rdd.collect() == sums_rdd.collect() and n_mapped.value == 10
    simulate_executor_loss(spark)
    assert sums_rdd.collect() == [(None, 45)] and n_mapped.value == 20
