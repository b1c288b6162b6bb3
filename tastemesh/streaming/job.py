"""Shared checkpointing, triggers and exactly-once table commits for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemesh.sources.folders import Folder
from tastemesh.sources.scratch import materialize, scratch_scope

MICROS_PER_HOUR = 3600 * 10**6


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``output_dir``.

    Micro-batch n is committed as version n + 1 of each table, after an optional seed at version 0.
    Spark replays an incomplete batch with the same ID and existing versions are never rewritten,
    so a job can be stopped at any point and restarted without losing or duplicating rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = Folder(spark, output_dir)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output reaches ``update`` in micro-batches."""
        return stream

    def prepare(self, batch: DataFrame) -> DataFrame:
        """Preprocess the original micro-batch before it is materialized for ``update``."""
        return batch

    @abstractmethod
    def update(self, batch: DataFrame, version: int) -> None:
        """Commit one micro-batch to the job's tables, reading their previous state as of ``version - 1``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or by default process the backlog and stop."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.update(materialize(self.prepare(batch), self.spark), batch_id + 1)

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", self.folder.child("checkpoint")
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.read()


def deduplicate_events(events: DataFrame, watermark_delay: str | None) -> DataFrame:
    """Drop redelivered events.

    By default, event IDs stay in state indefinitely, so arrival order does not matter. For a feed
    roughly ordered by ``received_at``, pass a ``watermark_delay`` such as ``"7 days"`` to bound that
    state. Events older than the watermark are then dropped.
    """
    if watermark_delay:
        return events.withWatermark("received_at", watermark_delay).dropDuplicates(
            ["event_id", "received_at"]
        )
    return events.dropDuplicates(["event_id"])
