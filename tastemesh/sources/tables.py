"""Batch and streaming readers for the rating site's Parquet tables, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES = 2**30
IS_COMPLETE_RATING = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"
)
LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"

SCHEMAS = {
    "ratings": "user_id BIGINT, item_id BIGINT, rating INT",
    "item_features": "item_id BIGINT, feature_id BIGINT",
    "target_users": "user_id BIGINT",
    "rating_lines": LINES_SCHEMA,
    "feature_lines": LINES_SCHEMA,
    "target_lines": LINES_SCHEMA,
    "rating_events": (
        "event_id BIGINT, user_id BIGINT, item_id BIGINT, rating INT, rated_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "served_lists": "list_id BIGINT, run_name STRING, user_id BIGINT, item_ids ARRAY<BIGINT>, served_at TIMESTAMP",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without filtering. The path may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def file_stream(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Return a stream reader that processes each file once, about ``batch_bytes`` per micro-batch.

    ``maxFileAge`` is raised because by default Spark ignores files over a week older than the newest one.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="100000d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream using ``file_stream``."""
    reader = file_stream(spark, batch_bytes).schema(SCHEMAS[name])
    # A literal path must be a folder, so use a glob to support single files too.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ratings, dropping rows with nulls and keeping duplicates."""
    return read_table(spark, data_dir, "ratings").filter(IS_COMPLETE_RATING)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct item-feature pairs, dropping rows with nulls."""
    features = read_table(spark, data_dir, "item_features")
    return features.filter("item_id IS NOT NULL AND feature_id IS NOT NULL").distinct()


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct, non-null IDs of users who need recommendations."""
    return (
        read_table(spark, data_dir, "target_users")
        .filter("user_id IS NOT NULL")
        .distinct()
    )
