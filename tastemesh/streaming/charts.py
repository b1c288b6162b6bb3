"""Streaming popularity rankings.

Counts never decrease, so the new top N can only contain items from the previous top N and items
whose count just changed. Each micro-batch ranks only those candidates instead of the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.scores import MIN_LIKED_RATING
from tastemesh.operators.popularity import POOL_SIZE, rating_counts
from tastemesh.operators.relational import global_top_n, summarize, top_k
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.scratch import materialize
from tastemesh.sources.tables import IS_COMPLETE_RATING, SCHEMAS
from tastemesh.streaming.job import MICROS_PER_HOUR, StreamJob, deduplicate_events


class PopularPool(StreamJob):
    """Maintains the top ``size`` items by stored plus streamed rating count. Rating deletions are ignored."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stored_ratings: DataFrame,
        size: int = POOL_SIZE,
        horizon: str | None = None,
    ):
        super().__init__(spark, output_dir)
        self._size, self._horizon = size, horizon
        self._stored = self.folder.publish_table(
            "stored_counts", lambda: rating_counts(stored_ratings)
        )
        schema = "rank INT, item_id BIGINT, n_stored BIGINT, n_new BIGINT"
        self._pool = KeyedTable(spark, self.folder.child("pool"), schema, ["rank"])
        self._pool.commit(
            self._ranked(
                self._stored.selectExpr(
                    "item_id", "n_ratings AS n_stored", "0L AS n_new"
                )
            ),
            0,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return summarize(
            deduplicate_events(stream.filter(IS_COMPLETE_RATING), self._horizon),
            "item_id",
            n_new="count(*)",
        )

    def update(self, batch: DataFrame, version: int) -> None:
        stored_counts = self._stored.join(batch, "item_id", "left_semi")
        updated = batch.join(stored_counts, "item_id", "left")
        updated = updated.selectExpr(
            "item_id", "coalesce(n_ratings, 0) AS n_stored", "n_new"
        )
        candidates = self._pool.read(version - 1).drop("rank").unionByName(updated)
        candidates = summarize(
            candidates, "item_id", n_stored="max(n_stored)", n_new="max(n_new)"
        )
        self._pool.commit(self._ranked(candidates), version)

    def read(self) -> DataFrame:
        return self._pool.read()

    def _ranked(self, items: DataFrame) -> DataFrame:
        return global_top_n(items, ["-(n_stored + n_new)", "item_id"], self._size)


class TrendingItems(StreamJob):
    """Maintains the ``size`` most rated items for each UTC day, by event time.

    Events received more than ``late_after_hours`` after their event time go to ``late_events`` instead.
    Lateness is computed from the event's own timestamps, so it is independent of batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        size: int = 10,
        late_after_hours: int = 24,
        horizon: str | None = None,
    ):
        super().__init__(spark, output_dir)
        self._size, self._horizon = size, horizon
        self._is_late = f"unix_micros(received_at) - unix_micros(rated_at) > {late_after_hours * MICROS_PER_HOUR}"
        schema = "item_id BIGINT, n_ratings BIGINT, n_liked BIGINT"
        self._counts = KeyedTable(
            spark,
            self.folder.child("counts"),
            f"day DATE, {schema}",
            ["item_id", "day"],
        )
        self._charts = KeyedTable(
            spark,
            self.folder.child("charts"),
            f"day DATE, rank INT, {schema}",
            ["day", "rank"],
        )
        self.late_events = KeyedTable(
            spark, self.folder.child("late"), SCHEMAS["rating_events"], ["event_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_events(stream.dropna(), self._horizon)

    def update(self, batch: DataFrame, version: int) -> None:
        self.late_events.commit(batch.filter(self._is_late), version)
        day_sql = f"date_from_unix_date(int(floor(unix_seconds(rated_at) / {24 * 3600}))) AS day"
        on_time = batch.filter(f"NOT ({self._is_late})").selectExpr(
            day_sql, "item_id", f"rating >= {MIN_LIKED_RATING} AS liked"
        )
        deltas = materialize(
            summarize(
                on_time,
                self._counts.keys,
                n_ratings="count(*)",
                n_liked="count_if(liked)",
            )
        )
        self._counts.accumulate(
            deltas, version, n_ratings="sum(n_ratings)", n_liked="sum(n_liked)"
        )
        updated = self._counts.read(version, only=deltas.select(*self._counts.keys))
        candidates = (
            self._charts.read(version - 1, only=deltas.select("day"))
            .drop("rank")
            .unionByName(updated)
        )
        candidates = summarize(
            candidates,
            ["day", "item_id"],
            n_ratings="max(n_ratings)",
            n_liked="max(n_liked)",
        )
        self._charts.commit(
            top_k(candidates, "day", "n_ratings DESC, item_id", self._size), version
        )

    def read(self) -> DataFrame:
        return self._charts.read()
