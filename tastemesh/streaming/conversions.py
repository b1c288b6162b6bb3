"""Online evaluation: count served items that were rated or liked within an attribution window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.scores import MIN_LIKED_RATING
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.operators.relational import join_skewed, summarize
from tastemesh.operators.voting import LIST_LENGTH
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.scratch import materialize
from tastemesh.streaming.job import MICROS_PER_HOUR, StreamJob


def union_lists_and_events(served_lists: DataFrame, events: DataFrame) -> DataFrame:
    """Union the two streams so that they share a checkpoint. Only served-list rows have a ``list_id``."""
    return served_lists.unionByName(events.dropna(), allowMissingColumns=True)


class ListConversions(StreamJob):
    """Tracks how many of each list's first ``n`` items were rated within ``window_hours`` of being served.

    Run it on ``union_lists_and_events(lists, events)``; either side may arrive first, with any delay.
    Lists are never joined to individual events. Time is bucketed into periods of the window's length,
    so a list's window overlaps at most two consecutive periods. The earliest and latest rating times
    per user, item and period are then enough to determine whether a rating falls within the window.
    """

    SPAN = {"earliest": "min(earliest)", "latest": "max(latest)"}

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        window_hours: int = 168,
        n: int = LIST_LENGTH,
    ):
        super().__init__(spark, output_dir)
        self._window = window_hours * MICROS_PER_HOUR
        self._n = n
        self._lists = KeyedTable(
            spark,
            self.folder.child("lists"),
            "user_id BIGINT, list_id BIGINT, run_name STRING, item_ids ARRAY<BIGINT>, opened BIGINT",
            ["user_id", "list_id"],
        )
        self._spans = KeyedTable(
            spark,
            self.folder.child("spans"),
            "user_id BIGINT, item_id BIGINT, period BIGINT, is_liked BOOLEAN, earliest BIGINT, latest BIGINT",
            [*USER_ITEM_KEY, "period", "is_liked"],
        )
        self._outcomes = KeyedTable(
            spark,
            self.folder.child("outcomes"),
            "list_id BIGINT, run_name STRING, n_rated BIGINT, n_liked BIGINT",
            ["list_id"],
        )

    def update(self, batch: DataFrame, version: int) -> None:
        lists = batch.filter("list_id IS NOT NULL").selectExpr(
            "user_id",
            "list_id",
            "run_name",
            f"slice(item_ids, 1, {self._n}) AS item_ids",
            "unix_micros(served_at) AS opened",
        )
        rating_times = batch.filter("list_id IS NULL").selectExpr(
            *USER_ITEM_KEY,
            f"{self._period('unix_micros(rated_at)')} AS period",
            f"rating >= {MIN_LIKED_RATING} AS is_liked",
            "unix_micros(rated_at) AS earliest",
            "unix_micros(rated_at) AS latest",
        )
        self._lists.commit(lists, version)
        self._spans.accumulate(rating_times, version, **self.SPAN)
        users = materialize(batch.select("user_id").distinct())
        outcomes = self._match(
            self._lists.read(version, only=users), self._spans.read(version, only=users)
        )
        self._outcomes.commit(outcomes, version)

    def read(self) -> DataFrame:
        return self._outcomes.read()

    def _period(self, micros_sql: str) -> str:
        return (
            f"(({micros_sql} - pmod({micros_sql}, {self._window})) div {self._window})"
        )

    def _match(self, lists: DataFrame, spans: DataFrame) -> DataFrame:
        period_sql = self._period("opened")
        impressions = lists.selectExpr("*", "explode_outer(item_ids) AS item_id")
        impressions = impressions.selectExpr(
            "*", f"explode(array({period_sql}, {period_sql} + 1)) AS period"
        )
        in_window = f"latest >= opened AND earliest < opened + {self._window}"
        return summarize(
            join_skewed(impressions, spans, [*USER_ITEM_KEY, "period"], "left"),
            ["list_id", "run_name"],
            n_rated=f"size(collect_set(if({in_window}, item_id, NULL)))",
            n_liked=f"size(collect_set(if({in_window} AND is_liked, item_id, NULL)))",
        )
