"""Streaming rating tables and the per-user statistics derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.scores import MIN_LIKED_RATING
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.operators.relational import summarize
from tastemesh.plans.upkeep import RatingTable
from tastemesh.sources.deliveries import RATINGS, parse_text, reject_hidden_files
from tastemesh.sources.folders import Folder
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.scratch import materialize
from tastemesh.streaming.job import StreamJob


class RatingFileLoader(StreamJob):
    """Ingests each CSV file in ``landing_dir`` exactly once. Run it on ``stream_text`` of that folder.

    Stores the highest rating for each user-item pair and the number of lines and files it appeared in.
    """

    def __init__(self, spark: SparkSession, output_dir: str, landing_dir: str):
        super().__init__(spark, output_dir)
        schema = (
            "user_id BIGINT, item_id BIGINT, rating INT, n_lines BIGINT, n_files BIGINT"
        )
        self._ratings = KeyedTable(
            spark, self.folder.child("ratings"), schema, USER_ITEM_KEY
        )
        self._quarantine = Folder(spark, self.folder.child("quarantine"))
        self._quarantine.create()
        self._landing_dir = landing_dir

    def prepare(self, batch: DataFrame) -> DataFrame:
        reject_hidden_files(self.spark, self._landing_dir)
        return parse_text(batch, RATINGS, self._landing_dir)

    def update(self, batch: DataFrame, version: int) -> None:
        malformed = batch.filter("bad_line IS NOT NULL").select("file_name", "bad_line")
        self._quarantine.publish(f"batch={version}", malformed.write.parquet)
        pair_stats = summarize(
            batch.filter("bad_line IS NULL"),
            USER_ITEM_KEY,
            rating="max(rating)",
            n_lines="count(*)",
            n_files="count(DISTINCT file_name)",
        )
        self._ratings.accumulate(
            materialize(pair_stats),
            version,
            rating="max(rating)",
            n_lines="sum(n_lines)",
            n_files="sum(n_files)",
        )

    def read(self) -> DataFrame:
        return self._ratings.read()

    def quarantined(self) -> DataFrame:
        """Return ``file_name, bad_line`` for every malformed line quarantined so far."""
        lines = self.spark.read.schema("file_name STRING, bad_line STRING").parquet(
            self._quarantine.path
        )
        return lines.select("file_name", "bad_line")


class CurrentRatings(StreamJob):
    """Applies the latest event for each user-item pair to a ``RatingTable``, regardless of arrival order."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.ratings = RatingTable(spark, output_dir)

    def update(self, batch: DataFrame, version: int) -> None:
        self.ratings.apply_events(batch, version)

    def read(self) -> DataFrame:
        return self.ratings.table.read()


class UserMeans(CurrentRatings):
    """Maintains each user's item count, mean rating and liked count, seeded from stored ratings.

    Each micro-batch subtracts the old ratings of its user-item pairs from the user totals and adds
    the new ones, so its cost does not depend on the size of those users' rating histories.
    """

    TOTALS = {
        "n_items": "sum(n_items)",
        "total": "sum(total)",
        "n_liked": "sum(n_liked)",
    }

    def __init__(self, spark: SparkSession, output_dir: str, stored_ratings: DataFrame):
        super().__init__(spark, output_dir)
        schema = "user_id BIGINT, n_items BIGINT, total BIGINT, n_liked BIGINT"
        self._users = KeyedTable(spark, self.folder.child("users"), schema, ["user_id"])
        self.ratings.seed(stored_ratings)
        self._users.commit(
            summarize(
                self._counted(self.ratings.table.read(0), 1), "user_id", **self.TOTALS
            ),
            0,
        )

    def update(self, batch: DataFrame, version: int) -> None:
        changes = self.ratings.apply_events(batch, version)
        before, after = (
            changes.selectExpr("user_id", f"{name} AS rating").dropna()
            for name in ("stored_rating", "rating")
        )
        deltas = summarize(
            self._counted(after, 1).unionByName(self._counted(before, -1)),
            "user_id",
            **self.TOTALS,
        )
        self._users.accumulate(
            materialize(deltas), version, delete_if="n_items = 0", **self.TOTALS
        )

    def read(self) -> DataFrame:
        return self._users.read().selectExpr(
            "user_id", "n_items", "total / n_items AS mean_rating", "n_liked"
        )

    @staticmethod
    def _counted(ratings: DataFrame, sign: int) -> DataFrame:
        return ratings.selectExpr(
            "user_id",
            f"{sign}L AS n_items",
            f"{sign}L * rating AS total",
            f"{sign}L * int(rating >= {MIN_LIKED_RATING}) AS n_liked",
        )
