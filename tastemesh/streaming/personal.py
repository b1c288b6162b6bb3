"""Streaming user profiles and recommendations. Repeat ratings count once and rating deletions are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.item_cf import N_ITEM_NEIGHBORS, nearest_items, score_histories
from tastemesh.operators.profiles import feature_counts
from tastemesh.operators.ratings import USER_ITEM_KEY, rated_pairs
from tastemesh.operators.relational import summarize
from tastemesh.operators.voting import LIST_LENGTH
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.scratch import materialize, scratch_scope
from tastemesh.sources.tables import IS_COMPLETE_RATING
from tastemesh.streaming.job import StreamJob


class FeatureProfiles(StreamJob):
    """Counts distinct streamed items per user and feature, using a static feature catalogue."""

    def __init__(self, spark: SparkSession, output_dir: str, features: DataFrame):
        super().__init__(spark, output_dir)
        self._features = self.folder.publish_table("catalogue", lambda: features)
        schema = "user_id BIGINT, feature_id BIGINT, n_items BIGINT"
        self._profiles = KeyedTable(
            spark, self.folder.child("profiles"), schema, ["user_id", "feature_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(IS_COMPLETE_RATING).select(*USER_ITEM_KEY).dropDuplicates()

    def update(self, batch: DataFrame, version: int) -> None:
        # Join outside the streaming plan so that AQE can split partitions skewed by popular items.
        deltas = materialize(feature_counts(batch, self._features))
        self._profiles.accumulate(deltas, version, n_items="sum(n_items)")

    def read(self) -> DataFrame:
        return self._profiles.read()


class LiveRecommendations(StreamJob):
    """Refreshes a user's recommendations whenever they rate a new item, so new users get a list immediately.

    Each streamed item contributes to the scores of its ``k`` nearest neighbours in a model fitted once
    on ``stored_ratings``. Items the user has rated, in either stored or streamed data, are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stored_ratings: DataFrame,
        k: int = N_ITEM_NEIGHBORS,
        n: int = LIST_LENGTH,
    ):
        super().__init__(spark, output_dir)
        self._k, self._n = k, n
        self._stored, self._streamed = (
            KeyedTable(
                spark,
                self.folder.child(name),
                "user_id BIGINT, item_id BIGINT",
                USER_ITEM_KEY,
            )
            for name in ("stored", "streamed")
        )
        self._stored.commit(rated_pairs(stored_ratings), 0)
        schema = "item_id BIGINT, first_rank INT, neighbor_id ARRAY<BIGINT>, similarity ARRAY<DOUBLE>"
        self._model = KeyedTable(
            spark, self.folder.child("neighbors"), schema, ["item_id", "first_rank"]
        )
        if self._model.latest_version() < 0:
            with scratch_scope(spark):
                neighbors = nearest_items(self._stored.read(), k, packed=True)
                self._model.commit(
                    neighbors.selectExpr("*", "rank[0] AS first_rank"), 0
                )
        schema = "user_id BIGINT, items ARRAY<STRUCT<rank: INT, item_id: BIGINT, score: DOUBLE>>"
        self._lists = KeyedTable(spark, self.folder.child("lists"), schema, ["user_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(IS_COMPLETE_RATING).select(*USER_ITEM_KEY)

    def prepare(self, batch: DataFrame) -> DataFrame:
        return batch.distinct()

    def update(self, batch: DataFrame, version: int) -> None:
        self._streamed.commit(batch, version)
        users = batch.select("user_id").distinct()
        histories = materialize(self._streamed.read(version, only=users))
        rated_items = histories.unionByName(self._stored.read(only=users))
        neighbors = self._model.read(only=histories.select("item_id"))
        ranked = score_histories(histories, neighbors, rated_items, self._n, self._k)
        lists = summarize(
            ranked,
            "user_id",
            items="sort_array(collect_list(struct(rank, item_id, score)))",
        )
        self._lists.commit(
            users.join(lists, "user_id", "left"), version, delete_if="items IS NULL"
        )

    def read(self) -> DataFrame:
        return self._lists.read().selectExpr("user_id", "inline(items)")
