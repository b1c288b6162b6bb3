"""User-based collaborative filtering: recommend items rated by a user's nearest neighbors.

An item's score is the summed similarity of the neighbors who rated it. Neighbors are selected
before the user's own items are removed, and scores are not normalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemesh.operators.overlap import TuningConfig
from tastemesh.operators.ratings import USER_ITEM_KEY, rated_pairs
from tastemesh.operators.relational import join_skewed, summarize
from tastemesh.operators.similarity import DAMPED_WEIGHT, SimilarityIndex
from tastemesh.operators.voting import LIST_LENGTH, LONG_HISTORY, ItemVotes

N_NEIGHBORS = 240
SMALL_N_NEIGHBORS = 10


class UserCF:
    """A user-based collaborative filtering model over one set of ratings.

    The index is built once and reused for any targets. The scoring methods take a neighbors table,
    so a stored one can be truncated to fewer ranks and rescored without a new search. ``tuning`` and
    ``long_history`` affect only the execution strategy, not the results.
    """

    def __init__(
        self,
        ratings: DataFrame,
        k: int = N_NEIGHBORS,
        tuning: TuningConfig | None = None,
        long_history: int = LONG_HISTORY,
    ):
        self.k = k
        self.similarity = SimilarityIndex(
            ratings, "user_id", tuning or TuningConfig.for_top(k)
        )
        self.pairs = self.similarity.pairs
        class_histories = self.similarity.index.rows.selectExpr(
            "entry AS user_id",
            "key AS item_id",
            "entry_size AS n_items",
            f"{DAMPED_WEIGHT} AS item_weight",
            "copies",
        )
        self.histories = self.similarity.classes.expand(
            class_histories, "user_id", "copies > 1"
        ).drop("copies")
        self._long_history = long_history
        self.ballots = self._ballots(self.histories.selectExpr("*", "1 AS vote"))

    def neighbors(
        self, targets: DataFrame | None = None, packed: bool = False
    ) -> DataFrame:
        """Return ``user_id, rank, neighbor_id, similarity`` for the targets, or for every user.

        If ``packed``, the last three are arrays. The scoring methods accept either form, but packed is cheaper.
        """
        return self.similarity.nearest(self.k, targets, packed).drop("n_shared")

    def candidates(self, neighbors: DataFrame) -> DataFrame:
        """Return ``user_id, item_id, n_neighbors, score`` for every item rated by a neighbor but not by the user."""
        return self.ballots.tally(neighbors)

    def best_items(self, neighbors: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
        """Return each user's top ``n`` ``candidates`` as ``user_id, rank, item_id, score``."""
        return self.ballots.best(neighbors, n)

    def recommend(
        self, targets: DataFrame | None = None, n: int = LIST_LENGTH
    ) -> DataFrame:
        """Return ``best_items`` for the targets, or for every user. Unknown and isolated users get no rows."""
        return self.best_items(self.neighbors(targets, packed=True), n)

    def weighted_ballots(self, votes: DataFrame) -> ItemVotes:
        """Build ``ItemVotes`` that weight each rated ``user_id, item_id`` pair by its ``vote`` instead of 1."""
        return self._ballots(self.histories.join(votes, USER_ITEM_KEY))

    def _ballots(self, histories: DataFrame) -> ItemVotes:
        votes = histories.selectExpr("user_id AS voter", "item_id", "vote", "n_items")
        return ItemVotes(votes, self.similarity.index.largest_entry, self._long_history)


def compute_target_connectivity(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Classify each target as ``unknown``, ``isolated`` or ``connected`` and compute its connectivity metrics.

    ``total_cooccurrence`` sums the target's co-occurrence with every other user. Each item contributes its
    weight once per other rater, which avoids generating user pairs.
    """
    pairs = rated_pairs(ratings)
    target_pairs = join_skewed(pairs, targets, "user_id", "left_semi")
    connectivity = summarize(
        join_skewed(
            target_pairs, summarize(pairs, "item_id", holders="count(*)"), "item_id"
        ),
        "user_id",
        n_items="count(*)",
        n_shared_items="count_if(holders > 1)",
        total=f"sum((holders - 1) * {DAMPED_WEIGHT})",
    )
    status = "CASE WHEN n_items IS NULL THEN 'unknown' WHEN n_shared_items = 0 THEN 'isolated' ELSE 'connected' END"
    return targets.join(connectivity, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(n_shared_items, 0) AS n_shared_items",
        f"{status} AS status",
        "coalesce(total, 0D) AS total_cooccurrence",
    )
