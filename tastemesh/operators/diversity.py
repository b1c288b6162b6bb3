"""Diversity reranking that keeps similar items from dominating a recommendation list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tastemesh.functions.scores import order_by_score_desc, rank_key
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.operators.relational import (
    join_skewed,
    intersect_set_pairs,
    summarize,
    top_row,
    union_all,
)
from tastemesh.operators.user_cf import N_NEIGHBORS, UserCF
from tastemesh.operators.voting import LIST_LENGTH
from tastemesh.sources.scratch import IterationState, materialize


def rerank_for_diversity(
    candidates: DataFrame, features: DataFrame, n: int
) -> DataFrame:
    """Greedily select up to ``n`` of each user's scored ``candidates``, returning ``user_id, rank, item_id, score``.

    A candidate's score is discounted by its highest Jaccard feature similarity to any previously
    selected item. The returned score is the discounted one.
    """
    features = materialize(
        join_skewed(
            features, summarize(features, "item_id", n_own="count(*)"), "item_id"
        )
    )
    selected_features = features.selectExpr(
        "item_id AS pick_id", "feature_id", "n_own AS n_picked"
    )
    pair_key = ("item_id", "pick_id")
    state = IterationState(features.sparkSession)
    selections = []
    remaining = candidates.selectExpr(*USER_ITEM_KEY, "score AS full_score", "score")
    for rank in range(1, n + 1):
        remaining = state.store(remaining)
        top_candidates = top_row(
            remaining, "user_id", order_by_score_desc("score", "item_id")
        )
        selections.append(
            materialize(
                top_candidates.selectExpr(
                    "user_id", f"{rank} AS rank", "item_id", "score"
                )
            )
        )
        remaining = join_skewed(
            remaining,
            selections[-1].selectExpr("user_id", "item_id AS pick_id"),
            "user_id",
        )
        remaining = remaining.filter("item_id != pick_id")
        shared_features = intersect_set_pairs(
            remaining.select(*pair_key).distinct(),
            features,
            selected_features,
            pair_key,
            "feature_id",
        )
        similarities = summarize(
            shared_features,
            pair_key,
            overlap="count(*) / (max(n_own + n_picked) - count(*))",
        )
        remaining = join_skewed(remaining, similarities, pair_key, "left")
        remaining = remaining.selectExpr(
            *USER_ITEM_KEY,
            "full_score",
            "least(score, full_score * (1 - overlap)) AS score",
        )
    return union_all(selections)


@dataclass(frozen=True)
class DiverseRecommender:
    """Recommends from all items rated by the ``k`` most similar users, using ``rerank_for_diversity``.

    Reranking only lowers scores, so selections from the top ``shortlist`` candidates are final if each
    outranks the best excluded candidate. Only users who fail this check are reranked over all their candidates.
    """

    k: int = N_NEIGHBORS
    n: int = LIST_LENGTH
    shortlist: int = 50

    def __call__(
        self, ratings: DataFrame, targets: DataFrame, features: DataFrame
    ) -> DataFrame:
        model = UserCF(ratings, self.k)
        shortlist_size = max(self.shortlist, self.n)
        neighbors = materialize(model.neighbors(targets, packed=True))
        top_candidates = materialize(model.best_items(neighbors, shortlist_size + 1))
        reranked = rerank_for_diversity(
            top_candidates.filter(f"rank <= {shortlist_size}"), features, self.n
        )
        best_excluded = top_candidates.filter(f"rank > {shortlist_size}").selectExpr(
            "user_id", "item_id AS next_id", "score AS next_score"
        )
        may_be_outranked = (
            f"{rank_key('score')} < {rank_key('next_score')} + int(item_id > next_id)"
        )
        fallback_users = materialize(
            reranked.join(best_excluded, "user_id")
            .filter(may_be_outranked)
            .select("user_id")
            .distinct()
        )
        if fallback_users.isEmpty():
            return reranked
        recomputed = rerank_for_diversity(
            model.candidates(neighbors.join(fallback_users, "user_id", "left_semi")),
            features,
            self.n,
        )
        return reranked.join(fallback_users, "user_id", "left_anti").unionByName(
            recomputed
        )
