"""Recommendation lists as arrays: build them with any recommender and combine logged lists."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tastemesh.operators.item_cf import N_ITEM_NEIGHBORS, recommend_by_items
from tastemesh.operators.popularity import fill_lists, recommend_popular
from tastemesh.operators.ratings import USER_ITEM_KEY, rated_pairs
from tastemesh.operators.relational import summarize, top_row
from tastemesh.operators.user_cf import N_NEIGHBORS, UserCF
from tastemesh.operators.voting import LIST_LENGTH, best_scored

Recommender = Callable[[DataFrame, DataFrame], DataFrame]
"""Maps ``ratings`` and distinct ``targets`` to the top ``user_id, rank, item_id`` rows per target."""


@dataclass(frozen=True)
class UserBasedRecommender:
    """Recommends items rated by the ``k`` most similar users."""

    k: int = N_NEIGHBORS
    n: int = LIST_LENGTH

    def __call__(self, ratings: DataFrame, targets: DataFrame) -> DataFrame:
        return UserCF(ratings, self.k).recommend(targets, self.n)


@dataclass(frozen=True)
class ItemBasedRecommender:
    """Recommends from the ``k`` nearest neighbors of each item that the user rated."""

    k: int = N_ITEM_NEIGHBORS
    n: int = LIST_LENGTH

    def __call__(self, ratings: DataFrame, targets: DataFrame) -> DataFrame:
        return recommend_by_items(ratings, targets, self.n, self.k)


@dataclass(frozen=True)
class PopularityRecommender:
    """Recommends the most rated items that the user has not rated."""

    n: int = LIST_LENGTH

    def __call__(self, ratings: DataFrame, targets: DataFrame) -> DataFrame:
        return recommend_popular(ratings, targets, self.n)


def collect_ranked_lists(recommendations: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``user_id, item_ids`` in rank order for the distinct ``users``; users without rows get an empty array."""
    lists = summarize(
        recommendations,
        "user_id",
        item_ids="sort_array(collect_list(struct(rank, item_id))).item_id",
    )
    return users.join(lists, "user_id", "left").selectExpr(
        "user_id", "coalesce(item_ids, array()) AS item_ids"
    )


def with_backfill(
    recommendations: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Return ``n`` rows of ``user_id, rank, item_id, score, is_backfill`` per user; backfills have a null score."""
    scored = summarize(
        recommendations,
        "user_id",
        scored="sort_array(collect_list(struct(rank, item_id, score)))",
    )
    lists = users.join(scored, "user_id", "left").selectExpr(
        "user_id", "scored.item_id AS item_ids", "scored.score"
    )
    exploded = fill_lists(lists, ratings, n=n).selectExpr(
        "*", "posexplode(filled_ids) AS (offset, item_id)"
    )
    return exploded.selectExpr(
        "user_id",
        "offset + 1 AS rank",
        "item_id",
        "get(score, offset) AS score",
        "get(item_ids, offset) IS NULL AS is_backfill",
    )


def explode_lists(lists: DataFrame, max_items: int | None = None) -> DataFrame:
    """Explode ``item_ids``, optionally truncated to ``max_items``, into rows with a 1-based ``position``."""
    other_columns = [name for name in lists.columns if name != "item_ids"]
    items_expr = "item_ids" if max_items is None else f"slice(item_ids, 1, {max_items})"
    exploded = lists.selectExpr(
        *other_columns, f"posexplode({items_expr}) AS (offset, item_id)"
    )
    return exploded.selectExpr(*other_columns, "offset + 1 AS position", "item_id")


def get_latest_lists(served_lists: DataFrame) -> DataFrame:
    """Return the latest list per run and user as ``run_name, user_id, item_ids``; a failed list is empty."""
    latest = top_row(
        served_lists, ["run_name", "user_id"], "served_at DESC, list_id DESC"
    )
    return latest.selectExpr(
        "run_name", "user_id", "coalesce(item_ids, array()) AS item_ids"
    )


def fuse_lists(lists: DataFrame, ratings: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Combine each user's lists, one per run, with reciprocal rank fusion, excluding already rated items.

    Each list that contains an item adds ``1 / position`` to its score, using the item's first occurrence.
    """
    min_positions = summarize(
        explode_lists(lists), [*USER_ITEM_KEY, "run_name"], position="min(position)"
    )
    scores = summarize(
        min_positions, USER_ITEM_KEY, n_runs="count(*)", score="sum(1D / position)"
    )
    return best_scored(
        scores.join(rated_pairs(ratings), USER_ITEM_KEY, "left_anti"), n, "n_runs"
    )
