"""Cleaning, deduplication and summary statistics for ratings.

``ratings`` always means non-null ``user_id, item_id, rating`` rows, possibly with duplicates.
``unique_ratings`` has the same schema with one row per user and item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemesh.functions.scores import MIN_LIKED_RATING, MAX_RATING, MIN_RATING
from tastemesh.operators.relational import join_skewed, number_rows, summarize

USER_ITEM_KEY = ["user_id", "item_id"]


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs."""
    return ratings.select(*USER_ITEM_KEY).distinct()


def liked_pairs(ratings: DataFrame, min_rating: int = MIN_LIKED_RATING) -> DataFrame:
    """Return the distinct user-item pairs with any rating of ``min_rating`` or higher."""
    return rated_pairs(ratings.filter(f"rating >= {min_rating}"))


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the highest rating per user-item pair, so the result is independent of row order."""
    return summarize(ratings, USER_ITEM_KEY, rating="max(rating)")


def deduplicate_ratings_with_counts(ratings: DataFrame) -> DataFrame:
    """Like ``deduplicate_ratings``, but add ``n_rows``, the number of input rows per pair."""
    return summarize(ratings, USER_ITEM_KEY, rating="max(rating)", n_rows="count(*)")


def clean_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and an in-range rating, then apply ``deduplicate_ratings``."""
    is_valid = f"user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN {MIN_RATING} AND {MAX_RATING}"
    return deduplicate_ratings(raw_ratings.filter(is_valid))


def global_mean(ratings: DataFrame) -> DataFrame:
    """Return one row with ``n_ratings`` and ``mean_rating``, including duplicates."""
    return summarize(ratings, n_ratings="count(*)", mean_rating="avg(rating)")


def index_ids(df: DataFrame, column: str) -> DataFrame:
    """Assign each distinct value of ``column`` a 1-based ``position`` in ascending order."""
    return number_rows(df.select(column).distinct(), [column], "position")


def user_means(unique_ratings: DataFrame) -> DataFrame:
    """Return ``n_items`` and ``mean_rating`` per user."""
    return summarize(
        unique_ratings, "user_id", n_items="count(*)", mean_rating="avg(rating)"
    )


def item_means(unique_ratings: DataFrame) -> DataFrame:
    """Return ``n_users`` and ``mean_rating`` per item."""
    return summarize(
        unique_ratings, "item_id", n_users="count(*)", mean_rating="avg(rating)"
    )


def relative_ratings(ratings: DataFrame) -> DataFrame:
    """Center each pair's highest ``rating`` on the user's ``mean_rating`` over distinct items.

    ``centered_rating`` is the difference. ``is_positive`` is true if any of the pair's ratings is at or
    above the mean and ``is_negative`` if any is below it, so a re-rated pair can be both.
    """
    rating_bounds = summarize(
        ratings, USER_ITEM_KEY, rating="max(rating)", lowest="min(rating)"
    )
    return join_skewed(rating_bounds, user_means(rating_bounds), "user_id").selectExpr(
        *USER_ITEM_KEY,
        "rating",
        "mean_rating",
        "rating - mean_rating AS centered_rating",
        "rating >= mean_rating AS is_positive",
        "lowest < mean_rating AS is_negative",
    )
