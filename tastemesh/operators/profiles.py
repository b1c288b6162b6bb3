"""Profiles of users, items and features: each key's values collected into sorted arrays.

These arrays are export views; no other operator depends on them. A popular item can have too many
raters for a single row, so every profile takes a ``page_size``. When set, each key's values are sorted
ascending and paginated into rows of that size, each with a 1-based ``page`` and the key's ``n_pages``,
which spreads a hot key across many tasks. Otherwise, each key has one row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.operators.relational import (
    join_skewed,
    salt_bucket_count,
    number_rows_by_key,
    summarize,
    top_k,
)

EXPORT_PAGE_SIZE = 10_000


def collect_sorted_arrays(
    df: DataFrame,
    key: str,
    array_names: Mapping[str, str],
    page_size: int | None = None,
    keep: str = "true",
) -> DataFrame:
    """Collect one array per key for each ``column: array name`` in ``array_names``, sorted by the first column.

    Only rows matching the SQL predicate ``keep`` are collected; keys with no matching rows get empty arrays.
    """
    struct_expr = f"struct({', '.join(array_names)})"
    columns = [
        f"coalesce(members.{column}, array()) AS {name}"
        for column, name in array_names.items()
    ]
    if page_size is None:
        grouped = summarize(
            df,
            key,
            members=f"sort_array(collect_list(if({keep}, {struct_expr}, NULL)))",
        )
        return grouped.selectExpr(key, *columns)
    numbered = number_rows_by_key(
        df.filter(keep).select(key, *array_names), key, list(array_names)
    ).selectExpr(
        "*",
        f"int({salt_bucket_count('place', page_size)}) AS page",
        f"int({salt_bucket_count('n_places', page_size)}) AS n_pages",
    )
    pages = summarize(
        numbered,
        [key, "page", "n_pages"],
        members=f"sort_array(collect_list({struct_expr}))",
    )
    if keep != "true":
        empty = (
            summarize(df, key, n=f"count_if({keep})")
            .filter("n = 0")
            .selectExpr(key, "1 AS page", "1 AS n_pages")
        )
        pages = pages.unionByName(empty, allowMissingColumns=True)
    return pages.selectExpr(key, "page", "n_pages", *columns)


def user_rating_maps(
    unique_ratings: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Collect each user's ratings as ``user_id, item_ids, item_ratings``."""
    return collect_sorted_arrays(
        unique_ratings,
        "user_id",
        {"item_id": "item_ids", "rating": "item_ratings"},
        page_size,
    )


def item_rating_maps(
    unique_ratings: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Collect each item's ratings as ``item_id, user_ids, user_ratings``."""
    return collect_sorted_arrays(
        unique_ratings,
        "item_id",
        {"user_id": "user_ids", "rating": "user_ratings"},
        page_size,
    )


def user_centered_maps(relative: DataFrame, page_size: int | None = None) -> DataFrame:
    """Collect ``user_id, item_ids, centered_ratings`` from ``relative_ratings``."""
    return collect_sorted_arrays(
        relative,
        "user_id",
        {"item_id": "item_ids", "centered_rating": "centered_ratings"},
        page_size,
    )


def items_by_user(
    relative: DataFrame, keep: str, page_size: int | None = None
) -> DataFrame:
    """Collect ``user_id, item_ids`` from ``relative_ratings``; ``keep`` is ``is_positive`` or ``is_negative``."""
    return collect_sorted_arrays(
        relative, "user_id", {"item_id": "item_ids"}, page_size, keep
    )


def users_by_item(
    relative: DataFrame, keep: str, page_size: int | None = None
) -> DataFrame:
    """Collect ``item_id, user_ids`` from ``relative_ratings``; ``keep`` is ``is_positive`` or ``is_negative``."""
    return collect_sorted_arrays(
        relative, "item_id", {"user_id": "user_ids"}, page_size, keep
    )


def features_by_item(features: DataFrame, page_size: int | None = None) -> DataFrame:
    """Collect each item's features as ``item_id, feature_ids``."""
    return collect_sorted_arrays(
        features, "item_id", {"feature_id": "feature_ids"}, page_size
    )


def items_by_feature(features: DataFrame, page_size: int | None = None) -> DataFrame:
    """Collect each feature's items as ``feature_id, item_ids``."""
    return collect_sorted_arrays(
        features, "feature_id", {"item_id": "item_ids"}, page_size
    )


def feature_counts(
    pairs: DataFrame, features: DataFrame, how: str = "inner"
) -> DataFrame:
    """Count each user's distinct items per feature as ``user_id, feature_id, n_items``.

    With ``how="left"``, items without features are counted under a null feature.
    """
    user_features = join_skewed(pairs, features, "item_id", how)
    return summarize(user_features, ["user_id", "feature_id"], n_items="count(*)")


def user_feature_profiles(
    pairs: DataFrame, features: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Collect ``user_id, feature_ids, item_counts``; the arrays are empty if none of a user's items has features."""
    array_names = {"feature_id": "feature_ids", "n_items": "item_counts"}
    return collect_sorted_arrays(
        feature_counts(pairs, features, "left"),
        "user_id",
        array_names,
        page_size,
        "feature_id IS NOT NULL",
    )


def favorite_features(
    relative: DataFrame, features: DataFrame, n: int = 5
) -> DataFrame:
    """Return each user's top ``n`` net-positive features, ranked by positive minus negative item count.

    Each item counts as either positive or negative, based on its highest rating.
    """
    counts = summarize(
        join_skewed(
            relative.select(*USER_ITEM_KEY, "is_positive"), features, "item_id"
        ),
        ["user_id", "feature_id"],
        n_positive="count_if(is_positive)",
        n_negative="count_if(NOT is_positive)",
    )
    ranked = top_k(
        counts.filter("n_positive > n_negative"),
        "user_id",
        "n_positive - n_negative DESC, feature_id",
        n,
    )
    return ranked.select("user_id", "rank", "feature_id", "n_positive", "n_negative")
