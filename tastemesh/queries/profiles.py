"""User, item and feature profile queries, with each key's members collected into one row or paginated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators import profiles
from tastemesh.operators.ratings import (
    deduplicate_ratings,
    rated_pairs,
    relative_ratings,
)
from tastemesh.queries.definitions import CLEAN_TABLES_CTE, build_top_k_sql
from tastemesh.sources.tables import read_features, read_ratings

PAGE_SIZE = 1000


def _build_members_by_mean_sql(key: str, member_col: str, comparison: str) -> str:
    return f"""WITH {CLEAN_TABLES_CTE}
SELECT {key}, coalesce(list_sort(list(DISTINCT {member_col}) FILTER (rating {comparison} mean_rating)), []) AS {member_col}s
FROM clean JOIN means USING (user_id) GROUP BY {key}"""


def user_rating_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated items, sorted by ID, with the highest rating given to each."""
    return profiles.user_rating_maps(deduplicate_ratings(read_ratings(spark, data_dir)))


USER_RATING_MAP_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, list(rating ORDER BY item_id) AS item_ratings
FROM best GROUP BY user_id"""


def item_rating_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raters, sorted by ID, with the highest rating from each."""
    return profiles.item_rating_maps(deduplicate_ratings(read_ratings(spark, data_dir)))


ITEM_RATING_MAP_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT item_id, list(user_id ORDER BY user_id) AS user_ids, list(rating ORDER BY user_id) AS user_ratings
FROM best GROUP BY item_id"""


def item_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of each item, including unrated items."""
    feature_sets = profiles.features_by_item(read_features(spark, data_dir))
    return feature_sets.selectExpr("*", "bigint(size(feature_ids)) AS n_features")


ITEM_FEATURE_SETS_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT item_id, list(feature_id ORDER BY feature_id) AS feature_ids, count(*) AS n_features
FROM links GROUP BY item_id"""


def feature_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that have each feature."""
    item_sets = profiles.items_by_feature(read_features(spark, data_dir))
    return item_sets.selectExpr("*", "bigint(size(item_ids)) AS n_items")


FEATURE_ITEM_SETS_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT feature_id, list(item_id ORDER BY item_id) AS item_ids, count(*) AS n_items FROM links GROUP BY feature_id"""


def user_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's rated items per feature."""
    return profiles.user_feature_profiles(
        rated_pairs(read_ratings(spark, data_dir)), read_features(spark, data_dir)
    )


USER_FEATURE_COUNTS_SQL = f"""WITH {CLEAN_TABLES_CTE},
counts AS (SELECT user_id, feature_id, count(*) AS n FROM best JOIN links USING (item_id) GROUP BY ALL),
gathered AS (
    SELECT user_id, list(feature_id ORDER BY feature_id) AS ids, list(n ORDER BY feature_id) AS ns
    FROM counts GROUP BY user_id)
SELECT user_id, coalesce(ids, []) AS feature_ids, coalesce(ns, []) AS item_counts
FROM means LEFT JOIN gathered USING (user_id)"""


def user_positive_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that each user rated at or above their own mean."""
    return profiles.items_by_user(
        relative_ratings(read_ratings(spark, data_dir)), "is_positive"
    )


USER_POSITIVE_ITEMS_SQL = _build_members_by_mean_sql("user_id", "item_id", ">=")


def user_negative_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that each user rated below their own mean; the array may be empty."""
    return profiles.items_by_user(
        relative_ratings(read_ratings(spark, data_dir)), "is_negative"
    )


USER_NEGATIVE_ITEMS_SQL = _build_members_by_mean_sql("user_id", "item_id", "<")


def item_positive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who rated each item at or above their own mean."""
    return profiles.users_by_item(
        relative_ratings(read_ratings(spark, data_dir)), "is_positive"
    )


ITEM_POSITIVE_USERS_SQL = _build_members_by_mean_sql("item_id", "user_id", ">=")


def item_negative_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who rated each item below their own mean."""
    return profiles.users_by_item(
        relative_ratings(read_ratings(spark, data_dir)), "is_negative"
    )


ITEM_NEGATIVE_USERS_SQL = _build_members_by_mean_sql("item_id", "user_id", "<")


def user_favorite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five features by the margin of positive over negative items."""
    return profiles.favorite_features(
        relative_ratings(read_ratings(spark, data_dir)), read_features(spark, data_dir)
    )


USER_FAVORITE_FEATURES_SQL = f"""WITH {CLEAN_TABLES_CTE},
balance AS (
    SELECT user_id, feature_id, count(*) FILTER (rating >= mean_rating) AS n_positive,
           count(*) FILTER (rating < mean_rating) AS n_negative
    FROM best JOIN means USING (user_id) JOIN links USING (item_id) GROUP BY ALL HAVING n_positive > n_negative)
SELECT user_id, rank, feature_id, n_positive, n_negative
FROM ({build_top_k_sql("balance", "user_id", "n_positive - n_negative", "feature_id", 5)})"""


def _build_pagination_sql(base_sql: str, key: str, *array_cols: str) -> str:
    slice_exprs = ", ".join(
        f"{name}[{PAGE_SIZE} * (page - 1) + 1 : {PAGE_SIZE} * page] AS {name}"
        for name in array_cols
    )
    return f"""SELECT {key}, page::INT AS page, n_pages, {slice_exprs}
FROM (SELECT *, greatest(1, ceil(len({array_cols[0]}) / {PAGE_SIZE}))::INT AS n_pages FROM ({base_sql})),
     range(1, n_pages + 1) AS pages(page)"""


def item_rating_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raters and ratings in pages of 1,000, to bound the row size for popular items."""
    return profiles.item_rating_maps(
        deduplicate_ratings(read_ratings(spark, data_dir)), PAGE_SIZE
    )


ITEM_RATING_PAGES_SQL = _build_pagination_sql(
    ITEM_RATING_MAP_SQL, "item_id", "user_ids", "user_ratings"
)


def feature_item_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's items in pages of 1,000."""
    return profiles.items_by_feature(read_features(spark, data_dir), PAGE_SIZE)


FEATURE_ITEM_PAGES_SQL = _build_pagination_sql(
    FEATURE_ITEM_SETS_SQL, "feature_id", "item_ids"
)


def item_positive_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who rated each item at or above their own mean, in pages of 1,000 (one empty page if none)."""
    return profiles.users_by_item(
        relative_ratings(read_ratings(spark, data_dir)), "is_positive", PAGE_SIZE
    )


ITEM_POSITIVE_USER_PAGES_SQL = _build_pagination_sql(
    ITEM_POSITIVE_USERS_SQL, "item_id", "user_ids"
)


def item_negative_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who rated each item below their own mean, in pages of 1,000 (one empty page if none)."""
    return profiles.users_by_item(
        relative_ratings(read_ratings(spark, data_dir)), "is_negative", PAGE_SIZE
    )


ITEM_NEGATIVE_USER_PAGES_SQL = _build_pagination_sql(
    ITEM_NEGATIVE_USERS_SQL, "item_id", "user_ids"
)
