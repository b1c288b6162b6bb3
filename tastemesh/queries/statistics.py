"""Statistics and data quality checks for the ratings and the item catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.audits import (
    activity_quantiles,
    estimate_feature_audience,
    audit_input_quality,
)
from tastemesh.operators.content import top_items_per_feature
from tastemesh.operators.popularity import rank_catalogue
from tastemesh.operators.ratings import (
    deduplicate_ratings_with_counts,
    global_mean,
    deduplicate_ratings,
    index_ids,
    rated_pairs,
    relative_ratings,
    user_means,
)
from tastemesh.operators.relational import union_all
from tastemesh.operators.rules import association_rules
from tastemesh.queries.definitions import (
    CLEAN_TABLES_CTE,
    FEATURE_LINES_CTE,
    RATING_LINES_CTE,
    TARGET_LINES_CTE,
)
from tastemesh.sources.deliveries import FEATURES, RATINGS, TARGETS, check_files
from tastemesh.sources.tables import (
    read_features,
    read_ratings,
    read_table,
    read_targets,
)


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings by user and item, returning the highest rating and the original row count."""
    return deduplicate_ratings_with_counts(read_ratings(spark, data_dir))


DEDUPE_RATINGS_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT user_id, item_id, max(rating) AS rating, count(*) AS n_rows FROM clean GROUP BY ALL"""


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of all ratings, including duplicates and out-of-range values."""
    return global_mean(read_ratings(spark, data_dir))


GLOBAL_MEAN_RATING_SQL = f"WITH {CLEAN_TABLES_CTE} SELECT count(*) AS n_ratings, avg(rating) AS mean_rating FROM clean"


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users who have ratings, with a dense index in ascending ID order."""
    return index_ids(read_ratings(spark, data_dir), "user_id")


DISTINCT_USERS_SQL = f"WITH {CLEAN_TABLES_CTE} SELECT user_id, row_number() OVER (ORDER BY user_id) AS position FROM means"


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rated items, with a dense index in ascending ID order."""
    return index_ids(read_ratings(spark, data_dir), "item_id")


DISTINCT_ITEMS_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT item_id, row_number() OVER (ORDER BY item_id) AS position FROM popularity"""


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's item count and mean rating, counting each item once at its highest rating."""
    return user_means(deduplicate_ratings(read_ratings(spark, data_dir)))


USER_MEAN_RATING_SQL = f"WITH {CLEAN_TABLES_CTE} SELECT * FROM means"


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated items by number of rating rows."""
    return rank_catalogue(read_ratings(spark, data_dir))


ITEM_POPULARITY_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       row_number() OVER (ORDER BY count(*) DESC, item_id) AS popularity_rank
FROM clean GROUP BY item_id"""


def user_centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the user's mean from each rating to remove user bias."""
    return relative_ratings(read_ratings(spark, data_dir)).select(
        "user_id", "item_id", "rating", "centered_rating"
    )


USER_CENTERED_RATINGS_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT user_id, item_id, rating, rating - mean_rating AS centered_rating FROM best JOIN means USING (user_id)"""


def top_rated_items_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated items per genre or tag, among items with at least five raters."""
    return top_items_per_feature(
        read_ratings(spark, data_dir), read_features(spark, data_dir)
    )


TOP_RATED_ITEMS_PER_FEATURE_SQL = f"""WITH {CLEAN_TABLES_CTE},
rated AS (SELECT item_id, count(*) AS n_users, sum(rating)::DOUBLE / count(*) AS mean_rating FROM best GROUP BY ALL)
SELECT feature_id, row_number() OVER (PARTITION BY feature_id ORDER BY mean_rating DESC, item_id)::INT AS rank,
       item_id, n_users, mean_rating
FROM links JOIN rated USING (item_id) WHERE n_users >= 5 QUALIFY rank <= 5"""


def liked_item_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from one or two liked items to another, with support >= 5 users and confidence >= 0.5."""
    return association_rules(read_ratings(spark, data_dir))


LIKED_ITEM_RULES_SQL = f"""WITH {CLEAN_TABLES_CTE},
liked AS (SELECT DISTINCT user_id, item_id FROM clean WHERE rating >= 8),
held AS (
    SELECT user_id, [item_id] AS items FROM liked
    UNION ALL
    SELECT user_id, [a.item_id, b.item_id] FROM liked a JOIN liked b USING (user_id) WHERE a.item_id < b.item_id),
antecedents AS (SELECT *, count(*) OVER (PARTITION BY items) AS n_antecedent FROM held QUALIFY n_antecedent >= 5),
rules AS (
    SELECT items, item_id, count(*) AS n_users, count(*) / n_antecedent AS confidence
    FROM antecedents JOIN liked USING (user_id) WHERE NOT list_contains(items, item_id)
    GROUP BY items, item_id, n_antecedent)
SELECT array_to_string(items, ' ') AS antecedent, item_id, n_users, confidence,
       confidence / (n_item / (SELECT count(DISTINCT user_id) FROM liked)) AS lift
FROM rules JOIN (SELECT item_id, count(*) AS n_item FROM liked GROUP BY ALL) USING (item_id)
WHERE n_users >= 5 AND confidence >= 0.5"""


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of data quality metrics for the ratings, item features and target users."""
    ratings = read_table(spark, data_dir, "ratings")
    return audit_input_quality(
        ratings, read_features(spark, data_dir), read_targets(spark, data_dir)
    )


RATINGS_QUALITY_REPORT_SQL = f"""WITH {CLEAN_TABLES_CTE},
pairs AS (SELECT count(*) AS n, count(DISTINCT rating) AS n_values FROM clean GROUP BY user_id, item_id)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM clean) AS n_null_rows,
       (SELECT count(*) FROM clean WHERE rating NOT BETWEEN 1 AND 10) AS n_off_scale,
       (SELECT count(*) FROM pairs) AS n_pairs,
       (SELECT count(*) FROM pairs WHERE n > 1) AS n_repeated_pairs,
       (SELECT count(*) FROM pairs WHERE n_values > 1) AS n_conflicting_pairs,
       (SELECT count(*) FROM popularity ANTI JOIN links USING (item_id)) AS n_items_without_features,
       (SELECT count(DISTINCT item_id) FROM links ANTI JOIN popularity USING (item_id)) AS n_unrated_items,
       (SELECT count(*) FROM targets ANTI JOIN means USING (user_id)) AS n_unknown_targets"""


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input file would fail a strict load, its first bad line, and whether it lacks a header."""
    layouts_by_table = {
        "rating_lines": RATINGS,
        "feature_lines": FEATURES,
        "target_lines": TARGETS,
    }
    return union_all(
        check_files(read_table(spark, data_dir, name), layout)
        for name, layout in layouts_by_table.items()
    )


VALIDATE_INPUT_FILES_SQL = f"""WITH {RATING_LINES_CTE}, {FEATURE_LINES_CTE}, {TARGET_LINES_CTE},
judged AS (
    SELECT 'ratings' AS source, * FROM rating_lines_judged
    UNION ALL SELECT 'features', * FROM feature_lines_judged
    UNION ALL SELECT 'targets', * FROM target_lines_judged)
SELECT source, file_name, count(*) AS n_lines, count(*) FILTER (is_header) AS n_header_lines,
       count(*) FILTER (NOT is_header AND is_good) AS n_valid,
       count(*) FILTER (NOT is_header AND NOT is_good) AS n_malformed,
       min(line_no) FILTER (NOT is_header AND NOT is_good) AS first_bad_line_no,
       n_malformed = 0 AS loadable, bool_or(is_header AND is_good) AS header_missing
FROM judged GROUP BY source, file_name"""


def approx_feature_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's rated items and estimate their distinct raters with a sketch."""
    return estimate_feature_audience(
        read_ratings(spark, data_dir), read_features(spark, data_dir)
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of items per user, users per item, features per item and items per feature."""
    return activity_quantiles(
        rated_pairs(read_ratings(spark, data_dir)), read_features(spark, data_dir)
    )
