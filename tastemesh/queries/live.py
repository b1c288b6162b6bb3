"""Queries that run each streaming job until it has processed all available events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemesh.queries.definitions import (
    CLEAN_TABLES_CTE,
    LATEST_EVENTS_CTE,
    build_top_k_sql,
    build_similarity_ctes,
)
from tastemesh.sources.scratch import new_scratch_path
from tastemesh.sources.tables import read_features, read_ratings, stream_table
from tastemesh.streaming.charts import PopularPool, TrendingItems
from tastemesh.streaming.conversions import ListConversions, union_lists_and_events
from tastemesh.streaming.personal import FeatureProfiles, LiveRecommendations
from tastemesh.streaming.ratings import CurrentRatings, UserMeans

_STREAMED_RATINGS_CTE = """
rated AS (
    SELECT DISTINCT * FROM rating_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
streamed AS (SELECT DISTINCT user_id, item_id FROM rated)"""


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_events")


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current ratings table from the event stream alone, handling late, duplicate and delete events."""
    return CurrentRatings(spark, new_scratch_path(spark, "current-ratings")).catch_up(
        _read_event_stream(spark, data_dir)
    )


STREAM_CURRENT_RATINGS_SQL = (
    f"WITH {LATEST_EVENTS_CTE} SELECT * FROM decided WHERE rating IS NOT NULL"
)


def stream_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's item count, mean rating and liked count as events update the stored ratings."""
    job = UserMeans(
        spark, new_scratch_path(spark, "user-means"), read_ratings(spark, data_dir)
    )
    return job.catch_up(_read_event_stream(spark, data_dir))


STREAM_USER_MEANS_SQL = f"""WITH {CLEAN_TABLES_CTE}, {LATEST_EVENTS_CTE}
SELECT user_id, count(*) AS n_items, avg(rating) AS mean_rating, count(*) FILTER (rating >= 8) AS n_liked
FROM (SELECT user_id, rating FROM best ANTI JOIN decided USING (user_id, item_id)
      UNION ALL SELECT user_id, rating FROM decided WHERE rating IS NOT NULL)
GROUP BY user_id"""


def stream_popular_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 100 most popular items, used to pad short recommendation lists, as events arrive."""
    job = PopularPool(
        spark, new_scratch_path(spark, "popular-pool"), read_ratings(spark, data_dir)
    )
    return job.catch_up(_read_event_stream(spark, data_dir))


STREAM_POPULAR_POOL_SQL = f"""WITH {CLEAN_TABLES_CTE}, {_STREAMED_RATINGS_CTE},
counts AS (
    SELECT item_id, coalesce(n_ratings, 0) AS n_stored, coalesce(n, 0) AS n_new
    FROM popularity FULL JOIN (SELECT item_id, count(*) AS n FROM rated GROUP BY ALL) USING (item_id))
SELECT row_number() OVER (ORDER BY n_stored + n_new DESC, item_id)::INT AS rank, * FROM counts QUALIFY rank <= 100"""


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated items per day, dropping events that arrived more than a day late."""
    return TrendingItems(spark, new_scratch_path(spark, "trending")).catch_up(
        _read_event_stream(spark, data_dir)
    )


STREAM_TRENDING_ITEMS_SQL = f"""WITH {_STREAMED_RATINGS_CTE},
counts AS (
    SELECT make_timestamp(epoch_us(rated_at))::DATE AS day, item_id, count(*) AS n_ratings,
           count(*) FILTER (rating >= 8) AS n_liked
    FROM rated WHERE epoch_us(received_at) - epoch_us(rated_at) <= 86400000000 GROUP BY ALL)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY n_ratings DESC, item_id)::INT AS rank,
       item_id, n_ratings, n_liked
FROM counts QUALIFY rank <= 10"""


def stream_user_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user feature profiles incrementally by joining the event stream to the item features."""
    job = FeatureProfiles(
        spark,
        new_scratch_path(spark, "feature-profiles"),
        read_features(spark, data_dir),
    )
    return job.catch_up(_read_event_stream(spark, data_dir))


STREAM_USER_FEATURE_COUNTS_SQL = f"""WITH {CLEAN_TABLES_CTE}, {_STREAMED_RATINGS_CTE}
SELECT user_id, feature_id, count(*) AS n_items FROM streamed JOIN links USING (item_id) GROUP BY ALL"""


def stream_list_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each served list's first five items were rated, and how many liked, within seven days."""
    lists_and_events = union_lists_and_events(
        stream_table(spark, data_dir, "served_lists"),
        _read_event_stream(spark, data_dir),
    )
    return ListConversions(spark, new_scratch_path(spark, "conversions")).catch_up(
        lists_and_events
    )


STREAM_LIST_CONVERSIONS_SQL = f"""WITH {_STREAMED_RATINGS_CTE},
matches AS (
    SELECT list_id, item_id, rating FROM served_lists JOIN rated USING (user_id)
    WHERE list_contains(item_ids[1:5], item_id)
      AND epoch_us(rated_at) - epoch_us(served_at) BETWEEN 0 AND 168 * 3600000000 - 1)
SELECT list_id, run_name, count(DISTINCT item_id) AS n_rated, count(DISTINCT item_id) FILTER (rating >= 8) AS n_liked
FROM served_lists LEFT JOIN matches USING (list_id) GROUP BY list_id, run_name"""


def stream_live_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's top five recommendations from their new ratings, using precomputed item neighbors."""
    job = LiveRecommendations(
        spark, new_scratch_path(spark, "live-lists"), read_ratings(spark, data_dir)
    )
    return job.catch_up(_read_event_stream(spark, data_dir))


STREAM_LIVE_TOP5_SQL = f"""WITH {CLEAN_TABLES_CTE}, {_STREAMED_RATINGS_CTE}, {build_similarity_ctes("clean", "item_id", "popularity", 20)},
scores AS (
    SELECT * FROM (
        SELECT user_id, neighbor_id AS item_id, sum(similarity) AS score
        FROM streamed JOIN neighbors USING (item_id) GROUP BY user_id, neighbor_id)
    ANTI JOIN best USING (user_id, item_id) ANTI JOIN streamed USING (user_id, item_id))
SELECT user_id, rank, item_id, score FROM ({build_top_k_sql("scores", "user_id", "score", "item_id", 5)})"""
