"""Test streaming jobs against their reference SQL, with out-of-order input over three runs and a mid-batch failure."""

from __future__ import annotations

import os

import pytest

from tastemesh.queries import live
from tastemesh.sources.deliveries import HiddenFile, stream_text
from tastemesh.sources.tables import read_features, read_ratings, stream_table
from tastemesh.streaming.charts import PopularPool, TrendingItems
from tastemesh.streaming.conversions import ListConversions, union_lists_and_events
from tastemesh.streaming.personal import FeatureProfiles, LiveRecommendations
from tastemesh.streaming.ratings import CurrentRatings, RatingFileLoader, UserMeans
from tests.odd_tables import DAY, START, make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    settings,
    write_files,
    write_rows,
)


@pytest.fixture
def replay(spark, tmp_path, stopped_before):
    """Run a new job instance on each third of the rows; the second run fails at ``fail_at_table`` and is retried."""
    tables = make_edge_case_tables()

    def build_input_stream(with_lists: bool):
        events = stream_table(spark, str(tmp_path), "rating_events")
        return (
            union_lists_and_events(
                stream_table(spark, str(tmp_path), "served_lists"), events
            )
            if with_lists
            else events
        )

    def run(job_cls, *args, fail_at_table: str, with_lists: bool = False, **kwargs):
        def run_job():
            job = job_cls(spark, str(tmp_path / "output"), *args, **kwargs)
            job.catch_up(build_input_stream(with_lists))
            return job

        for batch in range(3):
            for name in ("rating_events", "served_lists"):
                (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
                write_rows(
                    tmp_path / f"{name}.parquet" / f"{batch}.parquet",
                    name,
                    tables[name][batch::3],
                )
            if batch == 1:
                with stopped_before(f"{fail_at_table}/000000000002.changes"):
                    run_job()
            job = run_job()
        return job

    return run


def test_current_ratings(replay, odd_dir):
    job = replay(CurrentRatings, fail_at_table="ratings")
    assert_matches_sql(job.read(), live.STREAM_CURRENT_RATINGS_SQL, odd_dir)
    quarantine_sql = "SELECT DISTINCT * FROM rating_events WHERE user_id IS NULL OR item_id IS NULL OR rated_at IS NULL"
    assert_matches_sql(job.ratings.quarantine.read(), quarantine_sql, odd_dir)


def test_user_means(spark, replay, odd_dir):
    job = replay(UserMeans, read_ratings(spark, odd_dir), fail_at_table="users")
    assert_matches_sql(job.read(), live.STREAM_USER_MEANS_SQL, odd_dir)


def test_popular_pool(spark, replay, odd_dir):
    job = replay(
        PopularPool, read_ratings(spark, odd_dir), size=8, fail_at_table="pool"
    )
    assert_matches_sql(
        job.read(), f"FROM ({live.STREAM_POPULAR_POOL_SQL}) WHERE rank <= 8", odd_dir
    )


def test_trending_items_use_utc_days_regardless_of_session_time_zone(
    spark, replay, odd_dir
):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        job = replay(TrendingItems, size=3, fail_at_table="charts")
    assert_matches_sql(
        job.read(), f"FROM ({live.STREAM_TRENDING_ITEMS_SQL}) WHERE rank <= 3", odd_dir
    )
    late_predicate = (
        "COLUMNS(*) IS NOT NULL AND received_at > rated_at + INTERVAL 24 HOUR"
    )
    assert_matches_sql(
        job.late_events.read(),
        f"SELECT DISTINCT * FROM rating_events WHERE {late_predicate}",
        odd_dir,
    )


def test_feature_profiles(spark, replay, odd_dir):
    job = replay(
        FeatureProfiles, read_features(spark, odd_dir), fail_at_table="profiles"
    )
    assert_matches_sql(job.read(), live.STREAM_USER_FEATURE_COUNTS_SQL, odd_dir)


def test_live_recommendations(spark, replay, odd_dir):
    job = replay(
        LiveRecommendations, read_ratings(spark, odd_dir), fail_at_table="lists"
    )
    assert_matches_sql(job.read(), live.STREAM_LIVE_TOP5_SQL, odd_dir)


def test_list_conversions(replay, odd_dir):
    job = replay(ListConversions, fail_at_table="outcomes", with_lists=True)
    assert_matches_sql(job.read(), live.STREAM_LIST_CONVERSIONS_SQL, odd_dir)


def test_deduplicates_redelivered_events_when_horizon_is_set(spark, tmp_path):
    first = (1, 1, 5, 9, START, START)
    later = (2, 1, 6, 1, START + 9 * DAY, START + 9 * DAY)
    (tmp_path / "rating_events.parquet").mkdir()
    job = TrendingItems(spark, str(tmp_path / "output"), horizon="2 days")
    for batch, events in enumerate([[first, first, later], [first, later]]):
        write_rows(
            tmp_path / "rating_events.parquet" / f"{batch}.parquet",
            "rating_events",
            events,
        )
        trending_df = job.catch_up(stream_table(spark, str(tmp_path), "rating_events"))
        assert_rows(trending_df.select("item_id", "n_ratings"), [(5, 1), (6, 1)])


def test_merges_each_landed_file_exactly_once(spark, tmp_path, stopped_before):
    def ingest_files(files: dict[str, str]) -> RatingFileLoader:
        landing_dir = write_files(tmp_path / "landing", files)
        job = RatingFileLoader(spark, str(tmp_path / "output"), landing_dir)
        job.catch_up(stream_text(spark, landing_dir))
        return job

    # The malformed lines are synthetic.
    ingest_files(
        {"a.csv": "h\n1,1,4\n1,1,6\nh\nbad\n", "b.csv": "1,1,9\n1,1,5\n2,2,2\n"}
    )
    with stopped_before("ratings/000000000002.changes"):
        ingest_files({"later/c.csv": "h\n1,1,3\n2,2,8\n1;1;1\n"})
    write_files(tmp_path / "landing", {"old.csv": "h\n3,3,3\n"})
    os.utime(tmp_path / "landing" / "old.csv", (1, 1))
    job = ingest_files({})
    assert_rows(job.read(), [(1, 1, 6, 4, 3), (2, 2, 8, 2, 2), (3, 3, 3, 1, 1)])
    assert_rows(job.quarantined(), [("a.csv", "bad"), ("later/c.csv", "1;1;1")])
    with pytest.raises(HiddenFile, match="_b.csv"):
        ingest_files({"_b.csv": "h\n4,4,4\n"})
