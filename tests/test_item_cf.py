"""Tests for item-based collaborative filtering on synthetic ratings where highly active users rate popular items."""

from __future__ import annotations

from tastemesh.operators import item_cf
from tastemesh.queries import live
from tests.support import assert_matches_sql, assert_rows, create_table_df

POPULAR_ITEM_ID = 9999


def test_live_recommendations_do_not_explode_votes_into_rows(
    spark, odd_dir, monkeypatch
):
    monkeypatch.delattr(item_cf, "best_scored")
    assert_matches_sql(
        live.stream_live_top5(spark, odd_dir), live.STREAM_LIVE_TOP5_SQL, odd_dir
    )


def test_history_exceeding_block_limit_is_fully_scored(spark, monkeypatch):
    monkeypatch.setattr(item_cf, "MOST_TERMS", 10)
    histories_df = create_table_df(
        spark,
        "ratings",
        [(1, 1, 5), (2, 1, 5), (1, 2, 5), (2, 2, 5), (2, 3, 5), (2, 8, 5), (3, 8, 5)],
    )
    rows = [(1, 2, 9), (2, 4, 2), (3, 5, 7), (1, 4, 1), (2, 3, 3), (3, 6, 1)]
    similarities_df = (
        create_table_df(spark, "ratings", rows)
        .toDF("item_id", "neighbor_id", "n")
        .selectExpr("*", "n / 10 AS similarity")
    )
    result_df = item_cf.score_histories(
        histories_df, similarities_df, histories_df, n=2, k=2
    )
    assert_rows(
        result_df, [(1, 1, 3, 0.3), (1, 2, 4, 0.3), (2, 1, 5, 0.7), (2, 2, 4, 0.3)]
    )
