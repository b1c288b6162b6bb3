"""Tests for looking up the neighbours who rated an item, using synthetic ratings."""

from __future__ import annotations
from tastemesh.operators.diversity import DiverseRecommender
from tests.support import assert_rows, create_table_df, write_tables


def write_tables_with_popular_item(data_dir) -> str:
    """Write tables in which item 999 has more raters than a user has neighbours, and all other items have fewer."""
    histories = {
        user: [user % 41, 50 + user % 29, *[999] * (user % 8 > 0)]
        for user in range(320)
    }
    ratings = [
        (user, item, 1 + (user + item) % 10)
        for user, items in histories.items()
        for item in items
    ]
    query_pairs = [
        (user, item) for user in (0, 1, 8, 700) for item in (999, 1, 58, 12345)
    ]
    events = [
        (event_id, *pair, 5, None, None) for event_id, pair in enumerate(query_pairs)
    ]
    return write_tables(
        data_dir, ratings=ratings, rating_events=events, target_users=[(0,), (1,), (8,)]
    )


def test_diverse_recommender_does_not_explode_neighbors(spark, monkeypatch):
    monkeypatch.delattr("tastemesh.operators.voting.pack_runs")
    ratings_df = create_table_df(spark, "ratings", [(1, 10, 5), (2, 10, 5), (2, 20, 5)])
    result_df = DiverseRecommender(n=1)(
        ratings_df,
        create_table_df(spark, "target_users", [(1,)]),
        create_table_df(spark, "item_features", [(20, 7)]),
    )
    assert_rows(result_df.drop("score"), [(1, 1, 20)])
