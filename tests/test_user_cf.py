from __future__ import annotations

import pytest

from tastemesh.operators.lists import with_backfill
from tastemesh.operators.overlap import TuningConfig
from tastemesh.operators.user_cf import UserCF
from tastemesh.sources.tables import read_ratings
from tests.support import assert_rows, create_table_df

# Item 10 has three raters, 20 and 30 have two, and the rest have one.
HISTORIES = {1: [10, 20], 2: [10, 20, 30], 3: [10, 40], 4: [30], 5: [50]}


@pytest.fixture(scope="module")
def ratings(spark):
    return create_table_df(
        spark,
        "ratings",
        [(user, item, user) for user, items in HISTORIES.items() for item in items],
    )


@pytest.fixture(scope="module")
def model(ratings) -> UserCF:
    return UserCF(ratings)


def test_similarity_downweights_popular_items_and_normalizes_by_history_length(model):
    expected = [
        (1, 2, 2, 1.631587, 0.666093),
        (1, 3, 1, 0.721348, 0.360674),
        (2, 3, 1, 0.721348, 0.294489),
        (2, 4, 1, 0.910239, 0.525527),
    ]
    assert_rows(model.similarity.pairs_from(0.0), expected, tolerance=1e-6)


def test_score_sums_similarities_of_neighbors_who_rated_item(spark, model):
    result_df = model.recommend(
        create_table_df(spark, "target_users", [(3,), (5,), (6,)])
    )
    assert_rows(
        result_df,
        [(3, 1, 20, 0.360674 + 0.294489), (3, 2, 30, 0.294489)],
        tolerance=1e-6,
    )


def test_neighbor_without_unseen_items_counts_toward_top_k(model):
    result_df = model.best_items(model.neighbors().filter("rank = 1")).select(
        "user_id", "rank", "item_id"
    )
    assert_rows(result_df, [(1, 1, 30), (3, 1, 20), (4, 1, 10), (4, 2, 20)])


def test_backfill_returns_five_items_per_target_regardless_of_partitioning(
    spark, model, ratings
):
    targets_df = create_table_df(spark, "target_users", [(3,), (5,), (6,)])
    rows = with_backfill(model.recommend(targets_df), targets_df, ratings).collect()
    expected = [
        (user, rank, user != 3 or rank > 2)
        for user in (3, 5, 6)
        for rank in range(1, 6)
    ]
    assert_rows([(row.user_id, row.rank, row.is_backfill) for row in rows], expected)
    assert {row.item_id for row in rows} <= {10, 20, 30, 40, 50}
    assert_rows(
        with_backfill(
            model.recommend(targets_df),
            targets_df.repartition(3),
            ratings.repartition(5),
        ),
        rows,
    )


@pytest.fixture(scope="module", params=[1, 11])
def strict_model(request, spark, odd_dir) -> UserCF:
    """Build a model that treats either nearly all or only a few of the edge-case histories as long."""
    return UserCF(
        read_ratings(spark, odd_dir),
        tuning=TuningConfig(hot_above=8),
        long_history=request.param,
    )
