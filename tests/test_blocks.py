"""Tests for block-wise neighbour search and vote aggregation on synthetic ratings."""

from __future__ import annotations

import math

import pytest

from tastemesh.functions.scores import cosine
from tastemesh.operators.overlap import OverlapIndex
from tastemesh.operators.user_cf import UserCF
from tastemesh.operators.voting import ItemVotes
from tests.support import assert_rows, create_table_df


@pytest.fixture
def no_pair_rows(monkeypatch):
    def fail_if_called(*args, **kwargs):
        raise AssertionError("a row was formed for every pair")

    monkeypatch.setattr(OverlapIndex, "_join_shown", fail_if_called)
    monkeypatch.setattr(ItemVotes, "_tally", fail_if_called)


def test_long_history_overlapping_few_users_skips_secondary_index(spark, monkeypatch):
    monkeypatch.delattr(ItemVotes, "_items_by_voter")
    rows = [(user, item, 5) for user in range(200) for item in (user // 2, 1000 + user)]
    model = UserCF(
        create_table_df(
            spark, "ratings", rows + [(0, item, 5) for item in range(2000, 2030)]
        ),
        long_history=20,
    )
    assert_rows(
        model.recommend(n=1).select("user_id", "item_id"),
        [(user, 1000 + (user ^ 1)) for user in range(200)],
    )


def test_long_history_overlapping_all_users_breaks_ties_without_secondary_index(
    spark, monkeypatch
):
    monkeypatch.delattr(ItemVotes, "_items_by_voter")
    rows = [
        (user, item, 5)
        for user in range(10)
        for item in (user // 2, 100 + user, 200 + user)
    ]
    rows += [(99, item, 5) for item in (*range(5), *range(200, 230))]
    model = UserCF(create_table_df(spark, "ratings", rows), long_history=20)
    score = 1 / math.log(4) / 3 + (1 / math.log(4) + 1 / math.log(3)) / math.sqrt(
        3 * 35
    )
    expected = [(user, 1, 200 + (user ^ 1), score) for user in range(10)]
    assert_rows(model.recommend(spark.range(10).toDF("user_id"), n=1), expected)
