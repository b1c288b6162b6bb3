"""Test queries on small tables against hand-computed expected rows."""

from __future__ import annotations

from math import log, log2

import pytest

from tastemesh.queries import statistics
from tests.odd_tables import DAY, START
from tests.support import assert_rows, write_tables


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        ratings=[
            (1, 10, 5),
            (1, 20, 5),
            (2, 10, 5),
            (2, 20, 5),
            (2, 30, 5),
            (3, 10, 5),
        ],
        item_features=[(40, 1)],
        target_users=[(1,), (4,)],
        served_lists=[
            (1, "a", 1, [99], START),
            (2, "a", 1, [10, 30, 30, 40, 50], START + DAY),
            (3, "a", 2, None, START),
            (4, "b", 1, [40, 30], START),
        ],
        rating_events=[
            (event_id, *pair, 9, START, START)
            for event_id, pair in enumerate([(1, 30), (1, 50), (2, 40)])
        ],
    )


def test_liked_item_association_rules(spark, tmp_path):
    baskets = [[1, 2, 10]] * 5 + [[1]] * 6 + [[2]]
    ratings = [
        (user, item, 8) for user, items in enumerate(baskets) for item in items
    ] + [(99, 10, 7)]
    expected = [
        ("2", 1, 5, 5 / 6, 10 / 11),
        ("2", 10, 5, 5 / 6, 2.0),
        ("10", 1, 5, 1.0, 12 / 11),
        ("10", 2, 5, 1.0, 2.0),
        ("1 2", 10, 5, 1.0, 12 / 5),
        ("1 10", 2, 5, 1.0, 2.0),
        ("2 10", 1, 5, 1.0, 12 / 11),
    ]
    assert_rows(
        statistics.liked_item_rules(spark, write_tables(tmp_path, ratings=ratings)),
        expected,
    )
