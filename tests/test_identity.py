"""Tests for recommender fingerprinting: a rerun reuses earlier results only if state and code are unchanged."""

from __future__ import annotations

import subprocess
import sys
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from tastemesh.operators.lists import UserBasedRecommender
from tastemesh.plans.identity import Named, describe_callable

GLOBAL_CONFIG = {"item": 1}


@dataclass
class StatefulRecommender:
    """Stub that recommends the item ID that ``pick`` extracts from the instance's state."""

    shown: object = None
    hidden: object = field(default=None, repr=False, compare=False)
    pick: object = None

    def __call__(self, ratings, targets):
        return targets.selectExpr(
            "user_id", "1 AS rank", f"{self.pick(self)}L AS item_id"
        )


@dataclass(frozen=True, slots=True)
class GlobalStateRecommender:
    n: int = 1

    def __call__(self, ratings, targets):
        return targets.transform(
            lambda users_df: users_df.selectExpr(
                "*", "1 AS rank", f"{GLOBAL_CONFIG['item']}L AS item_id"
            )
        )


def closing_over(item: int):
    @dataclass
    class ClosureRecommender:
        def __call__(self, ratings, targets):
            return targets.selectExpr("user_id", "1 AS rank", f"{item}L AS item_id")

    return ClosureRecommender()


def make_long_array(middle_value: int) -> np.ndarray:
    return np.insert(np.zeros(10_000, int), 5000, middle_value)


VARIANTS = {
    "table": lambda spark, n: StatefulRecommender(
        spark.range(n, n + 1), pick=Named("row", lambda model: model.shown.first().id)
    ),
    "large array": lambda spark, n: StatefulRecommender(
        make_long_array(n), pick=Named("largest", lambda model: model.shown.max())
    ),
    "hidden field": lambda spark, n: StatefulRecommender(
        hidden=n, pick=Named("hidden", lambda model: model.hidden)
    ),
    "closure": lambda spark, n: closing_over(n),
}


def test_fingerprint_distinguishes_values_with_similar_repr_or_hash(spark):
    projections = [
        "1 a, int(NULL) b",
        "int(NULL) a, 1 b",
        "array(1, 2) a, array(3) b",
        "array(1) a, array(2, 3) b",
    ]
    projections += [
        "map(1, 2) a",
        "map(2, 1) a",
        "timestamp_micros(1) a",
        "timestamp_micros(2) a",
        "1 a",
        "1L a",
    ]
    values = [
        1,
        1.0,
        True,
        "1",
        (1,),
        [1],
        {1},
        {1: 2},
        {2: 1},
        np.zeros((2, 3)),
        np.zeros((3, 2)),
        StatefulRecommender(hidden=1),
    ]
    recommenders = [
        StatefulRecommender(value)
        for value in (
            *values,
            StatefulRecommender(),
            *(spark.sql(f"SELECT {projection}") for projection in projections),
        )
    ]
    recommenders += [StatefulRecommender(), StatefulRecommender()]
    recommenders[-1].set_later = 1
    fingerprints = set(map(describe_callable, recommenders))
    assert len(fingerprints) == len(recommenders) and not any(
        fingerprint.startswith("unnamed") for fingerprint in fingerprints
    )


def test_fingerprint_ignores_row_order(spark):
    assert describe_callable(StatefulRecommender(spark.range(9))) == describe_callable(
        StatefulRecommender(spark.range(8, -1, -1, 3))
    )


def test_fingerprint_changes_with_code_and_globals(monkeypatch):
    fingerprints = [
        describe_callable(GlobalStateRecommender()),
        describe_callable(GlobalStateRecommender()),
    ]
    monkeypatch.setitem(GLOBAL_CONFIG, "item", 2)
    fingerprints.append(describe_callable(GlobalStateRecommender()))
    monkeypatch.setattr(
        GlobalStateRecommender, "__call__", lambda self, ratings, targets: targets
    )
    assert (
        fingerprints[0] == fingerprints[1]
        and len({*fingerprints, describe_callable(GlobalStateRecommender())}) == 3
    )


def test_unsupported_values_always_get_a_new_fingerprint():
    circular_list = []
    circular_list.append(circular_list)
    unsupported_values = [
        object(),
        Path("model"),
        lambda: 1,
        np.array([None]),
        circular_list,
    ]
    for recommender in (
        *map(StatefulRecommender, unsupported_values),
        closing_over,
        partial(UserBasedRecommender()),
        StatefulRecommender,
    ):
        assert describe_callable(recommender) != describe_callable(recommender)
