"""Test the stored similarity graph and user equivalence classes against an all-pairs reference on synthetic data."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tastemesh.operators.overlap import TuningConfig
from tastemesh.operators.similarity import SimilarityIndex
from tastemesh.operators.tiles import TileConfig
from tests.support import assert_rows, create_table_df, settings

TUNINGS = {
    "no hubs": TuningConfig(hot_above=1000),
    "a few hubs": TuningConfig(hot_above=14),
    "more hubs than a user carries": TuningConfig(hot_above=4, carried=2),
    "only hubs, in many tiles": TuningConfig(hot_above=1, tiling=TileConfig(5, 9)),
    "some hubs, in many tiles": TuningConfig(
        hot_above=6, carried=4, tiling=TileConfig(3, 20)
    ),
}


def _make_histories() -> dict[int, set[int]]:
    """Generate histories with duplicates, near ties, a user who rated all 30 base items, and isolated users."""
    rng = random.Random(8)
    weights = [1 / (item + 1) for item in range(30)]
    item_sets = [
        set(rng.choices(range(30), weights, k=rng.choice([1, 2, 3, 5, 9])))
        for _ in range(90)
    ]
    item_sets += [*rng.choices(item_sets[:15], k=40), *({0, 100 + n} for n in range(9))]
    item_sets += [set(range(30)), {77}, {88, 89}, {88, 89}]
    return dict(zip(rng.sample(range(-500, 500), len(item_sets)), item_sets))


HISTORIES = _make_histories()
RATER_COUNTS = Counter(item for items in HISTORIES.values() for item in items)


def links_of(user: int) -> list[tuple]:
    edges = []
    for other, items in HISTORIES.items():
        if other != user and (shared := items & HISTORIES[user]):
            overlap = sum(1 / math.log(1 + RATER_COUNTS[item]) for item in shared)
            edges.append(
                (
                    user,
                    other,
                    len(shared),
                    overlap,
                    overlap / math.sqrt(len(items) * len(HISTORIES[user])),
                )
            )
    return edges


def reference_user_summary(user: int) -> tuple:
    overlaps, similarities = (
        [edge[index] for edge in links_of(user)] for index in (3, 4)
    )
    min_max = min(similarities, default=None), max(similarities, default=None)
    return (
        user,
        len(HISTORIES[user]),
        len(similarities),
        sum(overlaps, 0.0),
        sum(similarities, 0.0),
        *min_max,
    )


@pytest.fixture(scope="module")
def ratings(spark):
    return create_table_df(
        spark,
        "ratings",
        [(user, item, 5) for user, items in HISTORIES.items() for item in items] * 2,
    )


@pytest.fixture(scope="module")
def users(ratings) -> SimilarityIndex:
    return SimilarityIndex(ratings, "user_id", TuningConfig(hot_above=6))


def test_classes_group_users_with_identical_item_sets(users):
    groups = {
        user: [other for other in HISTORIES if HISTORIES[other] == items]
        for user, items in HISTORIES.items()
    }
    assert_rows(
        users.classes.members,
        [(user, min(ids), len(ids)) for user, ids in groups.items() if len(ids) > 1],
    )
    assert users.index.rows.count() == sum(
        len(HISTORIES[user]) for user, ids in groups.items() if user == min(ids)
    )


def test_class_postings_are_read_without_rejoining_ratings(users, capsys):
    users.classes.postings().explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Join" not in plan


@pytest.mark.parametrize("k", [1, 3, 20])
def test_nearest_returns_top_k_neighbors_per_class_member(spark, users, k):
    target_ids = list(HISTORIES)[k:]
    expected = []
    for user in target_ids:
        nearest = sorted(
            links_of(user), key=lambda edge: (-round(edge[4], 9), edge[1])
        )[:k]
        expected += [
            (user, rank, other, n, score)
            for rank, (_, other, n, _, score) in enumerate(nearest, 1)
        ]
    targets_df = create_table_df(
        spark,
        "target_users",
        [(user,) for user in (*target_ids, *target_ids, None, 9999)],
    )
    assert_rows(users.nearest(k, targets_df), expected)


@pytest.mark.parametrize("per_lane", [2, 1024])
def test_class_pairs_expand_to_user_pairs(users, monkeypatch, per_lane):
    monkeypatch.setattr("tastemesh.operators.classes.MEMBERS_PER_LANE", per_lane)
    expected = [
        edge
        for user in HISTORIES
        for edge in links_of(user)
        if user < edge[1] and edge[4] >= 0.12
    ]
    assert_rows(users.pairs_from(0.12), expected)
