"""Tests for overlap search against a brute-force reference, with thresholds lowered to cover every code path."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tastemesh.functions import scores as formulas
from tastemesh.operators.overlap import OverlapIndex, TuningConfig
from tastemesh.operators.similarity import DAMPED_WEIGHT, SimilarityIndex
from tastemesh.operators.tiles import TileConfig
from tests.support import assert_rows, create_table_df

TUNINGS = {
    "nothing hot": TuningConfig(hot_above=1000),
    "a few hot keys": TuningConfig(hot_above=30),
    "nearly all hot": TuningConfig(hot_above=2),
    "more hot keys than are carried": TuningConfig(hot_above=5, carried=2),
    "more twins than are kept": TuningConfig(hot_above=5, twins_kept=2),
    "too large to broadcast": TuningConfig(hot_above=5, carried=6),
    "too large to broadcast, and in many tiles": TuningConfig(
        hot_above=2, twins_kept=2, tiling=TileConfig(9, 20)
    ),
}


def _make_sets() -> dict[int, set[int]]:
    rng = random.Random(3)
    weights = [1 / (key + 1) for key in range(40)]
    sets = {
        entry: set(rng.choices(range(40), weights, k=rng.choice([1, 1, 2, 3, 5, 9])))
        for entry in range(150)
    }
    return (
        sets
        | {entry: {0, 1, 5} for entry in range(-12, 0)}
        | {500: set(range(40)), 501: {99}}
    )


SETS = _make_sets()
KEY_FREQUENCIES = Counter(key for keys in SETS.values() for key in keys)


def cosine(a: int, b: int) -> float:
    return sum(
        1 / math.log(1 + KEY_FREQUENCIES[key]) for key in SETS[a] & SETS[b]
    ) / math.sqrt(len(SETS[a]) * len(SETS[b]))


def jaccard(a: int, b: int) -> float:
    return len(SETS[a] & SETS[b]) / len(SETS[a] | SETS[b])


def best(
    probe: int, scores: dict[int, float], k: int, min_score: float = 1e-9
) -> list[tuple]:
    ranking = sorted(
        (-round(score, 9), entry)
        for entry, score in scores.items()
        if round(score, 9) >= min_score
    )
    return [
        (probe, rank, entry, scores[entry])
        for rank, (_, entry) in enumerate(ranking[:k], 1)
    ]


@pytest.fixture(scope="module", params=TUNINGS)
def index(request, spark) -> OverlapIndex:
    postings_df = create_table_df(
        spark,
        "item_features",
        [(entry, key) for entry, keys in SETS.items() for key in keys],
    )
    with pytest.MonkeyPatch.context() as patch:
        if request.param.startswith("too large to broadcast"):
            patch.setattr("tastemesh.operators.overlap.SMALL_INDEX_ROWS", 0)
        return OverlapIndex(postings_df.toDF("entry", "key"), TUNINGS[request.param])


def test_best_matches_are_exact(index):
    result_df = index.best_matches(
        index.entries_as_probes(DAMPED_WEIGHT), formulas.cosine, 6
    )
    expected = [
        row
        for a in SETS
        for row in best(a, {b: cosine(a, b) for b in SETS if b != a}, 6)
    ]
    expected_with_counts = [
        (*row, len(SETS[row[0]] & SETS[row[2]])) for row in expected
    ]
    assert_rows(
        result_df.select("probe", "rank", "entry", "score", "n_shared"),
        expected_with_counts,
    )


def test_best_matches_respect_a_minimum_score(index):
    result_df = index.best_matches(
        index.entries_as_probes("1"), formulas.jaccard, 3, at_least=0.4
    )
    expected = [
        row
        for a in SETS
        for row in best(a, {b: jaccard(a, b) for b in SETS if b != a}, 3, 0.4)
    ]
    assert_rows(result_df.select("probe", "rank", "entry", "score"), expected)


def test_returns_all_pairs_meeting_score_threshold(index):
    result_df = index.matches_from(
        index.entries_as_probes(DAMPED_WEIGHT), formulas.cosine, 0.15
    )
    expected = [
        (a, b, cosine(a, b))
        for a in SETS
        for b in SETS
        if a != b and cosine(a, b) >= 0.15
    ]
    assert_rows(result_df.select("probe", "entry", "score"), expected)


def test_weighted_probes_skip_excluded_entries(spark, index):
    rng = random.Random(4)
    probes = {
        probe: rng.sample(range(12), rng.randint(1, 6)) for probe in range(30)
    } | {30: [0, 777]}

    def score_entries(probe: int) -> dict[int, float]:
        weights = {key: 1 + (probe + key) % 3 for key in probes[probe]}
        return {
            entry: sum(weights.get(key, 0) for key in keys) / math.sqrt(len(keys))
            for entry, keys in SETS.items()
        }

    def score_eligible_entries(probe: int) -> dict[int, float]:
        return {
            entry: score
            for entry, score in score_entries(probe).items()
            if (probe, entry) not in excluded
        }

    excluded = {
        (probe, row[2])
        for probe in probes
        for row in best(probe, score_entries(probe), probe)
    }
    probe_keys_df = create_table_df(
        spark,
        "item_features",
        [(probe, key) for probe in probes for key in probes[probe]],
    )
    excluded_df = create_table_df(spark, "item_features", excluded).toDF(
        "probe", "entry"
    )
    weighted_probes = index.weighted_probes(
        probe_keys_df.toDF("probe", "key"), "1 + (probe + key) % 3", excluded_df
    )
    result_df = index.best_matches(
        weighted_probes, lambda overlap, _, entry_size: overlap / entry_size**0.5, 4
    )
    expected = [
        row for probe in probes for row in best(probe, score_eligible_entries(probe), 4)
    ]
    assert_rows(result_df.select("probe", "rank", "entry", "score"), expected)


def test_item_rated_by_all_users_does_not_cause_join_explosion(spark):
    """All pairs of these users would be 160 billion rows, and their index is too large to broadcast."""
    n_users = 400_000
    ratings_df = spark.range(n_users).selectExpr(
        "id AS user_id", "explode(array(-1L, id)) AS item_id"
    )
    result_df = (
        SimilarityIndex(ratings_df, "user_id").nearest(2).groupBy("neighbor_id").count()
    )
    assert_rows(result_df, [(0, n_users - 1), (1, n_users - 1), (2, 2)])
