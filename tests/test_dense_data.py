"""Tests for approximate queries and exact search on dense synthetic ratings, where every item is popular."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import numpy as np
import pytest

from tastemesh.operators.blocks import map_with_lists
from tastemesh.operators.overlap import OverlapIndex, TuningConfig
from tastemesh.operators.tiles import PostingBlocks, TileConfig
from tastemesh.operators.user_cf import UserCF
from tastemesh.sources.scratch import materialize
from tastemesh.sources.tables import read_ratings, read_targets
from tests.support import settings, write_tables


def dense(n_users: int) -> np.ndarray:
    """Generate a boolean user-item matrix in which each user rates 6 to 18 of 120 items."""
    rng = np.random.default_rng(n_users)
    sampling_keys = rng.exponential(np.sqrt(np.arange(1, 121)), (n_users, 120))
    return sampling_keys.argsort().argsort() < rng.integers(6, 19, (n_users, 1))


def groups() -> np.ndarray:
    """Generate a boolean user-item matrix with ten clusters of 3,000 users.

    Each user rates 8 of their cluster's 20 items, and every second user also rates one shared popular item.
    """
    users = np.arange(30_000)
    interactions = np.zeros((len(users), 201), bool)
    item_offsets = np.random.default_rng(0).random((len(users), 20)).argsort()[:, :8]
    interactions[users[:, None], users[:, None] // 3000 * 20 + item_offsets] = True
    interactions[::2, 200] = True
    return interactions


def write_rating_tables(base_dir, interactions: np.ndarray, target_stride: int) -> str:
    ratings = [(user, item, 5) for user, item in np.argwhere(interactions).tolist()]
    return write_tables(
        base_dir,
        ratings=ratings,
        target_users=[(user,) for user in range(0, len(interactions), target_stride)],
    )


def reference_similarities(interactions: np.ndarray, target_stride: int) -> np.ndarray:
    """Compute the similarity of every ``target_stride``-th user to all users, with self-similarity set to zero."""
    normalized = interactions / np.sqrt(interactions.sum(axis=1, keepdims=True))
    similarities = (
        normalized[::target_stride] / np.log1p(interactions.sum(axis=0))
    ) @ normalized.T
    similarities[
        np.arange(len(similarities)), np.arange(0, len(interactions), target_stride)
    ] = 0
    return similarities


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future for each selected case, submitted up front so that their Spark jobs run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_with_a_margin"
    ]
    datasets = {"dense": dense(6000), "groups": groups()}
    pool = ThreadPoolExecutor(6)
    yield {
        (case["check"], case["shape"]): pool.submit(
            case["check"],
            spark,
            tmp_path_factory.mktemp(case["shape"]),
            datasets[case["shape"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def measure_neighbor_search(
    spark, base_dir, interactions: np.ndarray, target_stride: int, tuning: TuningConfig
) -> Counter:
    """Run a 24-nearest-neighbour search on the shuffle path, verify the result and return its pair counts.

    ``joined`` counts the pairs produced by joins, ``tested`` the pairs scored inside tiles,
    and ``emitted`` the tested pairs that are output as rows.
    """
    metrics = Counter()
    original_map_tiles = PostingBlocks._map_tiles
    original_join = OverlapIndex._join_shown

    def count_tile_pairs(probes, entries):
        yield {"probe": [len(probes) * len(entries)]}

    def spy_map_tiles(posting_blocks, probes_df, *args):
        metrics["tested"] += sum(
            row.probe
            for row in original_map_tiles(
                posting_blocks, probes_df, count_tile_pairs, "probe BIGINT"
            ).collect()
        )
        emitted_df = materialize(original_map_tiles(posting_blocks, probes_df, *args))
        metrics["emitted"] += emitted_df.count()
        return emitted_df

    def spy_join(*args):
        metrics["joined"] += original_join(*args).count()
        return original_join(*args)

    def spy_map_with_lists(requests_df, by, lookup_expr, lists_df, *args):
        joined_df = requests_df.selectExpr(lookup_expr).join(lists_df, ["key", "kind"])
        metrics["joined"] += joined_df.selectExpr("explode(entry)").count()
        return map_with_lists(requests_df, by, lookup_expr, lists_df, *args)

    data_dir = write_rating_tables(base_dir, interactions, target_stride)
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr("tastemesh.operators.overlap.SMALL_INDEX_ROWS", 0)
        patch.setattr(PostingBlocks, "_map_tiles", spy_map_tiles)
        patch.setattr(OverlapIndex, "_join_shown", spy_join)
        patch.setattr("tastemesh.operators.overlap.map_with_lists", spy_map_with_lists)
        neighbors = (
            UserCF(read_ratings(spark, data_dir), 24, tuning)
            .neighbors(read_targets(spark, data_dir))
            .collect()
        )
    expected_ids = np.argsort(
        -reference_similarities(interactions, target_stride).round(9), kind="stable"
    )[:, :24]
    assert [
        row.neighbor_id for row in sorted(neighbors)
    ] == expected_ids.ravel().tolist()
    return metrics


def test_exact_search_row_count_scales_linearly_on_dense_data(
    spark, tmp_path_factory, record_property
):
    """Score bounds cannot prune dense data, so comparisons grow quadratically, but output rows must not."""
    user_counts = (2000, 4000, 8000)
    metrics = [
        measure_neighbor_search(
            spark,
            tmp_path_factory.mktemp("dense"),
            dense(n),
            10,
            TuningConfig(hot_above=48),
        )
        for n in user_counts
    ]
    record_property("work", metrics)
    row_counts = [counts["joined"] + counts["emitted"] for counts in metrics]
    assert row_counts[1] < 2.5 * row_counts[0] and row_counts[2] < 2.5 * row_counts[1]
    assert all(
        counts["tested"] < 1.6 * n * n / 10 for counts, n in zip(metrics, user_counts)
    )
    assert row_counts[2] < metrics[2]["tested"] / 50


def test_pair_counts_scale_linearly_with_popular_items(
    spark, tmp_path_factory, record_property
):
    def make_skewed_interactions(n_users: int) -> np.ndarray:
        rng = np.random.default_rng(n_users)
        interactions = rng.random((n_users, n_users // 10), np.float32) < 30 / n_users
        interactions[:, :3] = rng.random((n_users, 3)) < [1, 0.5, 0.3]
        return interactions

    tuning = TuningConfig(hot_above=96, tiling=TileConfig(128, 64))
    metrics = [
        measure_neighbor_search(
            spark,
            tmp_path_factory.mktemp("hits"),
            make_skewed_interactions(n),
            10,
            tuning,
        )
        for n in (2000, 4000, 8000)
    ]
    record_property("work", metrics)
    assert all(
        current[name] < 2.5 * previous[name]
        for previous, current in pairwise(metrics)
        for name in current
    )


def test_duplicate_user_histories_add_no_comparisons(spark, tmp_path_factory):
    interactions = dense(400)
    tuning = TuningConfig(hot_above=100)
    baseline_metrics = measure_neighbor_search(
        spark, tmp_path_factory.mktemp("once"), interactions, 1, tuning
    )
    duplicated_metrics = measure_neighbor_search(
        spark,
        tmp_path_factory.mktemp("copied"),
        interactions.repeat(100, axis=0),
        97,
        tuning,
    )
    assert duplicated_metrics == baseline_metrics and min(baseline_metrics.values()) > 0
