"""Tests for modularity-based community detection on a synthetic user graph."""

from __future__ import annotations

from itertools import permutations

from tastemesh.models.communities import cluster_by_modularity
from tastemesh.sources.scratch import IterationState


def test_each_edge_is_stored_once_per_iteration(spark, monkeypatch):
    original_store = IterationState.store_measured
    row_counts = []

    def spy_store(*args, **kwargs):
        stored_df, metrics = original_store(*args, **kwargs)
        row_counts.append(stored_df.count())
        return stored_df, metrics

    monkeypatch.setattr(IterationState, "store_measured", spy_store)
    edges = [(a, b, 1.0) for a, b in permutations(range(8), 2) if a // 4 == b // 4] + [
        (3, 4, 0.1)
    ]
    roots_df = cluster_by_modularity(
        spark.createDataFrame(
            edges, "user_id BIGINT, neighbor_id BIGINT, similarity DOUBLE"
        )
    )
    # The bridge edge lowers the modularity gain of merging with user 4, so 5 and 6 seed the second community.
    assert dict(roots_df.collect()) == {user: 0 if user < 4 else 5 for user in range(8)}
    assert max(row_counts) == len(edges) and row_counts[-1] == 3
