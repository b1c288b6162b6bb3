"""Tests for single-task and distributed connected components against a set-based reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from tastemesh.functions.components import contract
from tastemesh.operators import graph
from tests.support import settings

NODES = st.integers(0, 20)


def reference_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


@hypothesis.settings(deadline=None)
@hypothesis.given(
    st.lists(st.tuples(NODES, NODES)), st.permutations(range(21)), st.integers(1, 30)
)
def test_contract_picks_min_rank_root_per_component_in_each_chunk(
    edges, ranks, chunk_size
):
    batches = [
        pa.record_batch({"a": [a], "b": [b], "lot_a": [ranks[a]], "lot_b": [ranks[b]]})
        for a, b in edges
    ]
    components_by_chunk = [
        reference_components(edges[start : start + chunk_size])
        for start in range(0, len(edges), chunk_size)
    ]
    expected = [
        {
            node: min(nodes, key=ranks.__getitem__)
            for nodes in components
            for node in nodes
        }
        for components in components_by_chunk
    ]
    assert [
        dict(zip(*batch.to_pydict().values()))
        for batch in contract(chunk_size, batches)
    ] == expected


@pytest.mark.parametrize(
    "name, links_per_task, n_passes", [(int, 50, range(2, 9)), (str, 10_000, [1])]
)
def test_components_match_reference_for_chain_star_and_random_edges(
    spark, monkeypatch, name, links_per_task, n_passes
):
    rng = random.Random(1)
    recorded_merges = []
    original_follow_merges = graph.follow_merges
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, 1000 + n) for n in range(300)]
    random_edges = [rng.sample(range(-500, 0), 2) for _ in range(300)]
    edges = [
        (name(a), name(b)) for a, b in [*chain, *star, *random_edges, *random_edges]
    ]

    def spy_follow_merges(session, merges):
        recorded_merges.extend(merges)
        return original_follow_merges(session, merges)

    monkeypatch.setattr(graph, "LINKS_PER_TASK", links_per_task)
    monkeypatch.setattr(graph, "follow_merges", spy_follow_merges)
    edges_df = spark.createDataFrame([*edges, (name(5), None)], ["a", "b"])
    nodes_by_root = defaultdict(list)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        for node, root in graph.connected_components(edges_df).collect():
            nodes_by_root[root].append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert len(recorded_merges) in n_passes
