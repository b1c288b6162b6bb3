"""Tests for serializing lists and routing them to the blocks that request them, using synthetic data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastemesh.functions.packed import to_list_array
from tastemesh.functions.parcels import serialize_table, deserialize_table
from tastemesh.operators import blocks, overlap, voting
from tastemesh.operators.user_cf import UserCF
from tastemesh.operators.voting import ItemVotes
from tests.support import assert_rows, create_table_df


def test_serialization_round_trip_is_lossless():
    table = pa.table(
        {
            "extremes": [-(2**63), 2**63 - 1, 0, -1] * 16,
            "ascending": np.append(np.arange(63) * 2**40, -(2**63)),
            "fractions": [0.1, -0.0, np.inf, 1e-300] * 16,
            "flags": [True, False] * 32,
            "lists": pa.array([[1, 2], [], None, [-3]] * 16, pa.list_(pa.int32())),
            "with_gaps": [[0.5, None], [], [None], [2.0]] * 16,
        }
    )
    for table_slice in (table, table.slice(5, 30), table.slice(0, 0)):
        assert deserialize_table(serialize_table(table_slice)).equals(table_slice)


def test_serialization_compresses_constant_bytes():
    items = np.random.default_rng(1).integers(0, 2**24, 50_000)
    columns = {"items": items, "votes": np.ones(len(items), np.int32)}
    columns = {
        name: to_list_array(np.full(10_000, 5), values)
        for name, values in columns.items()
    }
    assert len(
        serialize_table(pa.table({"voter": np.arange(10_000), **columns}))
    ) < 3.05 * len(items)


def test_each_block_receives_a_list_once_regardless_of_batching(monkeypatch):
    def make_serialized_batches(is_list: bool, **columns) -> list[pa.RecordBatch]:
        batches = pa.table({**columns, "home": [0] * len(columns["key"])}).to_batches(3)
        payloads = [
            batch["parcel"]
            for batch in blocks._serialize_by_shard("key", is_list, batches)
        ]
        return [
            pa.record_batch({"home": [0], "is_list": [is_list], "parcel": payload})
            for payload in payloads
        ]

    monkeypatch.setattr(blocks, "BYTES_AT_ONCE", 1)
    request_batches = make_serialized_batches(
        False, block=[0, 0, 1, 0, 1, 1], key=[7, 7, 7, 7, -2, 99]
    )
    list_batches = make_serialized_batches(
        True, key=[7, 1, 3, -2], items=[[1, 2], [3], [4], [5]]
    )
    responses = [
        row
        for batch in blocks._serve_requests(
            ["key"], iter(request_batches + list_batches)
        )
        for row in batch.to_pylist()
    ]
    actual = [
        (row["block"], *record.values())
        for row in responses
        for record in deserialize_table(row["parcel"]).to_pylist()
    ]
    assert_rows(actual, [(0, 7, [1, 2]), (1, 7, [1, 2]), (1, -2, [5])])


def test_vote_aggregation_does_not_explode_neighbors(spark, monkeypatch):
    monkeypatch.delattr("tastemesh.operators.voting.pack_runs")
    model = UserCF(
        create_table_df(
            spark,
            "ratings",
            [(user, item, 5) for user in range(6) for item in (user // 2, 10 + user)],
        )
    )
    assert_rows(
        model.recommend().select("user_id", "item_id"),
        [(user, 10 + (user ^ 1)) for user in range(6)],
    )


def test_secondary_index_only_covers_voters_in_long_history_neighborhoods(
    spark, monkeypatch
):
    original_items_by_voter = ItemVotes._items_by_voter
    indexes = []

    def spy_items_by_voter(*args):
        indexes.append(original_items_by_voter(*args))
        return indexes[-1]

    monkeypatch.setattr(ItemVotes, "_items_by_voter", spy_items_by_voter)
    rows = [(user, item, 5) for user in range(10) for item in (user // 2, 100 + user)]
    model = UserCF(
        create_table_df(
            spark, "ratings", rows + [(0, item, 5) for item in range(200, 230)]
        ),
        long_history=20,
    )
    assert_rows(
        model.recommend(n=1).select("user_id", "item_id"),
        [(user, 100 + (user ^ 1)) for user in range(10)],
    )
    assert {row.key for row in indexes[0].rows.collect()} == {0, 1}


def test_serialization_dictionary_encodes_repeated_values():
    table = pa.table(
        {"weight": 1 / np.log(np.random.default_rng(1).integers(2, 200, 50_000))}
    )
    assert len(serialize_table(table)) < 1.1 * len(table) and deserialize_table(
        serialize_table(table)
    ).equals(table)


def test_search_does_not_shuffle_index_rows(spark, monkeypatch):
    plans = []

    def spy_map_with_lists(requests_df, by, lookup_expr, lists_df, *args):
        plans.append(lists_df._jdf.queryExecution().executedPlan().toString())
        return blocks.map_with_lists(requests_df, by, lookup_expr, lists_df, *args)

    monkeypatch.setattr(overlap, "map_with_lists", spy_map_with_lists)
    model = UserCF(
        create_table_df(
            spark,
            "ratings",
            [(user, item, 5) for user in range(6) for item in (user // 2, 10 + user)],
        )
    )
    assert_rows(
        model.neighbors().select("user_id", "neighbor_id"),
        [(user, user ^ 1) for user in range(6)],
    )
    assert plans and all("Exchange" not in plan for plan in plans)


def test_serialization_delta_encodes_sorted_lists():
    items = np.sort(np.random.default_rng(1).integers(0, 2**24, (5000, 15))).ravel()
    table = pa.table({"items": to_list_array(np.full(5000, 15), items)})
    assert len(serialize_table(table)) < 2.8 * len(items) and deserialize_table(
        serialize_table(table)
    ).equals(table)


def test_non_contiguous_votes_are_fully_counted_without_extra_shuffle(
    spark, monkeypatch
):
    original_materialize = voting.materialize_measured
    plans = []

    def spy_materialize(df, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, **kwargs)

    monkeypatch.setattr(voting, "materialize_measured", spy_materialize)
    votes_df = create_table_df(
        spark,
        "ratings",
        [(1, 7, 1), (2, 8, 1), (3, 6, 1), (1, 8, 1), (2, 9, 1), (3, 9, 1)],
    )
    item_votes = ItemVotes(
        votes_df.toDF("voter", "item_id", "vote").selectExpr("*", "2L AS n_items"),
        longest=2,
    )
    neighbor_exprs = (
        "1L AS user_id",
        "int(id - 1) AS rank",
        "id AS neighbor_id",
        "1 / id AS similarity",
    )
    assert_rows(
        item_votes.tally(spark.range(2, 4).selectExpr(*neighbor_exprs)),
        [(1, 6, 1, 1 / 3), (1, 9, 2, 5 / 6)],
    )
    assert plans and all("Exchange" not in plan for plan in plans)
