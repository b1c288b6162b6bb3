"""Tests for the skew-resistant operators, covering their results and the physical plans they depend on."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tastemesh.operators.graph import connected_components, bipartite_k_core
from tastemesh.operators.profiles import feature_counts, collect_sorted_arrays
from tastemesh.operators.relational import (
    explode_range,
    salted_join,
    join_skewed,
    number_rows,
    intersect_set_pairs,
    summarize,
    top_k,
)
from tastemesh.sources.scratch import scratch_scope
from tests.support import assert_rows, create_table_df, settings

LARGE_JOB_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(autouse=True)
def like_a_large_job(spark):
    with settings(spark, LARGE_JOB_CONF):
        yield


def get_final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_skew_join_splits_hot_key_when_joined_to_its_own_aggregate(spark, capsys):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = join_skewed(
        skewed_df, summarize(skewed_df, "key", top="max(value)"), "key"
    )
    below_max_df = summarize(joined_df, "key", n="count_if(value < top)").filter(
        "n > 0"
    )
    assert "skew=true" in get_final_plan(below_max_df, capsys)
    assert_rows(below_max_df, [(0, 29_999)])


def test_top_k_applies_partial_group_limit_before_shuffle(spark, capsys):
    top_df = top_k(
        spark.range(1000, numPartitions=4).selectExpr("id % 2 AS parity", "id"),
        "parity",
        "id DESC",
        2,
    )
    assert "row_number(), 2, Partial" in get_final_plan(top_df, capsys)
    assert_rows(top_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])


def test_rows_are_numbered_across_partitions(spark):
    numbered_df = number_rows(spark.range(-500, 500).repartition(7), ["-id"], "place")
    assert_rows(
        numbered_df, [(500 - row_number, row_number) for row_number in range(1, 1001)]
    )


def test_explode_range_spans_blocks_without_gaps(spark):
    exploded_df = explode_range(
        create_table_df(spark, "target_users", [(1,), (4096,), (10_000,)]),
        "user_id",
        "user_id",
        "step",
    )
    totals_df = summarize(
        exploded_df,
        "user_id",
        n="count(*)",
        n_distinct="count(DISTINCT step)",
        last="max(step)",
    )
    assert_rows(totals_df, [(n, n, n, n) for n in (1, 4096, 10_000)])


def test_salted_join_yields_each_pair_once(spark):
    left_df, right_df = (
        spark.range(30).selectExpr("id % 3 AS key", f"id AS {name}") for name in "ab"
    )
    expected = [(a % 3, a, b) for a in range(30) for b in range(30) if a % 3 == b % 3]
    assert_rows(salted_join(left_df, right_df, "key", "(1 + 2 * key)", "b"), expected)


def test_set_intersection_handles_smaller_set_on_either_side(spark):
    sets_df = create_table_df(
        spark,
        "item_features",
        [(size, member) for size in (1, 3, 5) for member in range(size)],
    )
    pairs_df = create_table_df(
        spark, "item_features", [(1, 5), (5, 3), (3, 3), (3, 4)]
    ).toDF("a", "b")
    result_df = intersect_set_pairs(
        pairs_df,
        sets_df.toDF("a", "member"),
        sets_df.toDF("b", "member"),
        ("a", "b"),
        "member",
    )
    expected = [
        (a, b, member)
        for a, b in [(1, 5), (5, 3), (3, 3)]
        for member in range(min(a, b))
    ]
    assert_rows(result_df.select("a", "b", "member"), expected)


def test_large_profile_is_paginated_without_data_loss(spark):
    skewed_df = spark.range(1003).selectExpr("if(id < 1000, 0, id) AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pages = collect_sorted_arrays(
            skewed_df, "key", {"id": "ids"}, page_size=50, keep="id % 2 = 0"
        ).collect()
    hot_key_pages = [
        (0, page + 1, 10, list(range(100 * page, 100 * page + 100, 2)))
        for page in range(10)
    ]
    assert_rows(
        pages,
        [*hot_key_pages, (1000, 1, 1, [1000]), (1001, 1, 1, []), (1002, 1, 1, [1002])],
    )


def test_feature_counts_shuffles_only_for_join_and_aggregation(spark):
    with settings(spark, LARGE_JOB_CONF):
        counts_df = feature_counts(
            create_table_df(spark, "ratings", [(1, 1, 1)] * 2),
            create_table_df(spark, "item_features", [(1, 1)] * 2),
        )
        assert (
            counts_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 3
        )


def test_k_core_prunes_long_chain_and_retains_one_checkpoint(spark):
    core_edges = [(user, item, 5) for user in (-1, 0) for item in (-1, 0)]
    chain_edges = [(user, item, 5) for user in range(1, 6) for item in (user - 1, user)]
    with scratch_scope(spark):
        core_df = bipartite_k_core(
            create_table_df(spark, "ratings", core_edges + chain_edges), 2, 2
        )
        assert_rows(core_df, core_edges)
        scratch_dir = Path(core_df.inputFiles()[0].removeprefix("file://")).parents[2]
        assert len(list(scratch_dir.rglob("step-*"))) == 1


def test_connected_components_handles_long_chains(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        edges_df = (
            spark.range(3000).filter("id != 999").selectExpr("id AS a", "id + 1 AS b")
        )
        components_df = summarize(
            connected_components(edges_df), "root", first="min(node)", n="count(*)"
        )
        assert_rows(components_df.drop("root"), [(0, 1000), (1000, 2001)])
