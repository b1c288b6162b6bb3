"""Item-based collaborative filtering: score the nearest neighbours of a user's items by summed similarity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from tastemesh.functions.packed import best_of_histories
from tastemesh.operators.blocks import map_with_lists, pack_runs
from tastemesh.operators.overlap import TuningConfig
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.operators.relational import join_skewed, repartition_by_keys, summarize
from tastemesh.operators.similarity import SimilarityIndex
from tastemesh.operators.voting import LIST_LENGTH, best_scored
from tastemesh.sources.scratch import materialize, materialize_measured

N_ITEM_NEIGHBORS = 20
# Maximum number of neighbour votes plus seen items for a user to fit in one block.
MOST_TERMS = 2_000_000
SCORED_SCHEMA = "user_id BIGINT, rank INT, item_id BIGINT, score DOUBLE"


def nearest_items(
    ratings: DataFrame, k: int = N_ITEM_NEIGHBORS, packed: bool = False
) -> DataFrame:
    """Return ``item_id, rank, neighbor_id, n_shared, similarity`` for each item's ``k`` nearest neighbours.

    If ``packed``, the last four columns are arrays, as produced by ``pack_runs``.
    """
    return SimilarityIndex(ratings, "item_id", TuningConfig.for_top(k)).nearest(
        k, packed=packed
    )


def score_histories(
    histories: DataFrame,
    item_neighbors: DataFrame,
    seen: DataFrame,
    n: int,
    k: int = N_ITEM_NEIGHBORS,
) -> DataFrame:
    """Return ``user_id, rank, item_id, score`` for the top ``n`` neighbours of each user's items, excluding ``seen``.

    ``item_neighbors`` may be packed. ``k``, the number of neighbours per item, is only used to estimate the workload.
    Votes are summed within blocks of users. Only users too large for a block are exploded to one row per vote and
    distributed across tasks.
    """
    lists = item_neighbors.select("item_id", "neighbor_id", "similarity")
    lists = (
        lists
        if isinstance(lists.schema["similarity"].dataType, ArrayType)
        else pack_runs(lists, "item_id")
    )
    packed_histories, packed_seen = (
        pack_runs(pairs.select(*USER_ITEM_KEY).dropna(), "user_id")
        for pairs in (histories, seen)
    )
    users = packed_histories.selectExpr(
        "user_id", "item_id AS history", "slice(item_id, 1, 0) AS seen"
    )
    users = users.union(
        packed_seen.selectExpr("user_id", "slice(item_id, 1, 0)", "item_id")
    )
    term_count_expr = f"coalesce(sum({k}L * size(history) + size(seen)), 0)"
    users, term_metrics = materialize_measured(users, n=term_count_expr)

    def score_in_blocks(requesters: DataFrame, neighbors: DataFrame) -> DataFrame:
        request_expr = "explode(history) AS item_id"
        kernel = partial(best_of_histories, n)
        return map_with_lists(
            requesters,
            "user_id",
            request_expr,
            neighbors,
            term_metrics["n"],
            kernel,
            SCORED_SCHEMA,
        )

    if term_metrics["n"] <= MOST_TERMS:
        return score_in_blocks(users, lists)
    oversized_users = summarize(users, "user_id", n=term_count_expr).filter(
        f"n > {MOST_TERMS}"
    )
    oversized_users, oversized_metrics = materialize_measured(
        oversized_users, n_users="count(*)"
    )
    if not oversized_metrics["n_users"]:
        return score_in_blocks(users, lists)
    lists = materialize(lists)
    block_scores = score_in_blocks(
        users.join(oversized_users, "user_id", "left_anti"), lists
    )
    return block_scores.unionByName(
        _score_by_rows(users.join(oversized_users, "user_id", "left_semi"), lists, n)
    )


def _score_by_rows(users: DataFrame, lists: DataFrame, n: int) -> DataFrame:
    histories, seen = (
        users.selectExpr("user_id", f"explode({name}) AS item_id")
        for name in ("history", "seen")
    )
    votes = repartition_by_keys(histories, "item_id").join(lists, "item_id")
    votes = votes.selectExpr(
        "user_id",
        "inline(arrays_zip(neighbor_id, similarity)) AS (item_id, similarity)",
    )
    return best_scored(
        summarize(votes, USER_ITEM_KEY, score="sum(similarity)").join(
            seen, USER_ITEM_KEY, "left_anti"
        ),
        n,
    )


def recommend_by_items(
    ratings: DataFrame,
    targets: DataFrame,
    n: int = LIST_LENGTH,
    k: int = N_ITEM_NEIGHBORS,
) -> DataFrame:
    """Return each target's top ``n`` recommendations, searching neighbours only for items that a target rated."""
    index = SimilarityIndex(ratings, "item_id", TuningConfig.for_top(k))
    histories = materialize(join_skewed(index.pairs, targets, "user_id", "left_semi"))
    neighbors = index.nearest(k, histories.select("item_id").distinct(), packed=True)
    return score_histories(histories, neighbors, histories, n, k)
