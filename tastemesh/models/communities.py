"""Community detection on the user nearest-neighbour graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tastemesh.functions.scores import order_by_score_desc
from tastemesh.operators.graph import follow_merges, relabel_edges
from tastemesh.operators.relational import join_skewed, summarize, top_k, top_row
from tastemesh.operators.user_cf import SMALL_N_NEIGHBORS, UserCF
from tastemesh.operators.voting import LIST_LENGTH
from tastemesh.sources.scratch import IterationState, materialize

MIN_MODULARITY_GAIN = 1e-3


def cluster_by_modularity(neighbors: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Greedily merge communities until modularity stops improving, and return ``node, root`` assignments.

    In each iteration, every community selects the neighbour with the largest modularity gain. Mutual
    best matches merge, along with any community that selected either of them, so the community graph
    shrinks with each iteration. A higher ``resolution`` gives smaller communities.
    """
    edge_state = IterationState(neighbors.sparkSession)
    match_state = IterationState(neighbors.sparkSession)
    edges = neighbors.selectExpr(
        "user_id AS a", "neighbor_id AS b", "similarity AS weight"
    )
    edges, graph_stats = edge_state.store_measured(edges, weight="2 * sum(weight)")
    total_volume = graph_stats["weight"] or 1.0
    null_model_scale = f"{resolution / total_volume}D"
    volumes = summarize(
        edges.selectExpr("explode(array(a, b)) AS node", "weight"),
        "node",
        volume="sum(weight)",
    )
    mapping = materialize(volumes.selectExpr("node", "node AS merged", "volume"))
    edges = relabel_edges(edges, mapping)
    merge_history = []
    best_modularity = -math.inf
    while True:
        # Each edge is stored once for both directions, along with the volumes of its two communities.
        edge_term = (
            f"weight * (2 * int(a = b) - {null_model_scale} * (a_volume + b_volume))"
        )
        edges, stats = edge_state.store_measured(
            edges, modularity=f"coalesce(sum({edge_term}), 0D) / {total_volume}D"
        )
        if stats["modularity"] < best_modularity + MIN_MODULARITY_GAIN:
            return follow_merges(neighbors.sparkSession, merge_history[:-1])
        best_modularity = stats["modularity"]

        gains = edges.selectExpr(
            "a", "b", f"weight - {null_model_scale} * a_volume * b_volume AS gain"
        )
        gains = gains.filter("a != b AND gain > 0").selectExpr(
            "stack(2, a, b, b, a) AS (a, b)", "gain"
        )
        best_matches = match_state.store(
            top_row(gains, "a", order_by_score_desc("gain", "b")).drop("gain")
        )
        mapping = materialize(
            _merge_communities(
                mapping.filter("node = merged").drop("merged"), best_matches
            )
        )
        merge_history.append(mapping.drop("volume"))
        edges = _aggregate_edges(
            relabel_edges(edges.select("a", "b", "weight"), mapping)
        )


def _merge_communities(communities: DataFrame, matches: DataFrame) -> DataFrame:
    """Map each ``node, volume`` row to its ``merged`` community and that community's total ``volume``."""
    mutual = matches.join(
        matches.selectExpr("b AS a", "a AS b"), ["a", "b"]
    ).selectExpr("b", "least(a, b) AS core")
    targets = join_skewed(matches, mutual, "b").selectExpr("a AS node", "core")
    mapping = communities.join(targets, "node", "left").selectExpr(
        "node", "coalesce(core, node) AS merged", "volume"
    )
    return join_skewed(
        mapping.drop("volume"),
        summarize(mapping, "merged", volume="sum(volume)"),
        "merged",
    )


def _aggregate_edges(edges: DataFrame) -> DataFrame:
    """Sum parallel edges into one edge per community pair, with the lower id first."""
    volumes = (
        "if(a < b, a_volume, b_volume) AS of_lower",
        "if(a < b, b_volume, a_volume) AS of_higher",
    )
    canonical = edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "weight", *volumes
    )
    return summarize(
        canonical,
        ["a", "b"],
        weight="sum(weight)",
        a_volume="max(of_lower)",
        b_volume="max(of_higher)",
    )


def find_communities(
    ratings: DataFrame, k: int = SMALL_N_NEIGHBORS, n: int = LIST_LENGTH
) -> DataFrame:
    """Return ``user_id, community_id, n_members, popular_item_ids`` per user, using ``k`` nearest neighbours.

    A community's id is its lowest user id, and ``popular_item_ids`` lists the ``n`` items rated by the
    most members. A user with no neighbours forms a singleton community.
    """
    model = UserCF(ratings, k)
    roots = cluster_by_modularity(model.neighbors()).withColumnRenamed(
        "node", "user_id"
    )
    users = model.pairs.select("user_id").distinct().join(roots, "user_id", "left")
    users = materialize(users.selectExpr("user_id", "coalesce(root, user_id) AS root"))
    rater_counts = summarize(
        join_skewed(model.pairs, users, "user_id"),
        ["root", "item_id"],
        n_users="count(*)",
    )
    top_items = summarize(
        top_k(rater_counts, "root", "n_users DESC, item_id", n),
        "root",
        popular_item_ids="sort_array(collect_list(struct(rank, item_id))).item_id",
    )
    communities = summarize(
        users, "root", community_id="min(user_id)", n_members="count(*)"
    ).join(top_items, "root")
    return join_skewed(users, communities, "root").drop("root")
