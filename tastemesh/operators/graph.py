"""Algorithms on the user-item graph: connected components, k-core and PageRank."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.components import contract
from tastemesh.operators.linear import solve
from tastemesh.operators.ratings import rated_pairs
from tastemesh.operators.relational import join_skewed, summarize
from tastemesh.sources.scratch import IterationState, materialize

LINKS_PER_TASK = 250_000


def relabel_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of ``a, b`` edges using a mapping from ``node`` to ``merged``.

    Any extra column of ``node_mapping`` is added for both endpoints, prefixed with ``a_`` and ``b_``.
    """
    extra_cols = [
        name for name in node_mapping.columns if name not in ("node", "merged")
    ]
    for endpoint in ("a", "b"):
        renamed = node_mapping.withColumnsRenamed(
            {"node": endpoint} | {name: f"{endpoint}_{name}" for name in extra_cols}
        )
        joined = join_skewed(edges, renamed, endpoint)
        edges = joined.selectExpr(
            f"* EXCEPT ({endpoint}, merged)", f"merged AS {endpoint}"
        )
    return edges


def follow_merges(spark: SparkSession, merges: Sequence[DataFrame]) -> DataFrame:
    """Return ``node, root`` for each node in the first merge, composing the merges from the last (smallest) backwards."""
    if not merges:
        return spark.range(0).selectExpr("id AS node", "id AS root")
    roots = merges[-1].selectExpr("node", "merged AS root")
    for node_mapping in reversed(merges[:-1]):
        joined = join_skewed(
            node_mapping, roots.withColumnRenamed("node", "merged"), "merged", "left"
        )
        roots = joined.selectExpr("node", "coalesce(root, merged) AS root")
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for the nodes of undirected ``a, b`` edges; connected nodes share a root.

    In each iteration, tasks find local components in chunks of about ``LINKS_PER_TASK`` edges, in storage order.
    Each node is contracted into the lowest-hash node it reaches locally, and the edges are relabelled with the
    remaining nodes. A node reaches at least its neighbours, so fresh hashes shrink any graph by a constant factor,
    and even a long chain takes only logarithmically many iterations. Which node becomes the root is unspecified.
    """
    merges = []
    state = IterationState(edges.sparkSession)
    while True:
        edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = state.store_measured(edges, n="count(*)")
        if not metrics["n"]:
            return follow_merges(edges.sparkSession, merges)
        salt = len(merges)
        hashed_edges = edges.selectExpr(
            "a",
            "b",
            *(f"xxhash64({salt}, {endpoint}) AS lot_{endpoint}" for endpoint in "ab"),
        )
        hashed_edges = hashed_edges.coalesce(-(-metrics["n"] // LINKS_PER_TASK))
        local_roots = hashed_edges.mapInArrow(
            partial(contract, LINKS_PER_TASK), edges.toDF("node", "choice").schema
        )
        merges.append(
            materialize(
                summarize(
                    local_roots,
                    "node",
                    merged=f"min_by(choice, xxhash64({salt}, choice))",
                )
            )
        )
        edges = relabel_edges(edges, merges[-1])


def user_components(pairs: DataFrame) -> DataFrame:
    """Return ``user_id, component_id, n_users, n_items``: each user's component, identified by its lowest user id.

    ``pairs`` is a materialized table of distinct pairs. Each rater of an item is linked only to the rater with
    the lowest id, which gives the same components as linking every pair of raters.
    """
    anchors = summarize(pairs, "item_id", anchor="min(user_id)")
    anchor_edges = materialize(
        join_skewed(pairs, anchors, "item_id").select("user_id", "anchor")
    )
    roots = connected_components(anchor_edges.selectExpr("anchor AS a", "user_id AS b"))
    users = summarize(anchor_edges, "user_id", n_anchored="count_if(anchor = user_id)")
    users = users.join(roots.withColumnRenamed("node", "user_id"), "user_id", "left")
    users = materialize(
        users.selectExpr("user_id", "n_anchored", "coalesce(root, user_id) AS root")
    )
    components = summarize(
        users,
        "root",
        component_id="min(user_id)",
        n_users="count(*)",
        n_items="sum(n_anchored)",
    )
    return join_skewed(users, components, "root").select(
        "user_id", "component_id", "n_users", "n_items"
    )


def bipartite_k_core(
    unique_ratings: DataFrame, min_items: int = 5, min_users: int = 5
) -> DataFrame:
    """Return the largest subset with at least ``min_items`` items per user and ``min_users`` raters per item.

    Low-degree users and items are pruned until none remain, as each removal may push others below the threshold.
    """
    state = IterationState(unique_ratings.sparkSession)
    core, previous_metrics = state.store_measured(unique_ratings, n="count(*)")
    while True:
        pruned = core
        for key, min_degree in (("user_id", min_items), ("item_id", min_users)):
            low_degree_nodes = summarize(pruned, key, n="count(*)").filter(
                f"n < {min_degree}"
            )
            pruned = join_skewed(pruned, low_degree_nodes, key, "left_anti")
        core, metrics = state.store_measured(
            pruned.select(*unique_ratings.columns), n="count(*)"
        )
        if metrics == previous_metrics:
            return core
        previous_metrics = metrics


def item_pagerank(
    ratings: DataFrame, reset_probability: float = 0.15, max_error: float = 1e-3
) -> DataFrame:
    """Return ``item_id, probability``: the stationary distribution of a random walk over items with teleportation.

    Each step moves to one of the item's raters and then to one of their items, or teleports to any item with
    ``reset_probability``. Normalized by each item's rater count, the balance equations are symmetric and can be
    solved in far fewer passes than power iteration needs. If every residual is within a given fraction of its
    teleport inflow, that fraction also bounds each probability's relative error, so ``max_error`` is guaranteed.
    """
    pairs = materialize(rated_pairs(ratings))
    items = summarize(pairs, "item_id", n_users="double(count(*))").withColumnRenamed(
        "item_id", "id"
    )
    edges = join_skewed(
        pairs, summarize(pairs, "user_id", n_items="count(*)"), "user_id"
    )
    solution = solve(
        items.selectExpr(
            "id",
            "n_users AS diagonal",
            "n_users AS scale",
            "1D AS goal",
            f"{0.45 * max_error}D AS tolerance",
        ),
        edges.selectExpr(
            "item_id AS id",
            "user_id AS via",
            f"{1 - reset_probability}D / n_items AS factor",
        ),
    )
    raw_scores = solution.join(items, "id").selectExpr(
        "id AS item_id", "value * n_users AS share"
    )
    total = summarize(raw_scores, total="sum(share)").scalar()
    return raw_scores.withColumn("total", total).selectExpr(
        "item_id", "share / total AS probability"
    )
