"""Brute-force checks for queries with no SQL equivalent, validated against in-memory reference computations.

Each check takes the collected rows and the data directory, asserts the query's guarantees, and returns any
metrics it measured.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import md5
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pytest

from tastemesh.queries.definitions import (
    CLEAN_TABLES_CTE,
    LATEST_LISTS_CTE,
    build_holdout_ctes,
    build_average_precision_sql,
    build_top_k_sql,
    build_similarity_ctes,
    build_user_cf_ctes,
)
from tests.support import assert_rows, run_sql

TOP10_NEIGHBORS_CTE = build_similarity_ctes("clean", "user_id", "means", 10)
IN_RANGE_RATINGS_CTE = """
stored AS (SELECT user_id, item_id, max(rating) AS rating FROM clean WHERE rating BETWEEN 1 AND 10 GROUP BY ALL),
later AS (
    SELECT user_id, item_id, max(rating) AS rating FROM rating_events ANTI JOIN stored USING (user_id, item_id)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 10 GROUP BY ALL)"""


def select(data_dir: str, query: str, *ctes: str) -> list[tuple]:
    return run_sql(
        f"WITH {', '.join([CLEAN_TABLES_CTE, IN_RANGE_RATINGS_CTE, *ctes])} {query}",
        data_dir,
    )[1]


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


class RatingGraph:
    """Bipartite rating graph stored as arrays of contiguous user and item indices."""

    def __init__(self, rows: list[tuple]):
        self.user_ids, self.user = np.unique(
            [row[0] for row in rows], return_inverse=True
        )
        self.item_ids, self.item = np.unique(
            [row[1] for row in rows], return_inverse=True
        )
        self.n_items, self.n_users = np.bincount(self.user), np.bincount(self.item)

    def step(self, item_mass: np.ndarray) -> np.ndarray:
        user_mass = np.bincount(self.user, (item_mass / self.n_users)[self.item])
        return np.bincount(self.item, (user_mass / self.n_items)[self.user])


def rating_graph_components(rows, data_dir):
    edges = select(data_dir, "SELECT user_id, item_id FROM best")
    adjacency = defaultdict(list)
    for user, item in edges:
        adjacency["user", user].append(("item", item))
        adjacency["item", item].append(("user", user))
    expected, visited = [], set()
    for start in adjacency:
        component, stack = [], [start]
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                component.append(node)
                stack += adjacency[node]
        users = sorted(
            node_id for node_type, node_id in component if node_type == "user"
        )
        expected += [
            (user, users[0], len(users), len(component) - len(users)) for user in users
        ]
    assert_rows(rows, expected)


def dense_rating_core(rows, data_dir):
    core = select(data_dir, "FROM best")
    while core:
        graph = RatingGraph(core)
        keep_mask = (graph.n_items[graph.user] >= 5) & (graph.n_users[graph.item] >= 5)
        if keep_mask.all():
            break
        core = [row for row, keep in zip(core, keep_mask) if keep]
    assert_rows(rows, core)


def item_walk_rank(rows, data_dir):
    graph = RatingGraph(select(data_dir, "FROM best"))
    expected = uniform = np.full(len(graph.item_ids), 1 / len(graph.item_ids))
    for _ in range(200):
        expected = 0.15 * uniform + 0.85 * graph.step(expected)
    items, actual = zip(*sorted(rows))
    assert list(items) == graph.item_ids.tolist()
    assert sum(actual) == pytest.approx(1, abs=1e-12)
    error = float(np.abs(np.array(actual) / expected - 1).max())
    assert error <= 1e-3
    return {"error": error}


def personal_walk_top5(rows, data_dir):
    graph = RatingGraph(select(data_dir, "FROM best"))
    recommendations = defaultdict(list)
    for user, _, item, score in sorted(rows):
        recommendations[user].append((-score, item))
    n_close = captured_mass = optimal_mass = 0
    for (target,) in select(data_dir, "FROM targets SEMI JOIN best USING (user_id)"):
        rated_items = graph.item[graph.user == np.searchsorted(graph.user_ids, target)]
        walk_mass, exact_scores = np.zeros((2, len(graph.item_ids)))
        walk_mass[rated_items] = 1 / len(rated_items)
        for _ in range(10):
            walk_mass = graph.step(walk_mass / 2)
            exact_scores += walk_mass / 2
        exact_scores[rated_items] = 0
        entries = recommendations.pop(target, [])
        assert entries == sorted(entries)
        assert (
            len(entries)
            == len({item for _, item in entries})
            == min(5, np.count_nonzero(exact_scores))
        )
        for neg_score, item in entries:
            exact_score = exact_scores[np.searchsorted(graph.item_ids, item)]
            assert exact_score > 0
            n_close += abs(-neg_score / exact_score - 1) <= 0.25
            captured_mass += exact_score
        optimal_mass += np.sort(exact_scores)[-5:].sum()
    assert not recommendations
    assert n_close >= 0.8 * len(rows)
    assert captured_mass >= 0.95 * optimal_mass
    return {"close": n_close / len(rows), "mass": captured_mass / optimal_mass}


def taste_communities(rows, data_dir):
    members = defaultdict(list)
    community_by_user = {row[0]: row[1] for row in rows}
    rater_counts = defaultdict(lambda: defaultdict(int))
    for user, community in community_by_user.items():
        members[community].append(user)
    for user, item, _ in select(data_dir, "FROM best"):
        rater_counts[community_by_user[user]][item] += 1
    top_items = {
        label: sorted(counts, key=lambda item: (-counts[item], item))[:5]
        for label, counts in rater_counts.items()
    }
    min_user_ids = {label: min(users) for label, users in members.items()}
    assert_rows(
        rows,
        [
            (user, min_user_ids[label], len(members[label]), top_items[label])
            for user, label in community_by_user.items()
        ],
    )

    edges = select(
        data_dir, "SELECT user_id, neighbor_id FROM neighbors", TOP10_NEIGHBORS_CTE
    )
    intra_edge_rate = np.mean(
        [community_by_user[a] == community_by_user[b] for a, b in edges]
    )
    baseline_rate = sum((len(users) / len(rows)) ** 2 for users in members.values())
    assert intra_edge_rate - baseline_rate > 0.2
    return {
        "communities": len(members),
        "largest": max(map(len, members.values())),
        "modularity": intra_edge_rate - baseline_rate,
    }


def approx_user_neighbors(rows, data_dir):
    items_by_user = defaultdict(set)
    rater_counts = defaultdict(int)
    for user, item, _ in select(data_dir, "FROM best"):
        items_by_user[user].add(item)
        rater_counts[item] += 1
    exact = select(
        data_dir, "SELECT user_id, rank, similarity FROM neighbors", TOP10_NEIGHBORS_CTE
    )
    rows = sorted(rows)
    assert [tuple(row[:2]) for row in rows] == sorted(row[:2] for row in exact)
    assert len(
        {(user, neighbor) for user, _, neighbor, _ in rows if user != neighbor}
    ) == len(rows)
    for index, (user, rank, neighbor, similarity) in enumerate(rows):
        overlap = sum(
            1 / np.log1p(rater_counts[item])
            for item in items_by_user[user] & items_by_user[neighbor]
        )
        assert (
            abs(
                similarity
                - overlap
                / np.sqrt(len(items_by_user[user]) * len(items_by_user[neighbor]))
            )
            < 1e-12
        )
        assert rank == 1 or round(similarity, 9) <= round(rows[index - 1][3], 9)
    similarity_ratio = sum(row[3] for row in rows) / sum(row[2] for row in exact)
    assert similarity_ratio >= 0.9
    return {"share": similarity_ratio}


def approx_top5_all_users(rows, data_dir):
    top5_with_ties = """
    SELECT user_id, item_id, n FROM candidates
    JOIN (SELECT user_id, min(round(score, 9)) AS lowest, count(*) AS n FROM top5 GROUP BY ALL) USING (user_id)
    WHERE round(score, 9) >= lowest"""
    top5_with_ties = select(
        data_dir, top5_with_ties, build_user_cf_ctes("clean", "means")
    )
    rated = set(select(data_dir, "SELECT user_id, item_id FROM best"))
    recommended = {(user, item) for user, items in rows for item in items}
    assert sorted(user for user, _ in rows) == sorted({user for user, _ in rated})
    assert all(len(set(items)) == len(items) <= 5 for _, items in rows)
    assert not recommended & rated
    agreement = len(recommended & {row[:2] for row in top5_with_ties}) / sum(
        {user: n for user, _, n in top5_with_ties}.values()
    )
    assert agreement >= 0.8
    return {"agreement": agreement}


def approx_feature_audience(rows, data_dir):
    exact = "SELECT feature_id, count(DISTINCT item_id), count(DISTINCT user_id) FROM links JOIN best USING (item_id)"
    exact = np.array(sorted(select(data_dir, f"{exact} GROUP BY ALL")))
    actual = np.array(sorted(rows))
    assert actual[:, :2].tolist() == exact[:, :2].tolist()
    errors = np.abs(actual[:, 2] - exact[:, 2])
    assert np.mean(errors <= np.maximum(2, 0.05 * exact[:, 2])) >= 0.99
    assert np.all(errors <= np.maximum(4, 0.2 * exact[:, 2]))
    return {"error": float((errors / exact[:, 2]).max())}


def approx_activity_quantiles(rows, data_dir):
    groups = {
        "items_per_user": "best GROUP BY user_id",
        "users_per_item": "best GROUP BY item_id",
        "features_per_item": "links GROUP BY item_id",
        "items_per_feature": "links GROUP BY feature_id",
    }
    degrees = {
        name: np.array(select(data_dir, f"SELECT count(*) FROM {group}"))
        for name, group in groups.items()
    }
    assert_rows(
        [row[:2] for row in rows],
        [(name, percent) for name in groups for percent in (10, 25, 50, 75, 90, 99)],
    )
    for measure, percent, n_keys, value in rows:
        counts = degrees[measure]
        assert n_keys == len(counts) and value in counts
        assert np.sum(counts < value) <= (percent + 0.1) / 100 * n_keys + 1
        assert np.sum(counts <= value) >= (percent - 0.1) / 100 * n_keys - 1


def fit_rating_biases(rows, data_dir):
    stored = select(data_dir, "FROM stored")
    graph = RatingGraph(stored)
    ratings = np.array([row[2] for row in stored])
    mean, item_bias = ratings.mean(), np.zeros(len(graph.item_ids))
    for _ in range(1000):
        user_bias = np.bincount(graph.user, ratings - mean - item_bias[graph.item]) / (
            graph.n_items + 5
        )
        item_bias = np.bincount(graph.item, ratings - mean - user_bias[graph.user]) / (
            graph.n_users + 5
        )
    users = [
        ("user", *row)
        for row in zip(
            graph.user_ids.tolist(), graph.n_items.tolist(), mean + user_bias
        )
    ]
    items = [
        ("item", *row)
        for row in zip(
            graph.item_ids.tolist(), graph.n_users.tolist(), mean + item_bias
        )
    ]
    assert_rows(rows, users + items, tolerance=1e-7)


def factor_rating_prediction(rows, data_dir):
    assert_rows([row[:3] for row in rows], select(data_dir, "FROM later"))
    ratings, predictions = np.array([row[2:] for row in rows]).T
    assert np.all((predictions >= 1) & (predictions <= 10))
    [(mean,)] = select(data_dir, "SELECT avg(rating) FROM stored")
    error_ratio = root_mean_square(ratings - predictions) / root_mean_square(
        ratings - mean
    )
    assert len(rows) < 400 or error_ratio <= 0.9
    return {"error_ratio": error_ratio}


def factor_top5_holdout(rows, data_dir):
    holdout_ctes = build_holdout_ctes("clean")
    held_out = select(
        data_dir,
        "SELECT user_id, list(item_id ORDER BY item_id) FROM held_out GROUP BY ALL",
        holdout_ctes,
    )
    train = set(select(data_dir, "SELECT user_id, item_id FROM train", holdout_ctes))
    known_items = {item for _, item in train}
    assert_rows([row[:2] for row in rows], held_out)
    for user, test_items, items, n_hits in rows:
        assert len(items) == len(known_items.intersection(items)) == 5
        assert not any((user, item) in train for item in items)
        assert n_hits == len(set(items) & set(test_items))
    unseen_sql = """(
        SELECT * FROM (FROM tested, (SELECT item_id, count(DISTINCT user_id) AS n FROM train GROUP BY ALL))
        ANTI JOIN train USING (user_id, item_id))"""
    popular_sql = build_top_k_sql(unseen_sql, "user_id", "n", "item_id", 5)
    baseline_sql = f"SELECT count(*) FROM ({popular_sql}) SEMI JOIN held_out USING (user_id, item_id)"
    hits, [(popular_hits,)] = sum(row[3] for row in rows), select(
        data_dir, baseline_sql, holdout_ctes
    )
    assert len(rows) < 100 or hits >= popular_hits / 2
    return {"hits": hits, "popular_hits": popular_hits}


def like_probability_model(rows, data_dir):
    assert_rows(
        [row[:3] for row in rows],
        select(data_dir, "SELECT user_id, item_id, rating >= 8 FROM later"),
    )
    liked = np.array([row[2] for row in rows])
    probabilities = pd.Series([row[3] for row in rows])
    assert probabilities.between(0, 1).all()
    area_under_roc = (probabilities.rank()[liked].mean() - (liked.sum() + 1) / 2) / (
        ~liked
    ).sum()
    assert len(rows) < 400 or area_under_roc >= 0.72
    return {"area_under_roc": area_under_roc}


def cold_item_rating_model(rows, data_dir):
    items = """
    SELECT item_id, list(feature_id ORDER BY feature_id), mean FROM links
    LEFT JOIN (SELECT item_id, avg(rating) AS mean FROM stored GROUP BY ALL HAVING count(*) >= 5) USING (item_id)
    GROUP BY ALL"""
    items = select(data_dir, items)

    def assign_split(item, mean):
        if mean is None:
            return "cold"
        return (
            "test"
            if md5(f"42:item:{item}".encode()).hexdigest() < "33333334"
            else "train"
        )

    assert_rows(
        [row[:3] for row in rows],
        [(item, assign_split(item, mean), mean) for item, _, mean in items],
    )
    features_by_item = {item: tuple(features) for item, features, _ in items}
    assert len({(features_by_item[row[0]], row[3]) for row in rows}) == len(
        set(features_by_item.values())
    )
    assert all(1 <= row[3] <= 10 for row in rows)
    means, predictions = np.array([row[2:] for row in rows if row[1] == "test"]).T
    train_mean = np.mean([row[2] for row in rows if row[1] == "train"])
    error_ratio = root_mean_square(means - predictions) / root_mean_square(
        means - train_mean
    )
    assert len(means) < 200 or error_ratio <= 0.95
    return {"error_ratio": error_ratio}


def user_taste_clusters(rows, data_dir):
    counts = select(
        data_dir,
        "SELECT user_id, feature_id, count(*) FROM best JOIN links USING (item_id) GROUP BY ALL",
    )
    graph, values = RatingGraph(counts), np.array(
        [row[2] for row in counts], dtype=float
    )
    values /= np.sqrt(np.bincount(graph.user, values**2))[graph.user]
    users, n_features, clusters, distances = map(np.array, zip(*sorted(rows)))
    assert (
        users.tolist() == graph.user_ids.tolist()
        and n_features.tolist() == graph.n_items.tolist()
    )
    assert set(clusters) <= set(range(20))

    def compute_centroid_distances(member_mask: np.ndarray) -> np.ndarray:
        centroid = (
            np.bincount(graph.item, values * member_mask[graph.user])
            / member_mask.sum()
        )
        return (
            1
            - 2 * np.bincount(graph.user, values * centroid[graph.item])
            + centroid @ centroid
        )

    cluster_ids = np.unique(clusters)
    distance_matrix = np.array(
        [compute_centroid_distances(clusters == cluster) for cluster in cluster_ids]
    )
    assert np.allclose(
        distances,
        distance_matrix[np.searchsorted(cluster_ids, clusters), np.arange(len(users))],
        atol=1e-9,
    )
    converged_fraction = np.mean(distances <= distance_matrix.min(axis=0) + 1e-8)
    distance_ratio = (
        distances.mean() / compute_centroid_distances(np.ones(len(users))).mean()
    )
    assert converged_fraction >= 0.95
    assert len(users) < 200 or (len(cluster_ids) >= 10 and distance_ratio <= 0.95)
    return {
        "settled": converged_fraction,
        "distance_ratio": distance_ratio,
        "clusters": len(cluster_ids),
    }


def learned_reranker_top5(rows, data_dir):
    ctes = build_holdout_ctes("clean"), build_user_cf_ctes("train", "tested")
    first_stage_sql = f"""
    SELECT user_id, test_items, item_ids, average_precision FROM lists JOIN ({build_average_precision_sql("top5")}) USING (user_id)
    JOIN (SELECT user_id, list(item_id ORDER BY item_id) AS test_items FROM held_out GROUP BY ALL) USING (user_id)"""
    assert_rows([row[:4] for row in rows], select(data_dir, first_stage_sql, *ctes))
    candidates = set(select(data_dir, "SELECT user_id, item_id FROM candidates", *ctes))
    for user, test_items, cf_items, _, items, avg_precision, *_ in rows:
        assert len(set(items)) == len(cf_items) and all(
            (user, item) in candidates for item in items
        )
        hit_ranks = [rank for rank, item in enumerate(items, 1) if item in test_items]
        assert avg_precision == pytest.approx(
            sum(n / rank for n, rank in enumerate(hit_ranks, 1)) / 5
        )
    map_before, map_after = np.mean([(row[3], row[5]) for row in rows], axis=0)
    assert all(tuple(row[6:]) == pytest.approx((map_before, map_after)) for row in rows)
    assert len(rows) < 100 or map_after > map_before
    return {"map_before": map_before, "map_after": map_after}


def item_embedding_neighbors(rows, data_dir):
    contexts = defaultdict(set)
    contexts_sql = "SELECT item_id, 'user', user_id FROM best UNION SELECT item_id, 'feature', feature_id FROM links"
    for item, *context in select(data_dir, contexts_sql):
        contexts[item].add(tuple(context))
    rows = sorted(rows)
    assert [tuple(row[:2]) for row in rows] == [
        (item, rank) for item in sorted(contexts) for rank in range(1, 11)
    ]
    assert len(
        {(item, neighbor) for item, _, neighbor, _ in rows if item != neighbor}
    ) == len(rows)
    assert all(
        row[1] == 1 or row[3] <= prev_row[3] + 1e-9
        for prev_row, row in zip(rows, rows[1:])
    )

    def compute_related_rate(neighbors) -> float:
        return float(
            np.mean(
                [
                    not contexts[row[0]].isdisjoint(contexts[other])
                    for row, other in zip(rows, neighbors)
                ]
            )
        )

    neighbors = [row[2] for row in rows]
    related_rate = compute_related_rate(neighbors)
    baseline_rate = compute_related_rate(
        np.random.default_rng(0).permutation(neighbors)
    )
    related_items = (
        (b for b in contexts if a != b and contexts[a] & contexts[b]) for a in contexts
    )
    max_rate = np.mean([len(list(islice(items, 10))) / 10 for items in related_items])
    assert related_rate - baseline_rate > 0.8 * (max_rate - baseline_rate)
    return {"related": related_rate, "by_chance": baseline_rate, "attainable": max_rate}


def run_difference_intervals(rows, data_dir):
    liked = set(
        select(data_dir, "SELECT user_id, item_id FROM rating_events WHERE rating >= 8")
    )
    targets = [user for (user,) in select(data_dir, "FROM targets")]
    avg_precision = defaultdict(lambda: defaultdict(float))
    for run, user, items in select(data_dir, "FROM latest", LATEST_LISTS_CTE):
        hit_ranks = [
            rank for rank, item in enumerate(items[:5], 1) if (user, item) in liked
        ]
        avg_precision[run][user] = (
            sum(n / rank for n, rank in enumerate(hit_ranks, 1)) / 5
        )
    assert sorted(tuple(row[:2]) for row in rows) == list(
        combinations(sorted(avg_precision), 2)
    )
    for row in rows:
        a, b = (
            np.array([avg_precision[run][user] for user in targets]) for run in row[:2]
        )
        assert tuple(row[2:6]) == pytest.approx(
            (len(targets), np.count_nonzero((a - b).round(9)), a.mean(), b.mean())
        )
        bootstrap_means = (
            np.random.default_rng(1).choice(a - b, (5000, len(targets))).mean(axis=1)
        )
        low, high = np.percentile(bootstrap_means, [2.5, 97.5])
        assert row.low <= row.high
        assert row.n_differing < 30 or max(
            abs(row.low - low), abs(row.high - high)
        ) <= 0.05 * (high - low)
