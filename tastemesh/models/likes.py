"""Predict the probability that a user likes an item from rating statistics and feature profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemesh.functions.packed import (
    Segments,
    flatten_lists,
    chunk_by_cost,
    list_lengths,
    hash_lookup,
    factorize,
)
from tastemesh.functions.scores import MIN_LIKED_RATING, MID_RATING
from tastemesh.models.logistic import fit_probability
from tastemesh.operators.blocks import map_with_lists
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.operators.relational import join_skewed, repartition_by_keys, summarize
from tastemesh.sources.scratch import materialize, materialize_measured

SIGNALS = ("item_effect", "user_effect", "feature_effect", "taste_effect")
PRIOR_RATINGS = 3
LONGEST_PACKED = 200_000


def predict_like_probabilities(
    unique_ratings: DataFrame, features: DataFrame, query_pairs: DataFrame
) -> DataFrame:
    """Return ``user_id, item_id, probability`` for ``query_pairs``, which must be distinct and unrated.

    Fits a logistic regression on four signals: item bias relative to the global mean, user bias on top
    of that, how items with the same features are rated overall, and how this user rates them. Signals
    are computed leave-one-out, excluding each training pair's own rating, so the model sees the same
    kind of input during training and prediction.
    """
    rows = unique_ratings.unionByName(
        query_pairs.select(*USER_ITEM_KEY), allowMissingColumns=True
    )
    rows, global_stats = materialize_measured(
        rows, mean=f"coalesce(avg(rating), {MID_RATING}D)"
    )
    rows = rows.selectExpr("*", f"rating - {global_stats['mean']}D AS excess")
    rows = _with_effect(rows, "item_id", "excess", "item_effect")
    rows = materialize(
        _with_effect(rows, "user_id", "excess - item_effect", "user_effect")
    )

    rows = join_skewed(rows, _feature_effects(rows, features), "item_id", "left").join(
        _user_feature_effects(rows, features), USER_ITEM_KEY, "left"
    )
    rows = materialize(rows.fillna(0.0, list(SIGNALS)))
    probability = fit_probability(
        rows.filter("rating IS NOT NULL"), SIGNALS, f"rating >= {MIN_LIKED_RATING}"
    )
    return rows.filter("rating IS NULL").selectExpr(
        *USER_ITEM_KEY, f"{probability} AS probability"
    )


def _with_leave_one_out_stats(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """Add the sum and count of ``value`` over the other rows of the same group, ignoring nulls."""
    totals = summarize(
        rows, by, total=f"coalesce(sum({value}), 0D)", n=f"count({value})"
    )
    return join_skewed(rows, totals, by).selectExpr(
        *rows.columns,
        f"total - coalesce({value}, 0D) AS others_total",
        f"n - int({value} IS NOT NULL) AS n_others",
    )


def _with_effect(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    effect = f"others_total / (n_others + {PRIOR_RATINGS}) AS {name}"
    return _with_leave_one_out_stats(rows, [key], value).selectExpr(
        *rows.columns, effect
    )


def _feature_effects(rows: DataFrame, features: DataFrame) -> DataFrame:
    """For each item, compute the smoothed mean bias of the other items that share its features."""
    item_biases = summarize(
        rows, "item_id", standing=f"sum(excess) / (count(excess) + {PRIOR_RATINGS})"
    )
    feature_stats = _with_leave_one_out_stats(
        join_skewed(features, item_biases, "item_id"), ["feature_id"], "standing"
    )
    return summarize(
        feature_stats,
        "item_id",
        feature_effect=f"avg(others_total / (n_others + {PRIOR_RATINGS}))",
    )


def _user_feature_effects(rows: DataFrame, features: DataFrame) -> DataFrame:
    """For each user-item pair, compute the user's smoothed mean residual on other items with shared features."""
    residuals = rows.selectExpr(
        *USER_ITEM_KEY, "excess - item_effect - user_effect AS surprise"
    )
    counts = summarize(rows, "user_id", n="count(*)")
    counts, stats = materialize_measured(
        counts, total="coalesce(sum(n), 0)", most="coalesce(max(n), 0)"
    )
    heavy_users = counts.filter(f"n > {LONGEST_PACKED}").select("user_id")
    packable = (
        join_skewed(residuals, heavy_users, "user_id", "left_anti")
        if stats["most"] > LONGEST_PACKED
        else residuals
    )
    users = summarize(
        repartition_by_keys(packable, "user_id"),
        "user_id",
        own="collect_list(struct(item_id, surprise))",
    )
    users = materialize(users.select("user_id", "own.item_id", "own.surprise"))
    lists, list_stats = materialize_measured(
        summarize(features, "item_id", features="collect_list(feature_id)"),
        n="coalesce(avg(size(features)), 0D)",
    )
    n_elements = int(stats["total"] * (1 + list_stats["n"]))
    schema = "user_id BIGINT, item_id BIGINT, taste_effect DOUBLE"
    effects = map_with_lists(
        users,
        "user_id",
        "explode(item_id) AS item_id",
        lists,
        n_elements,
        _user_feature_effects_in_block,
        schema,
    )
    if stats["most"] <= LONGEST_PACKED:
        return effects
    return effects.unionByName(
        _user_feature_effects_by_rows(
            join_skewed(residuals, heavy_users, "user_id", "left_semi"), features
        )
    )


def _user_feature_effects_in_block(users: pa.Table, lists: pa.Table) -> Iterator[dict]:
    """Compute ``_user_feature_effects`` for a block of user histories and their items' feature lists."""
    user_ids = users["user_id"].to_numpy()
    item_ids = flatten_lists(users["item_id"])
    residuals = flatten_lists(users["surprise"])
    histories = Segments(list_lengths(users["item_id"]))
    item_features = Segments(np.append(list_lengths(lists["features"]), 0))
    item_idx, (features, codes) = hash_lookup(
        lists["item_id"].to_numpy(), item_ids
    ), factorize(flatten_lists(lists["features"]))
    for chunk in chunk_by_cost(
        np.add.reduceat(item_features.sizes[item_idx] + 1, histories.starts)
    ):
        user_idx, pair_idx = histories.members(chunk)
        row_idx, feature_idx = item_features.members(item_idx[pair_idx])
        group_ids, exploded_residuals = (
            factorize(user_idx[row_idx] * len(features) + codes[feature_idx])[1],
            residuals[pair_idx][row_idx],
        )
        total, n = (
            np.bincount(
                row_idx,
                np.bincount(group_ids, values)[group_ids] - values,
                len(pair_idx),
            )
            for values in (
                np.nan_to_num(exploded_residuals),
                ~np.isnan(exploded_residuals),
            )
        )
        effects = {
            "user_id": user_ids[chunk][user_idx],
            "item_id": item_ids[pair_idx],
            "taste_effect": total / (n + PRIOR_RATINGS),
        }
        yield {name: values[n > 0] for name, values in effects.items()}


def _user_feature_effects_by_rows(
    residuals: DataFrame, features: DataFrame
) -> DataFrame:
    """Compute ``_user_feature_effects`` with one row per pair and feature, to spread large histories across tasks."""
    pair_features = join_skewed(residuals, features, "item_id")
    stats = _with_leave_one_out_stats(
        pair_features, ["user_id", "feature_id"], "surprise"
    ).filter("n_others > 0")
    return summarize(
        stats,
        USER_ITEM_KEY,
        taste_effect=f"sum(others_total) / (sum(n_others) + {PRIOR_RATINGS})",
    )
