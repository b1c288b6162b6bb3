"""Predict an item's mean rating from its features alone, so that cold-start items can be ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemesh.functions.draws import DEFAULT_SEED, is_sampled
from tastemesh.functions.scores import MID_RATING, clip_to_rating_scale, rank_key
from tastemesh.operators.linear import solve
from tastemesh.operators.ratings import item_means
from tastemesh.operators.relational import join_skewed, summarize
from tastemesh.sources.scratch import materialize, materialize_measured


def predict_item_means(
    unique_ratings: DataFrame,
    features: DataFrame,
    min_users: int = 5,
    test_fraction: float = 0.2,
    reg_param: float = 15.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``item_id, role, mean_rating, prediction`` for every item with at least one feature.

    Items with fewer than ``min_users`` raters are ``cold`` and have a null mean. Of the remaining items,
    ``test_fraction`` are held out as ``test`` and the rest ``train`` a ridge regression with one weight
    per feature. The weights stay in a DataFrame, so the number of features is not limited.
    """
    features = materialize(features)
    means = item_means(unique_ratings).filter(f"n_users >= {min_users}")
    is_test = is_sampled(test_fraction, seed, "item", "item_id")
    role = f"CASE WHEN mean_rating IS NULL THEN 'cold' WHEN {is_test} THEN 'test' ELSE 'train' END AS role"
    items, train_stats = materialize_measured(
        features.select("item_id")
        .distinct()
        .join(means, "item_id", "left")
        .selectExpr("item_id", role, "mean_rating"),
        mean=f"coalesce(avg(if(role = 'train', mean_rating, NULL)), {MID_RATING}D)",
    )

    examples = join_skewed(features, items.filter("role = 'train'"), "item_id")
    examples = materialize(
        examples.selectExpr("feature_id AS id", "item_id", "mean_rating")
    )
    equations = summarize(
        examples,
        "id",
        diagonal=f"{reg_param}D",
        scale=f"count(*) + {reg_param}D",
        goal=f"sum(mean_rating - {train_stats['mean']}D)",
        tolerance=f"0.02D * (count(*) + {reg_param}D)",
    )
    weights = solve(
        equations, examples.selectExpr("id", "item_id AS via", "-1D AS factor")
    )

    # Fixed-point weights (scaled by 1e9) sum exactly, so equal feature sets get equal predictions in any row order.
    weights = weights.selectExpr(
        "id AS feature_id", f"{rank_key('value')} AS billionths"
    )
    weight_sums = summarize(
        join_skewed(features, weights, "feature_id"),
        "item_id",
        shift="sum(billionths) / 1e9",
    )
    prediction = clip_to_rating_scale(f"{train_stats['mean']}D + coalesce(shift, 0D)")
    return items.join(weight_sums, "item_id", "left").selectExpr(
        *items.columns, f"{prediction} AS prediction"
    )
