"""Data quality checks for model inputs and for recommendation lists before delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.scores import MAX_RATING, MIN_RATING
from tastemesh.operators.lists import get_latest_lists, explode_lists
from tastemesh.operators.popularity import POOL_SIZE, popular_pool, rating_counts
from tastemesh.operators.ratings import USER_ITEM_KEY, rated_pairs
from tastemesh.operators.relational import join_skewed, summarize, union_all
from tastemesh.operators.voting import LIST_LENGTH
from tastemesh.sources.tables import IS_COMPLETE_RATING

PERCENTILES = (10, 25, 50, 75, 90, 99)


def _line_up(keys: Sequence[str], *count_dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of counts on ``keys``, filling missing counts with 0."""
    count_cols = [name for df in count_dfs for name in df.columns if name not in keys]
    unioned = count_dfs[0]
    for df in count_dfs[1:]:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    return summarize(
        unioned, keys, **{name: f"coalesce(sum({name}), 0)" for name in count_cols}
    )


def audit_input_quality(
    raw_ratings: DataFrame, features: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return one row counting nulls, out-of-range ratings, duplicate pairs and IDs unmatched across inputs."""
    ratings = raw_ratings.filter(IS_COMPLETE_RATING)
    row_stats = summarize(
        raw_ratings,
        n_rows="count(*)",
        n_null_rows=f"count_if(NOT ({IS_COMPLETE_RATING}))",
        n_off_scale=f"count_if({IS_COMPLETE_RATING} AND rating NOT BETWEEN {MIN_RATING} AND {MAX_RATING})",
    )
    pair_stats = summarize(
        summarize(
            ratings,
            USER_ITEM_KEY,
            repeats="count(*) > 1",
            conflicts="min(rating) < max(rating)",
        ),
        n_pairs="count(*)",
        n_repeated_pairs="count_if(repeats)",
        n_conflicting_pairs="count_if(conflicts)",
    )
    item_refs = ratings.selectExpr("item_id", "true AS rated")
    item_refs = item_refs.unionByName(features.selectExpr("item_id", "false AS rated"))
    item_stats = summarize(
        summarize(
            item_refs, "item_id", only_rated="min(rated)", ever_rated="max(rated)"
        ),
        n_items_without_features="count_if(only_rated)",
        n_unrated_items="count_if(NOT ever_rated)",
    )
    unknown_targets = targets.join(
        ratings.select("user_id").distinct(), "user_id", "left_anti"
    )
    return _line_up(
        (),
        row_stats,
        pair_stats,
        item_stats,
        summarize(unknown_targets, n_unknown_targets="count(*)"),
    )


def activity_quantiles(
    pairs: DataFrame,
    features: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute degree quantiles for both sides of the user-item and item-feature graphs.

    The quantiles are approximate, with a rank error of ``1 / accuracy``.
    """
    degree_specs = {
        "items_per_user": (pairs, "user_id"),
        "users_per_item": (pairs, "item_id"),
        "features_per_item": (features, "item_id"),
        "items_per_feature": (features, "feature_id"),
    }
    degrees = union_all(
        summarize(edges, key, n="count(*)").selectExpr(f"'{measure}' AS measure", "n")
        for measure, (edges, key) in degree_specs.items()
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = summarize(
        degrees,
        "measure",
        n_keys="count(*)",
        quantiles=f"percentile_approx(n, array({fractions}), {accuracy})",
    )
    rows = quantiles.selectExpr(
        "measure", "n_keys", "posexplode(quantiles) AS (place, value)"
    )
    return rows.selectExpr(
        "measure",
        f"array({', '.join(map(str, percentiles))})[place] AS percent",
        "n_keys",
        "value",
    )


def estimate_feature_audience(
    ratings: DataFrame, features: DataFrame, sketch_bits: int = 13
) -> DataFrame:
    """Count each feature's rated items and estimate the number of distinct users who rated any of them.

    Each item's raters are aggregated into one HyperLogLog sketch before the join, so ratings never
    fan out across features. The standard error is about 1.2% at 13 bits.
    """
    rater_sketches = summarize(
        ratings, "item_id", raters=f"hll_sketch_agg(user_id, {sketch_bits})"
    )
    return summarize(
        join_skewed(features, rater_sketches, "item_id"),
        "feature_id",
        n_rated_items="count(*)",
        n_users="greatest(1L, hll_sketch_estimate(hll_union_agg(raters)))",
    )


def audit_lists(
    served: DataFrame,
    ratings: DataFrame,
    features: DataFrame,
    targets: DataFrame,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """For each run, count the latest lists that violate each delivery rule and the target users with no list."""
    list_key = ["run_name", "user_id"]
    latest_lists = get_latest_lists(served)
    list_stats = summarize(
        join_skewed(
            latest_lists,
            targets.selectExpr("user_id", "true AS is_target"),
            "user_id",
            "left",
        ),
        "run_name",
        n_lists="count(*)",
        n_not_targets="count_if(is_target IS NULL)",
        n_wrong_length=f"count_if(size(item_ids) != {n})",
        n_with_repeat="count_if(size(array_distinct(item_ids)) < size(item_ids))",
    )
    entries = explode_lists(latest_lists)
    known_items = (
        ratings.select("item_id").unionByName(features.select("item_id")).distinct()
    )
    with_rated = (
        join_skewed(entries, rated_pairs(ratings), USER_ITEM_KEY, "left_semi")
        .select(*list_key)
        .distinct()
    )
    with_unknown = (
        join_skewed(entries, known_items, "item_id", "left_anti")
        .select(*list_key)
        .distinct()
    )
    counts = _line_up(
        ["run_name"],
        list_stats,
        summarize(served, "run_name", n_served="count(*)"),
        summarize(with_rated, "run_name", n_with_rated="count(*)"),
        summarize(with_unknown, "run_name", n_with_unknown="count(*)"),
    )
    return counts.withColumn(
        "n_targets", summarize(targets, n="count(*)").scalar()
    ).selectExpr(
        "run_name",
        "n_lists",
        "n_served - n_lists AS n_superseded",
        "n_targets - (n_lists - n_not_targets) AS n_missing_targets",
        "n_not_targets",
        "n_wrong_length",
        "n_with_repeat",
        "n_with_rated",
        "n_with_unknown",
    )


def measure_popularity_bias(
    lists: DataFrame, ratings: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Measure coverage of the rated catalogue and exposure inequality for each run's top ``n`` recommendations.

    The Gini coefficient normally requires sorting the whole catalogue by exposure. Items with equal exposure
    are adjacent in that order, so it is computed from the small histogram of exposure counts instead.
    """
    catalogue = rating_counts(ratings)
    pool = popular_pool(ratings, POOL_SIZE).selectExpr("item_id", "true AS in_pool")
    exposures = summarize(
        explode_lists(lists, n), ["run_name", "item_id"], exposure="count(*)"
    )
    exposures = join_skewed(exposures, catalogue, "item_id").join(
        F.broadcast(pool), "item_id", "left"
    )
    histogram = summarize(
        exposures,
        ["run_name", "exposure"],
        n_items="count(*)",
        popularity="sum(n_ratings)",
        n_in_pool="count(in_pool)",
    ).selectExpr(
        "*",
        "sum(n_items) OVER (PARTITION BY run_name ORDER BY exposure DESC) - n_items AS n_shown_more",
    )
    totals = summarize(
        histogram,
        "run_name",
        n_slots="sum(exposure * n_items)",
        n_shown="sum(n_items)",
        popularity="sum(double(exposure) * popularity)",
        pool_slots="sum(exposure * n_in_pool)",
        depth="sum(double(exposure) * n_items * (2 * n_shown_more + n_items))",
    )
    return totals.withColumn(
        "n_catalogue", summarize(catalogue, n="count(*)").scalar()
    ).selectExpr(
        "run_name",
        "n_slots",
        "n_shown / n_catalogue AS coverage",
        "popularity / n_slots AS mean_popularity",
        "pool_slots / n_slots AS top100_share",
        "1 - depth / n_catalogue / n_slots AS gini",
    )
