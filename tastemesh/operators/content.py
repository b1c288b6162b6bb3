"""Content-based matching on item features, which also covers cold-start items with no ratings.

``features`` always means distinct ``item_id, feature_id`` rows without nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemesh.functions.scores import jaccard
from tastemesh.operators.overlap import OverlapIndex, TuningConfig
from tastemesh.operators.profiles import feature_counts
from tastemesh.operators.ratings import deduplicate_ratings, item_means, rated_pairs
from tastemesh.operators.relational import join_skewed, top_k
from tastemesh.operators.voting import LIST_LENGTH
from tastemesh.sources.scratch import materialize


def _build_catalogue_index(features: DataFrame, tuning: TuningConfig) -> OverlapIndex:
    return OverlapIndex(
        materialize(features.selectExpr("item_id AS entry", "feature_id AS key")),
        tuning,
    )


def similar_items(
    features: DataFrame,
    k: int = 10,
    min_similarity: float = 0.3,
    tuning: TuningConfig | None = None,
) -> DataFrame:
    """Return ``item_id, rank, neighbor_id, n_shared, similarity``: the ``k`` nearest items by Jaccard similarity."""
    index = _build_catalogue_index(features, tuning or TuningConfig.for_top(k))
    matches = index.best_matches(
        index.entries_as_probes("1"), jaccard, k, at_least=min_similarity
    )
    return matches.selectExpr(
        "probe AS item_id",
        "rank",
        "entry AS neighbor_id",
        "n_shared",
        "score AS similarity",
    )


def recommend_by_content(
    ratings: DataFrame,
    features: DataFrame,
    targets: DataFrame,
    n: int = LIST_LENGTH,
    tuning: TuningConfig | None = None,
) -> DataFrame:
    """Return ``user_id, rank, item_id, score`` for the ``n`` unrated items that best match each target's profile.

    Features are TF-IDF weighted: the number of the user's rated items with the feature, times
    ``ln(1 + total items / items with the feature)``. An item's score is the sum of its feature weights,
    divided by the square root of its feature count.
    """
    index = _build_catalogue_index(features, tuning or TuningConfig.for_top(n))
    n_items = index.rows.select("entry").distinct().count()
    histories = materialize(
        join_skewed(rated_pairs(ratings), targets, "user_id", "left_semi")
    )
    profiles = feature_counts(
        histories, index.rows.selectExpr("entry AS item_id", "key AS feature_id")
    )
    probes = index.weighted_probes(
        profiles.selectExpr("user_id AS probe", "feature_id AS key", "n_items"),
        f"n_items * ln(1 + {n_items}D / holders)",
        excluded=histories.selectExpr("user_id AS probe", "item_id AS entry"),
    )
    matches = index.best_matches(
        probes, lambda overlap, _, entry_size: overlap / entry_size**0.5, n
    )
    return matches.selectExpr("probe AS user_id", "rank", "entry AS item_id", "score")


def top_items_per_feature(
    ratings: DataFrame, features: DataFrame, n: int = LIST_LENGTH, min_users: int = 5
) -> DataFrame:
    """Return each feature's top ``n`` items by mean rating, among items rated by at least ``min_users`` users."""
    eligible_items = item_means(deduplicate_ratings(ratings)).filter(
        f"n_users >= {min_users}"
    )
    top_items = top_k(
        join_skewed(features, eligible_items, "item_id"),
        "feature_id",
        "mean_rating DESC, item_id",
        n,
    )
    return top_items.select("feature_id", "rank", "item_id", "n_users", "mean_rating")
