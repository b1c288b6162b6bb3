"""Association rule mining over liked items, with one- or two-item antecedents and a single consequent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemesh.operators.ratings import liked_pairs
from tastemesh.operators.relational import (
    salted_join,
    join_skewed,
    salt_bucket_count,
    summarize,
    top_k,
    union_all,
)
from tastemesh.sources.scratch import materialize

ITEMS_PER_SALT_BUCKET = 256


def association_rules(
    ratings: DataFrame, min_support: int = 5, min_confidence: float = 0.5
) -> DataFrame:
    """Return ``antecedent, item_id, n_users, confidence, lift`` for every rule that meets both thresholds.

    A user's basket is their distinct liked items. ``antecedent`` is one or two ascending ids joined
    by a space, and ``n_users`` is the support count: the number of baskets containing all of the rule's items.
    """
    liked = materialize(liked_pairs(ratings))
    item_counts = summarize(liked, "item_id", n_item="count(*)")

    pair_occurrences = materialize(
        _frequent_pairs(
            liked.selectExpr("0L AS context", "user_id", "item_id"), min_support
        )
    )
    pairs = summarize(pair_occurrences, ["rarer", "commoner"], n_users="count(*)")
    pairs = pairs.selectExpr("sort_array(array(rarer, commoner)) AS items", "n_users")

    # A frequent triple is a frequent pair in the conditional database of its least frequent item.
    conditional = pair_occurrences.selectExpr(
        "rarer AS context", "user_id", "commoner AS item_id"
    )
    triples = summarize(
        _frequent_pairs(conditional, min_support),
        ["context", "rarer", "commoner"],
        n_users="count(*)",
    )
    triples = triples.selectExpr(
        "sort_array(array(context, rarer, commoner)) AS items", "n_users"
    )

    rules = pairs.unionByName(triples).selectExpr(
        "items", "n_users", "explode(items) AS item_id"
    )
    rules = rules.selectExpr(
        "array_remove(items, item_id) AS items", "item_id", "n_users"
    )
    antecedents = item_counts.selectExpr(
        "array(item_id) AS items", "n_item AS n_antecedent"
    ).unionByName(pairs.selectExpr("items", "n_users AS n_antecedent"))
    rules = join_skewed(rules, antecedents, "items").selectExpr(
        "*", "n_users / n_antecedent AS confidence"
    )
    rules = join_skewed(
        rules.filter(f"confidence >= {min_confidence}D"), item_counts, "item_id"
    )
    return rules.withColumn(
        "n_baskets", summarize(liked, n="count(DISTINCT user_id)").scalar()
    ).selectExpr(
        "array_join(CAST(items AS ARRAY<STRING>), ' ') AS antecedent",
        "item_id",
        "n_users",
        "confidence",
        "confidence * n_baskets / n_item AS lift",
    )


def _frequent_pairs(df: DataFrame, min_support: int) -> DataFrame:
    """Return one row per user and item pair, for pairs in at least ``min_support`` baskets of a ``context``.

    Pair generation is quadratic in basket size, so each item's rows in its ``min_support - 1`` largest
    baskets are excluded from the self-join. The smallest basket containing a frequent pair is excluded for
    neither item, so the pair is still generated. Excluded rows are then only checked against candidate pairs.
    """
    item_key = ["context", "item_id"]
    basket_key = ["context", "user_id"]
    frequent_items = summarize(df, item_key, support="count(*)").filter(
        f"support >= {min_support}"
    )
    df = join_skewed(df, frequent_items, item_key)
    df = materialize(
        join_skewed(
            df,
            summarize(df, basket_key, size="count(*)").filter("size > 1"),
            basket_key,
        )
    )
    excluded = top_k(df, item_key, "size DESC, user_id", min_support - 1).select(
        *item_key, "user_id"
    )
    included = df.join(excluded, [*item_key, "user_id"], "left_anti")

    def select_item_as(items: DataFrame, alias: str, *extra_cols: str) -> DataFrame:
        return items.selectExpr(*basket_key, f"item_id AS {alias}", *extra_cols)

    pair_key = ["context", "rarer", "commoner"]
    pairs = salted_join(
        select_item_as(included, "rarer", "size", "support AS rarer_support"),
        select_item_as(included, "commoner", "size", "support AS commoner_support"),
        basket_key,
        salt_bucket_count("size", ITEMS_PER_SALT_BUCKET),
        "commoner",
    )
    is_ordered = "rarer_support < commoner_support OR (rarer_support = commoner_support AND rarer < commoner)"
    pairs = materialize(pairs.filter(is_ordered).select(*pair_key, "user_id"))
    candidates = pairs.select(*pair_key).distinct()

    def look_up_pairs(
        excluded_col: str, other_col: str, other_items: DataFrame
    ) -> DataFrame:
        baskets = join_skewed(
            candidates,
            select_item_as(excluded, excluded_col),
            ["context", excluded_col],
        )
        return join_skewed(
            baskets,
            select_item_as(other_items, other_col),
            [*basket_key, other_col],
            "left_semi",
        )

    occurrences = union_all(
        [
            pairs,
            look_up_pairs("rarer", "commoner", df),
            look_up_pairs("commoner", "rarer", included),
        ]
    )
    occurrences = materialize(occurrences)
    frequent_pairs = summarize(occurrences, pair_key, n_users="count(*)").filter(
        f"n_users >= {min_support}"
    )
    return join_skewed(occurrences, frequent_pairs, pair_key, "left_semi")
