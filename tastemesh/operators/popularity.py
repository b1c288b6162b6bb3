"""Popularity: ranking the catalogue, recommending top items and backfilling short lists.

An item's popularity is its number of rating rows, including duplicates, regardless of rating value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.draws import DEFAULT_SEED, draw
from tastemesh.operators.ratings import rated_pairs
from tastemesh.operators.relational import (
    explode_range,
    global_top_n,
    join_skewed,
    number_rows,
    summarize,
    top_k,
)
from tastemesh.operators.voting import LIST_LENGTH

POOL_SIZE = 100
POPULARITY_ORDER = ("-n_ratings", "item_id")


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count the rating rows per item as ``item_id, n_ratings``."""
    return summarize(ratings, "item_id", n_ratings="count(*)")


def rank_catalogue(ratings: DataFrame) -> DataFrame:
    """Return ``item_id, n_ratings, n_users, popularity_rank`` for every rated item."""
    counts = summarize(
        ratings, "item_id", n_ratings="count(*)", n_users="count(DISTINCT user_id)"
    )
    return number_rows(counts, POPULARITY_ORDER, "popularity_rank")


def popular_pool(ratings: DataFrame, size: int = POOL_SIZE) -> DataFrame:
    """Return ``item_id, n_ratings, rank`` for the ``size`` most popular items."""
    return global_top_n(rating_counts(ratings), POPULARITY_ORDER, size)


def fill_lists(
    lists: DataFrame,
    ratings: DataFrame,
    key: str = "user_id",
    n: int = LIST_LENGTH,
    pool_size: int = POOL_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``filled_ids``: the first ``n`` of ``item_ids``, with empty positions backfilled from the popular pool.

    Each empty position is sampled uniformly and independently, determined by ``seed``, the list's ``key``
    and the position. A sampled item may be a duplicate or already rated by the user. Positions stay null
    if ``ratings`` is empty.
    """
    pool = summarize(
        popular_pool(ratings, pool_size),
        ids="sort_array(collect_list(struct(rank, item_id))).item_id",
    )
    sampled = f"get(pool, int(try_mod({draw(seed, 'fill', key, 'place')}, size(pool))))"
    return lists.select("*", pool.scalar().alias("pool")).select(
        *lists.columns,
        F.expr(
            f"transform(sequence(1, {n}), place -> coalesce(get(item_ids, place - 1), {sampled})) AS filled_ids"
        ),
    )


def top_unseen_items(
    rankings: DataFrame, start_positions: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Return the first ``n`` items in ``rankings`` that each user has not seen.

    ``rankings`` numbers its items with a consecutive ``position``; ``start_positions`` gives the
    ``position`` where each ``user_id`` starts. A user who has seen m items needs at most m + n positions,
    and only seen items within that range extend the scan, so most users scan just ``n`` positions.
    The result has ``user_id, rank`` and the columns of ``rankings``.
    """
    start_positions = start_positions.selectExpr("user_id", "position AS start")
    seen = join_skewed(
        join_skewed(seen, start_positions, "user_id"),
        rankings.select("item_id", "position"),
        "item_id",
    )
    skipped = join_skewed(
        seen, summarize(seen, "user_id", n_seen="count(*)"), "user_id"
    )
    skipped = skipped.filter(f"position BETWEEN start AND start + n_seen + {n}").select(
        "user_id", "position"
    )
    scan_ranges = start_positions.join(
        summarize(skipped, "user_id", n_skipped="count(*)"), "user_id", "left"
    )
    offsets = explode_range(
        scan_ranges, "user_id", f"coalesce(n_skipped, 0) + {n}", "step"
    )
    candidates = offsets.selectExpr("user_id", "start + step - 1 AS position")
    unseen = candidates.join(skipped, ["user_id", "position"], "left_anti")
    return join_skewed(top_k(unseen, "user_id", "position", n), rankings, "position")


def recommend_popular(
    ratings: DataFrame, targets: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each target's ``n`` most popular unrated items as ``user_id, rank, item_id, n_ratings``."""
    ranking = number_rows(rating_counts(ratings), POPULARITY_ORDER, "position")
    unseen = top_unseen_items(
        ranking,
        targets.selectExpr("user_id", "1L AS position"),
        rated_pairs(ratings),
        n,
    )
    return unseen.select("user_id", "rank", "item_id", "n_ratings")
