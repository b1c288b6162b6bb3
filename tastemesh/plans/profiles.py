"""Profile export job: write each user, item and feature profile as a separate keyed export."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators import profiles
from tastemesh.operators.ratings import USER_ITEM_KEY, relative_ratings, user_means
from tastemesh.operators.relational import summarize
from tastemesh.plans.ingest import start_run
from tastemesh.session import map_concurrently
from tastemesh.sources.deliveries import FEATURES, RATINGS, Delivery
from tastemesh.sources.exports import read_keyed, read_pages, write_keyed, write_pages
from tastemesh.sources.scratch import materialize


def get_paged_profile_builders(
    centered_ratings: DataFrame, features: DataFrame
) -> dict[str, Callable[[int], DataFrame]]:
    """Map profile names to builders that take a page size. Expects ``relative_ratings`` and deduplicated features."""
    return {
        "user_ratings": partial(profiles.user_rating_maps, centered_ratings),
        "user_centered_ratings": partial(profiles.user_centered_maps, centered_ratings),
        "user_positive_items": partial(
            profiles.items_by_user, centered_ratings, "is_positive"
        ),
        "user_negative_items": partial(
            profiles.items_by_user, centered_ratings, "is_negative"
        ),
        "user_feature_counts": partial(
            profiles.user_feature_profiles,
            centered_ratings.select(*USER_ITEM_KEY),
            features,
        ),
        "item_ratings": partial(profiles.item_rating_maps, centered_ratings),
        "item_positive_users": partial(
            profiles.users_by_item, centered_ratings, "is_positive"
        ),
        "item_negative_users": partial(
            profiles.users_by_item, centered_ratings, "is_negative"
        ),
        "item_features": partial(profiles.features_by_item, features),
        "feature_items": partial(profiles.items_by_feature, features),
    }


def _write_profile(
    build: Callable[[int], DataFrame], page_size: int, path: str
) -> None:
    pages = build(page_size)
    array_cols = pages.columns[3:]
    members_expr = (
        array_cols[0]
        if len(array_cols) == 1
        else f"map_from_arrays({', '.join(array_cols)})"
    )
    write_pages(
        pages.selectExpr(*pages.columns[:3], f"{members_expr} AS members"), path
    )


def export_profiles(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str,
    page_size: int = profiles.EXPORT_PAGE_SIZE,
) -> DataFrame:
    """Export ``user_mean`` and the paged profiles from the rating and feature files; return the export summary."""
    run, (ratings, features) = start_run(
        spark,
        delivery,
        output_dir,
        [RATINGS, FEATURES],
        job="profiles",
        page_size=page_size,
    )
    centered_ratings = materialize(relative_ratings(ratings))
    builders = get_paged_profile_builders(
        centered_ratings, materialize(features.distinct())
    )
    writers = {
        name: partial(_write_profile, build, page_size)
        for name, build in builders.items()
    }
    writers["user_mean"] = partial(
        write_keyed, user_means(centered_ratings).select("user_id", "mean_rating")
    )
    map_concurrently(
        spark, lambda name: run.publish(name, writers[name]), writers, at_once=6
    )
    run.mark_complete()
    return summarize_export(spark, output_dir)


def summarize_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read back the exported profiles and return one summary row per user."""

    def aggregate_profile(name: str, members_type: str, **aggregates: str) -> DataFrame:
        pages = read_pages(
            spark, f"{output_dir}/{name}", "user_id", "members", members_type
        )
        return summarize(pages, "user_id", **aggregates)

    summary, *other_summaries = [
        aggregate_profile(
            "user_ratings", "MAP<STRING, INT>", n_items="sum(size(members))"
        ),
        read_keyed(
            spark, f"{output_dir}/user_mean", "user_id", "mean_rating", "DOUBLE"
        ),
        aggregate_profile(
            "user_positive_items", "ARRAY<BIGINT>", n_positive="sum(size(members))"
        ),
        aggregate_profile(
            "user_negative_items", "ARRAY<BIGINT>", n_negative="sum(size(members))"
        ),
        aggregate_profile(
            "user_feature_counts",
            "MAP<STRING, BIGINT>",
            n_features="sum(size(members))",
            n_feature_links="sum(aggregate(map_values(members), 0L, (total, n) -> total + n))",
        ),
    ]
    for other in other_summaries:
        summary = summary.join(other, "user_id")
    return summary
