"""Bootstrap confidence intervals for the difference between two recommenders.

A list's average precision takes few distinct values, and so does the difference between two lists. Resampling
the targets is therefore a multinomial draw over a small histogram, regardless of the number of targets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.draws import DEFAULT_SEED
from tastemesh.operators.lists import explode_lists
from tastemesh.operators.metrics import precision_of_hit_lists
from tastemesh.operators.relational import summarize
from tastemesh.operators.voting import LIST_LENGTH


def _bootstrap_mean_interval(
    histogram_col: str, confidence_level: float, n_resamples: int, seed: int
) -> Column:
    def compute_interval(differences: list[float], counts: list[int]) -> list[float]:
        total = sum(counts)
        resamples = np.random.default_rng(seed).multinomial(
            total, np.divide(counts, total), n_resamples
        )
        return np.quantile(
            resamples @ differences / total,
            [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
        ).tolist()

    return F.udf(compute_interval, "ARRAY<DOUBLE>", useArrow=True)(
        f"{histogram_col}.gap", f"{histogram_col}.n"
    )


def bootstrap_difference_intervals(
    lists: DataFrame,
    ground_truth: DataFrame,
    targets: DataFrame,
    confidence_level: float = 0.95,
    n_resamples: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``run_a, run_b, n_targets, n_differing, map_a, map_b, low, high`` for each pair of runs in ``lists``.

    ``low`` and ``high`` bound the percentile bootstrap interval for ``map_a - map_b`` at ``confidence_level``,
    obtained by resampling the targets. A target missing from a run scores 0 for that run.
    """
    precisions = precision_of_hit_lists(
        explode_lists(lists, LIST_LENGTH), ground_truth, ["run_name"], LIST_LENGTH
    )
    outcomes = summarize(
        precisions,
        "user_id",
        outcome="sort_array(collect_list(struct(run_name, average_precision)))",
    )
    run_names = summarize(lists, names="collect_set(run_name)").scalar()
    precision_exprs = [
        f"coalesce(try_element_at(map_from_entries(outcome), run_{side}), 0D) AS {side}"
        for side in "ab"
    ]
    comparisons = (
        summarize(targets.join(outcomes, "user_id", "left"), "outcome", n="count(*)")
        .withColumn("runs", run_names)
        .selectExpr("*", "explode(runs) AS run_a")
        .selectExpr("*", "explode(filter(runs, name -> name > run_a)) AS run_b")
        .selectExpr("run_a", "run_b", "n", *precision_exprs)
        .selectExpr("*", "round(a - b, 9) AS gap")
    )
    differences = summarize(
        comparisons,
        ["run_a", "run_b", "gap"],
        total_a="sum(n * a)",
        total_b="sum(n * b)",
        n="sum(n)",
    )
    run_pairs = summarize(
        differences,
        ["run_a", "run_b"],
        n_targets="sum(n)",
        n_differing="sum(if(gap = 0, 0, n))",
        map_a="sum(total_a) / sum(n)",
        map_b="sum(total_b) / sum(n)",
        histogram="sort_array(collect_list(struct(gap, n)))",
    )
    run_pairs = run_pairs.withColumn(
        "ends",
        _bootstrap_mean_interval("histogram", confidence_level, n_resamples, seed),
    )
    return run_pairs.selectExpr(
        "* EXCEPT (histogram, ends)", "ends[0] AS low", "ends[1] AS high"
    )
