"""Skew-tolerant aggregation, join and ranking helpers that stay parallel when one key has most of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tastemesh.functions.vectors import vector
from tastemesh.session import get_parallelism
from tastemesh.sources.scratch import materialize

Keys = str | Sequence[str]

BROADCAST_VALUES = 2_000_000
COUNT_BLOCK = 4096
ROW_NUMBER_BITS = 33


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def summarize(input_df: DataFrame, by: Keys = (), **aggregates: str) -> DataFrame:
    """Run ``groupBy(by).agg(...)`` with each aggregate given as ``name="SQL"``."""
    return input_df.groupBy(*_normalize_keys(by)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def join_skewed(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join whose hot keys adaptive query execution (AQE) can split across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream step
    relies on the join's partitioning. Neither holds when rows are joined to their own per-key aggregates
    and then grouped by that key again. Joining on a one-to-one surrogate key gives the join its own
    partitioning, which satisfies both conditions. A side that is small enough is still broadcast.
    """
    first_key, *other_keys = keys = _normalize_keys(on)
    surrogate = (
        f"~{first_key}"
        if isinstance(left.schema[first_key].dataType, IntegralType)
        else f"array({first_key})"
    )
    join_cols = [f"join_key_{i}" for i in range(len(keys))]
    key_exprs = [
        f"{key} AS {name}" for key, name in zip([surrogate, *other_keys], join_cols)
    ]
    right = right.selectExpr(f"* EXCEPT ({', '.join(keys)})", *key_exprs)
    return left.selectExpr("*", *key_exprs).join(right, join_cols, how).drop(*join_cols)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that multiplies the row count.

    AQE sizes tasks by their input, so it would give such a step too few partitions.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def salt_bucket_count(n_rows: str, rows_per_bucket: int) -> str:
    """Return SQL for the number of salt buckets that limits ``n_rows`` rows to about ``rows_per_bucket`` each."""
    return f"(({n_rows} - 1) div {rows_per_bucket} + 1)"


def salted_join(
    replicated: DataFrame, salted: DataFrame, on: Keys, n_buckets: str, salt_by: str
) -> DataFrame:
    """Run a salted many-to-many join, for keys whose output is too large for one task.

    ``n_buckets`` is a SQL expression that must give the same count for a key on both sides. Rows of
    ``salted`` are hashed into the key's buckets by ``salt_by``, and rows of ``replicated`` go to every bucket.
    """
    keys = [*_normalize_keys(on), "lane"]
    replicated = replicated.selectExpr(
        "*", f"explode(sequence(0L, {n_buckets} - 1)) AS lane"
    )
    salted_only_cols = [
        name for name in salted.columns if name not in replicated.columns
    ]
    salted = salted.selectExpr(
        *keys[:-1], f"pmod(xxhash64({salt_by}), {n_buckets}) AS lane", *salted_only_cols
    )
    return repartition_by_keys(replicated, *keys).join(salted, keys).drop("lane")


def broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is known to hold few enough values; otherwise let Spark plan the join."""
    return F.broadcast(df) if n_values <= BROADCAST_VALUES else df


def top_k(
    df: DataFrame, by: Keys, order_by: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, numbered from 1 in ``rank_col``.

    Each task keeps its local top ``k`` per group before the shuffle, so a hot group is never shuffled in full.
    Spark does this for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_normalize_keys(by))} ORDER BY {order_by}) AS {rank_col}"
    return df.selectExpr("*", rank_expr).filter(f"{rank_col} <= {k}")


def top_row(df: DataFrame, by: Keys, order_by: str) -> DataFrame:
    """Return the first row of each group sorted by ``order_by``."""
    return top_k(df, by, order_by, 1, "place_in_group").drop("place_in_group")


def global_top_n(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows overall by the ascending ``order_by`` expressions, with a ``rank`` column."""
    top_rows = df.orderBy(*(F.expr(key) for key in order_by)).limit(n)
    collected = summarize(
        top_rows,
        rows=f"sort_array(collect_list(struct({', '.join(order_by)}, struct(*) AS row)))",
    )
    return collected.selectExpr("posexplode(rows.row) AS (offset, row)").selectExpr(
        "row.*", "offset + 1 AS rank"
    )


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sort_keys = [F.expr(key) for key in order_by]
    partitioned = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS range_id",
            f"monotonically_increasing_id() % {2**ROW_NUMBER_BITS} + 1 AS place_in_range",
        )
    )


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Assign global row numbers from 1 in parallel, by the ascending, unique ``order_by`` expressions.

    Rows are range-partitioned, sorted and numbered within each partition. Only the per-partition row
    counts are collected to the driver to compute offsets.
    """
    numbered = _range_partition_and_sort(df, order_by)
    sizes = dict(summarize(numbered, "range_id", n="count(*)").collect())
    offsets = accumulate(
        (sizes.get(range_id, 0) for range_id in range(max(sizes, default=0))), initial=0
    )
    offsets_expr = vector(f"{offset}L" for offset in offsets)
    return numbered.selectExpr(
        *df.columns, f"{offsets_expr}[range_id] + place_in_range AS {output_col}"
    )


def number_rows_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a 1-based row number (``place``) and row count (``n_places``) per ``key``, by the unique ``order_by``.

    Unlike a window function, this spreads a hot key across multiple tasks.
    """
    numbered = _range_partition_and_sort(df, [key, *order_by])
    offsets = summarize(
        numbered, [key, "range_id"], n="count(*)", last="max(place_in_range)"
    ).selectExpr(
        key,
        "range_id",
        f"sum(n) OVER (PARTITION BY {key} ORDER BY range_id) - last AS shift",
        f"sum(n) OVER (PARTITION BY {key}) AS n_places",
    )
    with_offsets = numbered.join(offsets, [key, "range_id"])
    return with_offsets.selectExpr(
        *df.columns, "place_in_range + shift AS place", "n_places"
    )


def explode_range(df: DataFrame, key: str, limit: str, output_col: str) -> DataFrame:
    """Emit one row per integer from 1 to each row's positive ``limit``, distributing large ranges in blocks."""
    blocks = df.selectExpr(
        "*", f"explode(sequence(1L, {limit}, {COUNT_BLOCK}L)) AS block_start"
    )
    return repartition_by_keys(blocks, key, "block_start").selectExpr(
        *df.columns,
        f"explode(sequence(block_start, least({limit}, block_start + {COUNT_BLOCK - 1}))) AS {output_col}",
    )


def intersect_set_pairs(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    id_cols: tuple[str, str],
    member_col: str,
) -> DataFrame:
    """Return one row per member of the intersection of each given pair of sets.

    ``left`` and ``right`` list the members of the sets identified by ``id_cols[0]`` and ``id_cols[1]``;
    other columns of all three inputs are kept. Each pair scans its smaller set and looks the members up
    in the larger one, so the smaller set bounds the cost. ``pairs`` is read twice.
    """
    left_id, right_id = id_cols
    sized = join_skewed(pairs, summarize(left, left_id, n_left="count(*)"), left_id)
    sized = join_skewed(sized, summarize(right, right_id, n_right="count(*)"), right_id)
    sized = repartition_by_keys(sized, left_id, right_id)
    from_left = join_skewed(sized.filter("n_left <= n_right"), left, left_id).join(
        right, [right_id, member_col]
    )
    from_right = join_skewed(sized.filter("n_left > n_right"), right, right_id).join(
        left, [left_id, member_col]
    )
    return from_left.unionByName(from_right).drop("n_left", "n_right")
