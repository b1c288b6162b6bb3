"""Allocate exact source quotas to shards as a uniform random shuffle would, without moving the data.

If all blocks were randomly shuffled and split in two, the per-source counts in the first part would be
multivariate hypergeometric. Sampling those counts at every node of a binary tree over the shards
therefore gives each shard the composition that it would have after a global shuffle.

The counts for bundles of sources are also hypergeometric, as are the source counts within a bundle
given its total. With many sources, quotas are therefore allocated per bundle first, and each bundle
is then split down the tree in separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemesh.operators.relational import repartition_by_keys, summarize
from tastemesh.sources.scratch import materialize

SOURCES_PER_BUNDLE = 64
LEVELS_PER_SHUFFLE = 8


def hypergeometric(population: str, successes: str, draws: str, seed: str) -> str:
    """Build SQL for a hypergeometric sample that is deterministic given ``seed``.

    The sample counts how many of the ``successes`` appear in ``draws`` draws from a positive ``population``.
    It uses weighted reservoir sampling over the outcomes in order, deriving each replacement probability
    from the ratio of consecutive outcome probabilities. Outcomes further than 9 standard deviations
    plus 20 from the mean are skipped, as they are too unlikely to sample at double precision.
    """
    success_rate = f"({successes} / {population})"
    mean = f"({draws} * {success_rate})"
    max_deviation = (
        f"(9 * sqrt({mean} * (1 - {success_rate}) * (1 - {draws} / {population})) + 20)"
    )
    low = f"greatest(0L, {draws} + {successes} - {population}, floor({mean} - {max_deviation}))"
    high = f"least({draws}, {successes}, ceil({mean} + {max_deviation}))"
    pmf_ratio = f"({successes} - x) / (x + 1) * ({draws} - x) / ({population} - {successes} - {draws} + x + 1)"
    uniform = f"shiftrightunsigned(xxhash64({seed}, x), 11) / {2**53}D"
    return f"""aggregate(
        sequence({low}, {high}),
        named_struct('chance', 1D, 'pick', 0L),
        (so_far, x) -> named_struct(
            'chance', 1 - 1 / (1 + so_far.chance * {pmf_ratio}), 'pick', if({uniform} < so_far.chance, x, so_far.pick)),
        so_far -> so_far.pick)"""


def _bisect_shard_ranges(nodes: DataFrame, width: int, seed: int) -> DataFrame:
    """Bisect each node's ``width`` shards starting at ``low``, giving the left child ``drawn`` slots from its ``parts``."""
    sample_expr = hypergeometric(
        "urn.population",
        "part.n",
        "urn.drawn",
        f"{seed}, low, low + {width}, part.source_no",
    )
    counts_expr = f"""aggregate(
        parts,
        named_struct(
            'population', aggregate(parts, 0L, (total, part) -> total + part.n),
            'drawn', coalesce(drawn, 0L),
            'counts', cast(array() AS ARRAY<BIGINT>)),
        (urn, part) -> transform(array({sample_expr}), k -> named_struct(
            'population', urn.population - part.n, 'drawn', urn.drawn - k, 'counts', urn.counts || array(k)))[0],
        urn -> urn.counts)"""

    def build_child_expr(low: str, first_slot: str, n: str) -> str:
        part_expr = f"named_struct('source_no', part.source_no, 'first_slot', {first_slot}, 'n', {n})"
        parts_expr = f"filter(zip_with(parts, counts, (part, k) -> {part_expr}), part -> part.n > 0)"
        return f"named_struct('low', {low}, 'parts', {parts_expr})"

    left_child = build_child_expr("low", "part.first_slot", "k")
    right_child = build_child_expr(
        f"low + {width // 2}", "part.first_slot + k", "part.n - k"
    )
    with_counts = nodes.selectExpr("*", f"{counts_expr} AS counts")
    return with_counts.selectExpr(
        "bundle", f"inline(array({left_child}, {right_child}))"
    ).filter("size(parts) > 0")


def split_quotas(quotas: DataFrame, total: int, n_shards: int, seed: int) -> DataFrame:
    """Split each source's slots 0 to ``quota - 1`` into per-shard ranges, as ``shard, source_no, first_slot, n``.

    ``quotas`` has ``source_no, quota`` rows, with sources numbered from 0 and quotas summing to ``total``. A source's
    ranges are disjoint and cover its full quota, and shard totals differ by at most one.
    """

    def shard_offset_expr(shard: str) -> str:
        return f"(least({shard}, {n_shards}) * {total // n_shards}L + least({shard}, {total % n_shards}L))"

    quotas = quotas.filter("quota > 0").selectExpr(
        "source_no", "quota", f"source_no div {SOURCES_PER_BUNDLE} AS bundle"
    )
    bundles = summarize(quotas, "bundle", quota="sum(quota)").withColumnRenamed(
        "bundle", "source_no"
    )
    bundle_splits = (
        materialize(split_quotas(bundles, total, n_shards, seed + 1))
        if bundles.count() > 1
        else None
    )
    part_expr = (
        "named_struct('source_no', source_no, 'first_slot', 0L, 'n', bigint(quota))"
    )
    nodes = summarize(
        quotas, "bundle", parts=f"sort_array(collect_list({part_expr}))"
    ).selectExpr("*", "0L AS low")
    n_levels = (n_shards - 1).bit_length()
    for level in range(1, n_levels + 1):
        width = 2 << n_levels - level
        if bundle_splits is None:
            nodes = nodes.selectExpr(
                "*",
                f"{shard_offset_expr(f'low + {width // 2}')} - {shard_offset_expr('low')} AS drawn",
            )
        else:
            left_splits = bundle_splits.filter(f"shard % {width} < {width // 2}")
            left_splits = left_splits.selectExpr(
                "source_no AS bundle", f"shard - shard % {width} AS low", "n"
            )
            nodes = nodes.join(
                summarize(left_splits, ["bundle", "low"], drawn="sum(n)"),
                ["bundle", "low"],
                "left",
            )
            nodes = repartition_by_keys(nodes, "low", "bundle")
        nodes = _bisect_shard_ranges(nodes, width, seed)
        if level % LEVELS_PER_SHUFFLE == 0:
            nodes = repartition_by_keys(nodes, "low", "bundle")
    return nodes.selectExpr("low AS shard", "inline(parts)")
