"""Weighted mixing of data sources, implemented entirely in Spark SQL.

Each source's documents are concatenated in a seeded order, for multiple epochs if needed, and its
target word count is split into blocks. The number of blocks is its quota. A hypergeometric splitting
tree assigns each output shard a range of every source's slots. A permutation maps slots to blocks, so
shards sample disjoint blocks from across the source. Blocks are then shuffled within each shard.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.draws import DEFAULT_SEED
from tastemesh.llm.hypergeometric import split_quotas
from tastemesh.llm.rows import WORD_PATTERN, doc_key, pack, text_or_empty, unpack
from tastemesh.llm.sieve import BloomFilterSet
from tastemesh.operators.relational import (
    join_skewed,
    repartition_by_keys,
    summarize,
    top_row,
)
from tastemesh.sources.scratch import materialize, materialize_measured

Weights = Mapping[str | None, float] | Sequence[float]

# The sources table is ranked in a single task and broadcast, so its row count is limited.
MAX_SOURCES = 100_000
# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
PERMUTATION_PRIME = 999_999_999_999_999_989
MEMBER_COLUMNS = ("doc", "source_no")
POSITION_COLUMNS = ("shard", "position", "block_offset")


def _source_weight(weights: Weights) -> Column:
    values = weights.values() if isinstance(weights, Mapping) else weights
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(weight) for weight in weights])[
        F.col("source_no") % len(weights)
    ]


@dataclass(frozen=True)
class Mix:
    """A sampled mixture of sources.

    - ``sources``: ``source, source_no, source_size, target``, and the block ``quota``.
    - ``members``: one row per input row, with a unique ``serial``, its ``doc``, ``source_no`` and ``size``.
    - ``spans``: the output layout. Each span maps ``n_words`` words of a member, starting at ``first_word``
      in a given ``epoch``, to word ``block_offset`` of the block at ``position`` in a ``shard``.
    """

    sources: DataFrame
    members: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` per input row; ``taken`` includes repeats."""
        sampled_words = summarize(self.spans, "serial", taken="sum(n_words)")
        members = self.members.join(sampled_words, "serial", "left").join(
            F.broadcast(self.sources), "source_no"
        )
        return members.selectExpr(
            "doc.id AS doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the full rows of ``docs``, once per time sampled, partitioned by shard and sorted by position.

        A document is placed by its middle word, so each source ends within half a document of its target.
        Each text is shuffled once to join its samples, then once per sample to reach its shard. Rows with the
        same id, text and source share one representative, whose samples are spread over as many tasks as needed.
        """
        duplicates, metrics = materialize_measured(
            summarize(self.members, MEMBER_COLUMNS, n_rows="count(*)").filter(
                "n_rows > 1"
            ),
            n="count(*)",
        )
        samples = self.spans.filter(
            "size div 2 BETWEEN first_word AND first_word + n_words - 1"
        )
        member_key = f"struct({doc_key('row.doc_id', 'row.text')} AS doc, string(row.source) AS source) AS member"
        rows = pack(docs).selectExpr("row", member_key)
        if metrics["n"]:
            samples = materialize(
                join_skewed(samples, duplicates, MEMBER_COLUMNS, "left")
            )
            deduplicated = top_row(
                BloomFilterSet(duplicates, "doc.id").passing(rows, "row.doc_id"),
                "member",
                "member",
            )
            assigned = self._placed(rows, samples.filter("n_rows IS NULL"))
            assigned = assigned.unionByName(
                self._placed(deduplicated, samples.filter("n_rows > 1"))
            )
        else:
            assigned = self._placed(rows, samples)
        return unpack(
            repartition_by_keys(assigned, "shard").sortWithinPartitions(
                *POSITION_COLUMNS
            )
        )

    def _placed(self, rows: DataFrame, samples: DataFrame) -> DataFrame:
        samples = samples.join(F.broadcast(self.sources), "source_no").selectExpr(
            "struct(doc, source) AS member", *POSITION_COLUMNS
        )
        return join_skewed(rows, samples, "member").select("row", *POSITION_COLUMNS)


@dataclass(frozen=True)
class Mixer:
    """Allocates ``budget`` times the corpus word count across sources according to ``weights``.

    Weights are either a mapping by source name, defaulting to 0, or a sequence cycled over the sources
    in code-point order. Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed among the others. The output has at least ``min_shards`` shards, and more if needed
    to keep each within ``blocks_per_shard``.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    blocks_per_shard: int = 8192
    min_shards: int = 256
    seed: int = DEFAULT_SEED

    def draw(self, docs: DataFrame) -> Mix:
        """Deterministically sample each ``source`` of ``docs`` to its target, rounded to whole words.

        Null is treated as a separate source and sorts last. Null and empty texts have size 0 and are
        never sampled. Every row is a member, including duplicates and rows with null ids. Other columns
        are ignored, and empty input produces an empty mix.
        """
        doc_sizes = materialize(
            docs.selectExpr(
                "monotonically_increasing_id() AS serial",
                f"{doc_key()} AS doc",
                "string(source) AS source",
                f"bigint(regexp_count({text_or_empty()}, {WORD_PATTERN})) AS size",
            )
        )
        sources = materialize(self._targets(doc_sizes))
        members = materialize(self._line_up(doc_sizes, sources))
        spans = self._cut(members, sources).join(
            self._deal(sources), ["source_no", "block"]
        )
        return Mix(sources, members, spans)

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute per-source targets by weighted water-filling, capping each source at its capacity."""
        sources = materialize(
            summarize(
                doc_sizes, "source", source_size="sum(size)", n_members="count(*)"
            )
        )
        if sources.count() > MAX_SOURCES:
            raise ValueError(
                f"More than {MAX_SOURCES} sources; mix by a coarser column"
            )
        sources = sources.selectExpr(
            "*",
            "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS source_no",
            f"double(source_size * {self.max_epochs}) AS capacity",
        ).withColumn("weight", _source_weight(self.weights))
        saturation_order = "ORDER BY try_divide(capacity, weight) NULLS LAST, source_no"
        remaining_budget = f"{self.budget}D * sum(source_size) OVER () - sum(capacity) OVER ({saturation_order}) + capacity"
        remaining_weight = "sum(weight) OVER (ORDER BY try_divide(capacity, weight) DESC NULLS FIRST, source_no DESC)"
        return (
            sources.selectExpr(
                "*", f"try_divide({remaining_budget}, {remaining_weight}) AS level"
            )
            .selectExpr(
                "*",
                "least(capacity, weight * coalesce(max(level) OVER (), 0)) AS target",
            )
            .selectExpr(
                "* EXCEPT (capacity, weight, level)", "floor(target + 0.5) AS n_taken"
            )
            .selectExpr(
                "*",
                f"(n_taken + {self.block_words - 1}) div {self.block_words} AS quota",
            )
        )

    def _line_up(self, doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Compute each member's word ``offset`` within its source.

        The running sum is computed within hash buckets (``lane``) and then across them. A source with n
        rows has about sqrt(n) buckets, so no window partition holds more than about sqrt(n) rows.
        """
        source_lookup = F.broadcast(
            sources.selectExpr("source AS name", "source_no", "n_members")
        )
        members = doc_sizes.join(source_lookup, F.expr("source <=> name")).selectExpr(
            "*", f"xxhash64({self.seed}, doc) AS lot"
        )
        members = members.selectExpr("*", "pmod(lot, ceil(sqrt(n_members))) AS lane")
        bucket_offsets = summarize(
            members, ["source_no", "lane"], n="sum(size)"
        ).selectExpr(
            "source_no",
            "lane",
            "sum(n) OVER (PARTITION BY source_no ORDER BY lane) - n AS lane_offset",
        )
        offset_in_bucket = "sum(size) OVER (PARTITION BY source_no, lane ORDER BY lot, doc, serial) - size"
        return members.join(bucket_offsets, ["source_no", "lane"]).selectExpr(
            "serial",
            "doc",
            "source_no",
            "size",
            f"lane_offset + {offset_in_bucket} AS offset",
        )

    def _cut(self, members: DataFrame, sources: DataFrame) -> DataFrame:
        """Split members into the spans that make up each ``block`` of each source's quota."""
        block_size = self.block_words
        return (
            members.filter("size > 0")
            .join(F.broadcast(sources), "source_no")
            .filter("offset < n_taken")
            .selectExpr(
                "*",
                "posexplode(sequence(offset, n_taken - 1, source_size)) AS (epoch, start)",
            )
            .selectExpr("*", "least(start + size, n_taken) AS stop")
            .selectExpr(
                "*",
                f"explode(sequence(start div {block_size}, (stop - 1) div {block_size})) AS block",
            )
            .selectExpr(
                *("serial", "doc", "source_no", "size", "epoch", "block"),
                f"greatest(start - block * {block_size}, 0) AS block_offset",
                f"greatest(block * {block_size} - start, 0) AS first_word",
                f"least(stop, (block + 1) * {block_size}) - greatest(start, block * {block_size}) AS n_words",
            )
        )

    def _deal(self, sources: DataFrame) -> DataFrame:
        """Assign every block to a shard, returning ``source_no, block, shard, position``."""
        total_blocks = summarize(sources, total="coalesce(sum(quota), 0)").first().total
        n_shards = max(self.min_shards, -(-total_blocks // self.blocks_per_shard))
        ranges = split_quotas(sources, total_blocks, n_shards, self.seed)
        ranges = repartition_by_keys(
            ranges.join(F.broadcast(sources.select("source_no", "quota")), "source_no"),
            "shard",
        )
        slots = ranges.selectExpr(
            "*", "explode(sequence(first_slot, first_slot + n - 1)) AS slot"
        )
        permuted_slot = f"cast(slot AS DECIMAL(15)) * {PERMUTATION_PRIME}L + xxhash64({self.seed}, source_no)"
        blocks = slots.selectExpr(
            "source_no", f"bigint(pmod({permuted_slot}, quota)) AS block", "shard"
        )
        shard_window = f"PARTITION BY shard ORDER BY xxhash64({self.seed}, source_no, block), source_no, block"
        return materialize(
            blocks.selectExpr(
                "*", f"row_number() OVER ({shard_window}) - 1 AS position"
            )
        )
