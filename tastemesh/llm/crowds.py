"""Near-duplicate matching within large groups of similar texts, such as pages built from one template.

Neither sketches nor rare shingles distinguish such texts, so candidate generation would produce nearly all pairs.
Instead they are partitioned into blocks. Each pair of blocks forms a tile, whose shingle sets are shuffled once and
intersected with a single matrix product. A tile emits connected-component merges rather than individual edges.

``entries`` has the columns ``shingle, n_entries, node, root, size, reach, is_outsider``. Two nodes can form a new
edge only if they have entries for the same shingle, at least one with ``is_outsider`` set, and neither node's
``size`` exceeds the other's ``reach``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastemesh.functions.components import union_components
from tastemesh.functions.products import SparseProduct
from tastemesh.operators.relational import (
    join_skewed,
    salt_bucket_count,
    repartition_by_keys,
    summarize,
)
from tastemesh.sources.scratch import materialize_measured

SHINGLES_PER_BLOCK = 800_000


def _merge_in_tile(min_jaccard_pct: int, tile: pa.Table) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[block_col]))
        for block_col in ("low", "high")
    )
    roots = np.unique(tile["root"].to_numpy())
    labels = np.arange(len(roots))
    if len(left) and len(right) and len(roots) > 1:
        left_roots, right_roots = (
            np.searchsorted(roots, side["root"].to_numpy()) for side in (left, right)
        )
        left_sizes, right_sizes = (
            min_jaccard_pct * side["size"].to_numpy() for side in (left, right)
        )
        product = SparseProduct(left["shingles"], right["shingles"])
        for rows in product.blocks():
            scaled_overlaps = (100 + min_jaccard_pct) * product.counts(rows).astype(
                np.int64
            )
            row, column = np.nonzero(
                scaled_overlaps >= left_sizes[rows, None] + right_sizes
            )
            union_components(labels, left_roots[rows][row], right_roots[column])
    merged = np.flatnonzero(labels != np.arange(len(roots)))
    return pa.table({"a": roots[merged], "b": roots[labels[merged]]})


class CandidateBlocks:
    """Partitions the nodes of materialized ``entries`` into blocks, using a new salt for each ``iteration``.

    The blocking key is a node's most frequent shingle and whether it has an ``is_outsider`` entry.
    ``most_blocks`` is the maximum number of outsider blocks for any one shingle.
    """

    def __init__(self, entries: DataFrame, iteration: int):
        self._entries = entries
        nodes = summarize(
            entries,
            ["node", "root", "size"],
            home="max(struct(n_entries, shingle))",
            is_outside="max(is_outsider)",
        )
        block_counts = summarize(
            nodes,
            ["home", "is_outside"],
            n_blocks=salt_bucket_count("sum(size)", SHINGLES_PER_BLOCK),
        )
        block_expr = f"xxhash64(home, is_outside, pmod(xxhash64({iteration}, node), n_blocks)) AS block"
        self._nodes, metrics = materialize_measured(
            join_skewed(nodes, block_counts, ["home", "is_outside"]).selectExpr(
                "* EXCEPT (home)", block_expr
            ),
            most="coalesce(max(if(is_outside, n_blocks, 0)), 0)",
        )
        self.most_blocks: int = metrics["most"]

    def count_components(self) -> int:
        return self._nodes.select("root").distinct().count()

    def merges_within_blocks(
        self, shingle_sets: DataFrame, min_jaccard_pct: int
    ) -> DataFrame:
        """Return root pairs ``a, b`` to merge from matches within each outsider block; cost is linear in the nodes."""
        assignments = self._nodes.filter("is_outside").selectExpr(
            "node", "root", "size", "block", "array(block) AS others"
        )
        return _merge_in_tiles(assignments, shingle_sets, min_jaccard_pct)

    def all_merges(self, shingle_sets: DataFrame, min_jaccard_pct: int) -> DataFrame:
        """Return root pairs ``a, b`` to merge from all matches, comparing each node only with blocks that could match."""
        entries = self._entries.join(self._nodes.select("node", "block"), "node")
        block_stats = summarize(
            entries,
            ["shingle", "block"],
            least_size="min(size)",
            most_reach="max(reach)",
            is_open="max(is_outsider)",
        )
        candidates = join_skewed(
            entries, block_stats.withColumnRenamed("block", "other"), "shingle"
        )
        candidates = candidates.filter(
            "(is_outsider OR is_open) AND size <= most_reach AND least_size <= reach"
        )
        candidates = candidates.select(
            "node", "root", "size", "block", "other"
        ).distinct()
        assignments = summarize(
            candidates, ["node", "root", "size", "block"], others="collect_list(other)"
        )
        return _merge_in_tiles(assignments, shingle_sets, min_jaccard_pct)


def _merge_in_tiles(
    assignments: DataFrame, shingle_sets: DataFrame, min_jaccard_pct: int
) -> DataFrame:
    """Replicate each node's ``shingles`` to the tiles pairing its ``block`` with ``others``, then find merges per tile."""
    replicated = assignments.join(
        shingle_sets.select("node", "shingles"), "node"
    ).selectExpr("*", "explode(others) AS other")
    replicated = replicated.selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "root",
        "size",
        "shingles",
    )
    tiles = repartition_by_keys(replicated, "low", "high").groupBy("low", "high")
    return tiles.applyInArrow(
        lambda tile: _merge_in_tile(min_jaccard_pct, tile), "a BIGINT, b BIGINT"
    )
