"""Tiled scoring of probes against the postings of a hot key, without generating a row per pair.

Each key's postings are sorted and split into *blocks* (the ``strip`` column). A probe has one row per key,
which is routed to the blocks that could contain a match. Each block's probes are hashed into salt buckets
(the ``lane`` column). One block and one bucket form a *tile*: two bounded lists of sets that fit in one task.
A tile is scored with a single sparse matrix product, and only each probe's top matches are emitted as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.products import best_in_tile
from tastemesh.functions.scores import Score, rank_key
from tastemesh.operators.relational import (
    join_skewed,
    salt_bucket_count,
    number_rows_by_key,
    repartition_by_keys,
    summarize,
)
from tastemesh.sources.scratch import materialize

TileKernel = Callable[[pa.Table, pa.Table], Iterator[dict]]

MAX_ID = UNLIMITED = 2**63 - 1
STRIP_KEY = ["key", "strip"]
ROWS_PER_BATCH = 50_000
MATCH_SCHEMA = """probe BIGINT, probe_size BIGINT, wanted BIGINT, entry BIGINT, entry_size BIGINT, copies BIGINT,
    n_shared BIGINT, overlap DOUBLE"""


@dataclass(frozen=True)
class TileConfig:
    """Tile dimensions: at most ``width`` postings and about ``height`` probes."""

    width: int = 16_384
    height: int = 2048


def with_score(pairs: DataFrame, score_fn: Score) -> DataFrame:
    """Add a ``score`` column computed from ``overlap, probe_size, entry_size``."""
    arguments = (
        F.col(name).cast("DOUBLE") for name in ("overlap", "probe_size", "entry_size")
    )
    return pairs.withColumn("score", score_fn(*arguments))


def with_score_thresholds(probes: DataFrame, min_score: float | str) -> DataFrame:
    """Add the threshold columns ``bar`` and ``bar_entry``, set to accept every match scoring at least ``min_score``."""
    return probes.selectExpr(
        "*", f"{rank_key(min_score)} AS bar", f"{MAX_ID} AS bar_entry"
    )


def raise_score_thresholds(probes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Raise thresholds to prune matches ranked below ``cutoffs`` (at most one ``probe, entry, score`` per probe)."""
    cutoffs = cutoffs.selectExpr(
        "probe", f"struct({rank_key('score')} AS bar, ~entry AS tie) AS last"
    )
    updated = join_skewed(probes, cutoffs, "probe", "left")
    updated = updated.selectExpr(
        "*", "greatest(last, struct(bar, ~bar_entry AS tie)) AS higher"
    )
    return updated.selectExpr(
        "* EXCEPT (bar, bar_entry, last, higher)",
        "higher.bar",
        "~higher.tie AS bar_entry",
    )


class PostingBlocks:
    """Postings of ``key, n_entries, entry, entry_size, copies, keys``, split into blocks within each key.

    ``keys`` lists the keys used to compare the entry under this key. ``n_entries`` is at least the key's row
    count and at most ``max_entries``. An optional ``n_ahead`` column gives the number of entries that outrank
    this one for any probe. Blocks are sorted by ``n_ahead``, then by size (descending if ``largest_first``).
    """

    def __init__(
        self,
        postings: DataFrame,
        most_entries: int,
        tiling: TileConfig,
        largest_first: bool = False,
    ):
        self.are_many = most_entries > tiling.width
        self._height = tiling.height
        postings = (
            postings
            if "n_ahead" in postings.columns
            else postings.selectExpr("*", "0 AS n_ahead")
        )
        self._rows = postings.filter(f"n_entries <= {tiling.width}").selectExpr(
            "*", "0L AS strip"
        )
        if self.are_many:
            order_by = [
                "n_ahead",
                "-entry_size" if largest_first else "entry_size",
                "entry",
            ]
            oversized = number_rows_by_key(
                postings.filter(f"n_entries > {tiling.width}"), "key", order_by
            )
            oversized = oversized.selectExpr(
                *postings.columns, f"(place - 1) div {tiling.width} AS strip"
            )
            self._rows = materialize(self._rows.unionByName(oversized))
        best_size = "max(entry_size)" if largest_first else "min(entry_size)"
        self._outline = summarize(
            self._rows,
            STRIP_KEY,
            entry_size=best_size,
            entry="min(entry)",
            n_ahead="min(n_ahead)",
        )

    def best(self, probes: DataFrame, score_fn: Score) -> DataFrame:
        """Return ``MATCH_SCHEMA`` rows that include each probe's top ``wanted`` entries meeting its threshold.

        A probe row has ``probe, probe_size, key, keys, weights, wanted``, a threshold and its best-case ``overlap``.
        A block is pruned if that overlap misses the threshold even with the block's best size and id.
        """
        if not self.are_many:
            return self._best(self._in_all_strips(probes), score_fn)
        can_meet_threshold = (
            f"n_ahead < wanted AND {rank_key('score')} >= bar + int(entry > bar_entry)"
        )
        return self._best(
            with_score(self._in_all_strips(probes), score_fn).filter(
                can_meet_threshold
            ),
            score_fn,
        )

    def scouted(
        self, probes: DataFrame, score_fn: Score, seed_filter: str
    ) -> DataFrame:
        """Raise thresholds by scoring one seed row per probe against the first block of its key."""
        matches = with_score(
            self._best(
                probes.filter(seed_filter).selectExpr("*", "0L AS strip"), score_fn
            ),
            score_fn,
        )
        cutoffs = summarize(
            matches,
            "probe",
            is_full="count(*) >= max(wanted)",
            score="min(score)",
            entry="max(entry)",
        )
        return materialize(raise_score_thresholds(probes, cutoffs.filter("is_full")))

    def map_all(self, probes: DataFrame, kernel: TileKernel, schema: str) -> DataFrame:
        """Apply ``kernel`` to tiles that pair each ``probe, key`` row with every posting of its key."""
        return self._map_tiles(
            self._in_all_strips(probes).select(*probes.columns, "strip"), kernel, schema
        )

    def _in_all_strips(self, probes: DataFrame) -> DataFrame:
        return (
            join_skewed(probes, self._outline, "key")
            if self.are_many
            else probes.selectExpr("*", "0L AS strip")
        )

    def _best(self, probes: DataFrame, score_fn: Score) -> DataFrame:
        probes = probes.select(
            *STRIP_KEY,
            "probe",
            "probe_size",
            "keys",
            "weights",
            "wanted",
            "bar",
            "bar_entry",
        )
        return self._map_tiles(probes, partial(best_in_tile, score_fn), MATCH_SCHEMA)

    def _map_tiles(
        self, probes: DataFrame, kernel: TileKernel, schema: str
    ) -> DataFrame:
        """Call ``kernel`` on each tile's probe and posting tables. It must yield dicts of arrays in ``schema`` order."""

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile, buffer, n_buffered = pa.Table.from_batches(batches), [], 0

            def build_batch() -> pa.RecordBatch:
                return pa.record_batch(
                    {
                        name: np.concatenate([chunk[name] for chunk in buffer])
                        for name in buffer[0]
                    }
                )

            for chunk in kernel(
                *(
                    pa.Table.from_struct_array(tile[side].drop_null())
                    for side in ("seeker", "holder")
                )
            ):
                if n_buffered >= ROWS_PER_BATCH:
                    yield build_batch()
                    buffer, n_buffered = [], 0
                buffer.append(chunk)
                n_buffered += len(chunk["probe"])
            yield build_batch()

        buckets = summarize(
            probes, STRIP_KEY, n_lanes=salt_bucket_count("count(*)", self._height)
        )
        salted_probes = join_skewed(
            probes.selectExpr(*STRIP_KEY, "struct(*) AS seeker"), buckets, STRIP_KEY
        )
        salted_probes = salted_probes.selectExpr(
            *STRIP_KEY, "pmod(xxhash64(seeker.probe), n_lanes) AS lane", "seeker"
        )
        postings = join_skewed(
            self._rows.selectExpr(
                *STRIP_KEY, "struct(* EXCEPT (key, strip)) AS holder"
            ),
            buckets,
            STRIP_KEY,
        )
        postings = postings.selectExpr(
            *STRIP_KEY, "explode(sequence(0L, n_lanes - 1)) AS lane", "holder"
        )
        tiles = repartition_by_keys(
            salted_probes.unionByName(postings, allowMissingColumns=True),
            *STRIP_KEY,
            "lane",
        )
        return tiles.groupBy(*STRIP_KEY, "lane").applyInArrow(process_tile, schema)
