"""Item scoring by aggregating similarity-weighted votes from a user's neighbors.

``neighbors`` always has the columns ``user_id, rank, neighbor_id, similarity``, with 1-based ranks. The last
three may be arrays, as returned by ``pack_runs``.

Most users only have neighbors with short rating histories. These are sent as arrays, once per block of
users, and aggregated and ranked within the block. A user with a long history can be a neighbor of very
many users, so the top-n methods look up its votes instead of exploding them for each of those users.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from tastemesh.functions.packed import tally_lists
from tastemesh.functions.scores import order_by_score_desc, rank_key
from tastemesh.operators.blocks import (
    MEMBERS_PER_BLOCK,
    map_with_lists,
    pack_runs,
    pack_sorted_runs,
)
from tastemesh.operators.overlap import OverlapIndex, TuningConfig
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.operators.relational import (
    join_skewed,
    salt_bucket_count,
    repartition_by_keys,
    summarize,
    top_k,
)
from tastemesh.sources.scratch import materialize, materialize_measured

LIST_LENGTH = 5
LONG_HISTORY = 2000
# Treat long histories as short if the mean extra votes per user are at most this fraction of ``long_history``.
FEW_LONG_VOTES = 0.05
# An item found only in long histories scores at most ``ceiling``, the combined upper bound from those neighbors.
IN_DOUBT = f"score IS NULL OR {rank_key('score')} <= {rank_key('ceiling')} + 1"
TALLY_SCHEMA = "user_id BIGINT, item_id BIGINT, n_neighbors BIGINT, score DOUBLE"

Transform = Callable[[DataFrame], DataFrame]


def best_scored(
    candidates: DataFrame, n: int = LIST_LENGTH, *extra_cols: str
) -> DataFrame:
    """Return each user's top ``n`` rows as ``user_id, rank, item_id, *extra_cols, score``; lower item ids win ties."""
    ranked = top_k(candidates, "user_id", order_by_score_desc("score", "item_id"), n)
    return ranked.select("user_id", "rank", "item_id", *extra_cols, "score")


def _get_voters(neighbors: DataFrame) -> DataFrame:
    """Return ``user_id, voter, similarity`` per neighbor, plus one row for the user with their highest similarity."""
    voter_expr = "explode(if(rank = 1, array(neighbor_id, user_id), array(neighbor_id))) AS voter"
    return neighbors.selectExpr("user_id", voter_expr, "similarity")


class ItemVotes:
    """Per-user item votes, as rows of ``voter, item_id, vote, n_items``.

    ``vote`` is a weight from -1 to 1 applied to the voter's similarity, and ``n_items`` is their history
    length. ``longest`` is the maximum such length. Histories with more than ``long_history`` items count as long.
    """

    def __init__(
        self, votes: DataFrame, longest: int, long_history: int = LONG_HISTORY
    ):
        self._votes = votes
        self._long_history = long_history
        self._any_long = longest > long_history

    def tally(self, neighbors: DataFrame) -> DataFrame:
        """Return ``user_id, item_id, n_neighbors, score`` for every item rated by a neighbor but not by the user."""
        return self._route(neighbors, lambda scores: scores, self._tally)

    def best(self, neighbors: DataFrame, n: int) -> DataFrame:
        """Return each user's top ``n`` items from ``tally``, as ranked by ``best_scored``. Every vote must be 1."""

        def search_top_items(affected: DataFrame) -> DataFrame:
            # Index each item as a set of voters, so a voter with a long history becomes a hot key.
            voters = materialize(
                affected.selectExpr(
                    "user_id AS probe", "neighbor_id AS key", "similarity"
                )
            )
            seen_items = self._votes.selectExpr("voter AS probe", "item_id AS entry")
            seen_items = materialize(
                join_skewed(
                    seen_items, voters.select("probe").distinct(), "probe", "left_semi"
                )
            )
            index = self._items_by_voter(voters.select("key").distinct())
            probes = index.weighted_probes(voters, "similarity", seen_items)
            matches = index.best_matches(probes, lambda overlap, *sizes: overlap, n)
            return matches.selectExpr(
                "probe AS user_id", "rank", "entry AS item_id", "score"
            )

        return self._route(
            neighbors,
            lambda scores: best_scored(scores, n),
            search_top_items,
            n,
            all_in_favour=True,
        )

    def best_rescored(
        self, neighbors: DataFrame, choose: Transform, n: int, max_boost: float = 1.0
    ) -> DataFrame:
        """Apply ``choose`` to the scored candidates, after pruning those that cannot reach the top ``n``.

        ``choose`` may multiply each score by a factor from 1 to ``max_boost`` and drop non-positive
        scores. It must return each user's top ``n`` rows with their ``rank`` and ``score``.
        """
        can_meet_threshold = (
            f"bar IS NULL OR {rank_key(f'score * {max_boost}D')} >= {rank_key('bar')}"
        )

        def prune_and_rerank(scores: DataFrame) -> DataFrame:
            thresholds = (
                best_scored(scores, n)
                .filter(f"rank = {n}")
                .selectExpr("user_id", "score AS bar")
            )
            return choose(
                join_skewed(scores, thresholds, "user_id", "left")
                .filter(can_meet_threshold)
                .drop("bar")
            )

        rerank = prune_and_rerank if max_boost > 1 else choose
        rank_by_lookup = partial(
            self._by_lookup, choose=rerank, n=n, max_boost=max_boost
        )
        return self._route(neighbors, choose, rank_by_lookup, n, max_boost)

    def _route(
        self,
        neighbors: DataFrame,
        finalize: Transform,
        fallback: Transform,
        n: int | None = None,
        max_boost: float = 1.0,
        all_in_favour: bool = False,
    ) -> DataFrame:
        """Apply ``finalize`` to the top-``n`` candidates, or ``fallback`` to neighbors with too many long-history votes.

        With ``all_in_favour`` a long history can only raise a score, and by at most its similarity. Its votes are
        then looked up for the leading candidates, and only users whose top ``n`` is unresolved go to ``fallback``.
        """
        packed = neighbors.select("user_id", "rank", "neighbor_id", "similarity")
        packed = (
            packed
            if isinstance(packed.schema["rank"].dataType, ArrayType)
            else pack_runs(packed, "user_id")
        )
        packed, counts = materialize_measured(
            packed, users="count(*)", voters="coalesce(sum(size(rank) + 1), 0)"
        )
        packed_votes, mean_length = self._ballots

        def score_items(users: DataFrame, history_filter: str = "true") -> DataFrame:
            voter_expr = "explode(array_append(neighbor_id, user_id)) AS voter"
            kernel = partial(tally_lists, n, max_boost)
            histories = packed_votes.filter(history_filter).drop("n_items")
            n_votes = int(counts["voters"] * mean_length)
            return map_with_lists(
                users.drop("rank"),
                "user_id",
                voter_expr,
                histories,
                n_votes,
                kernel,
                TALLY_SCHEMA,
            )

        def run_fallback(users: DataFrame) -> DataFrame:
            remaining = packed.join(users, "user_id", "left_semi")
            return fallback(
                remaining.selectExpr(
                    "user_id", "inline(arrays_zip(rank, neighbor_id, similarity))"
                )
            )

        if not self._any_long:
            return finalize(score_items(packed))
        long_voters = materialize(
            self._long_votes.select("voter", "n_items").distinct()
        )
        unpack_expr = "inline(arrays_zip(array_append(neighbor_id, user_id), similarity)) AS (voter, similarity)"
        long_neighbors = materialize(
            join_skewed(packed.selectExpr("user_id", unpack_expr), long_voters, "voter")
        )
        affected, metrics = materialize_measured(
            summarize(
                long_neighbors,
                "user_id",
                n="sum(n_items)",
                ceiling="sum(similarity)",
                is_long="max(voter = user_id)",
            ),
            total="coalesce(sum(n), 0)",
            most="coalesce(max(n), 0)",
        )
        if (
            metrics["most"] <= MEMBERS_PER_BLOCK
            and metrics["total"]
            <= FEW_LONG_VOTES * self._long_history * counts["users"]
        ):
            return finalize(score_items(packed))
        if not all_in_favour:
            return finalize(
                score_items(packed.join(affected, "user_id", "left_anti"))
            ).unionByName(run_fallback(affected))

        candidates = materialize(
            score_items(packed, f"n_items <= {self._long_history}")
        )
        ranked = materialize(
            finalize(
                self._with_long_votes(
                    candidates, long_neighbors.filter("voter != user_id")
                )
            )
        )
        unresolved = affected.join(
            ranked.filter(f"rank = {n}").select("user_id", "score"), "user_id", "left"
        )
        unresolved, stats = materialize_measured(
            unresolved.filter(f"is_long OR {IN_DOUBT}").select("user_id"), n="count(*)"
        )
        return (
            ranked.join(unresolved, "user_id", "left_anti").unionByName(
                run_fallback(unresolved)
            )
            if stats["n"]
            else ranked
        )

    def _with_long_votes(self, candidates: DataFrame, voters: DataFrame) -> DataFrame:
        """Add votes from long-history ``voters`` (``user_id, voter, similarity``) to short-history candidate scores."""
        votes = join_skewed(
            candidates.select(*USER_ITEM_KEY),
            voters.select("user_id", "voter", "similarity"),
            "user_id",
        )
        votes = join_skewed(votes, self._long_votes, ["voter", "item_id"])
        votes = votes.selectExpr(
            *USER_ITEM_KEY, "1L AS n_neighbors", "similarity * vote AS score"
        )
        return summarize(
            candidates.unionByName(votes),
            USER_ITEM_KEY,
            n_neighbors="sum(n_neighbors)",
            score="sum(score)",
        )

    def _tally(self, neighbors: DataFrame) -> DataFrame:
        """Compute ``tally`` from one row per vote, salting long histories to spread them across tasks."""
        salt_expr = f"pmod(xxhash64(item_id), {salt_bucket_count('n_items', self._long_history)}) AS part"
        histories = summarize(
            self._votes.selectExpr("*", salt_expr),
            ["voter", "part", "vote"],
            items="collect_list(item_id)",
        )
        votes = repartition_by_keys(
            join_skewed(_get_voters(neighbors), histories, "voter"), "user_id", "part"
        ).selectExpr(
            "user_id",
            "voter = user_id AS is_own",
            "similarity * vote AS weight",
            "explode(items) AS item_id",
        )
        # The user's own votes flag already-rated items for exclusion, which avoids an anti-join.
        totals = summarize(
            votes,
            USER_ITEM_KEY,
            n_neighbors="count(*)",
            score="sum(weight)",
            is_own="max(is_own)",
        )
        return totals.filter("NOT is_own").drop("is_own")

    def _by_lookup(
        self, neighbors: DataFrame, choose: Transform, n: int, max_boost: float
    ) -> DataFrame:
        """Rank candidates from short histories, and score all items only for users whose top ``n`` is unresolved."""
        long_voters = self._long_votes.selectExpr(
            "voter AS neighbor_id", "true AS is_long"
        ).distinct()
        flagged = materialize(
            join_skewed(neighbors, long_voters, "neighbor_id", "left")
        )
        long_neighbors = flagged.filter("is_long").selectExpr(
            "user_id", "neighbor_id AS voter", "similarity"
        )
        short_neighbors = flagged.selectExpr(
            "user_id",
            "rank",
            "if(is_long, NULL, neighbor_id) AS neighbor_id",
            "similarity",
        )

        ranked = materialize(
            choose(self._with_long_votes(self._tally(short_neighbors), long_neighbors))
        )
        upper_bounds = summarize(
            long_neighbors, "user_id", ceiling=f"sum(similarity) * {max_boost}D"
        )
        unresolved = upper_bounds.join(
            ranked.filter(f"rank = {n}").select("user_id", "score"), "user_id", "left"
        )
        unresolved = materialize(unresolved.filter(IN_DOUBT).select("user_id"))
        rescored = choose(self._tally(flagged.join(unresolved, "user_id", "left_semi")))
        return ranked.join(unresolved, "user_id", "left_anti").unionByName(rescored)

    @property
    def _long_votes(self) -> DataFrame:
        return self._votes.filter(f"n_items > {self._long_history}")

    @cached_property
    def _ballots(self) -> tuple[DataFrame, float]:
        """Materialized ``voter, items, votes, n_items`` chunks of histories short enough to pack, and their mean length."""
        votes = self._votes.filter(
            f"n_items <= {max(MEMBERS_PER_BLOCK, self._long_history)}"
        )
        packed_votes = pack_sorted_runs(
            votes.select("voter", "item_id", "vote", "n_items"), "voter"
        )
        packed_votes, metrics = materialize_measured(
            packed_votes.selectExpr(
                "voter", "item_id AS items", "vote AS votes", "n_items[0] AS n_items"
            ),
            length="coalesce(sum(size(items)) / sum(size(items) / n_items), 0D)",
        )
        return packed_votes, metrics["length"]

    def _items_by_voter(self, voters: DataFrame) -> OverlapIndex:
        """Index items as sets of voters, restricted to those in the ``key`` column of ``voters``."""
        postings = join_skewed(
            self._votes.selectExpr("item_id AS entry", "voter AS key"),
            voters,
            "key",
            "left_semi",
        )
        return OverlapIndex(
            materialize(postings), TuningConfig(hot_above=self._long_history)
        )
