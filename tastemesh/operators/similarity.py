"""User-user similarity based on rated items, and item-item similarity based on raters.

Both use cosine similarity with popular features down-weighted. For two users it is the sum over
shared items of ``1 / ln(1 + the item's rater count)``, divided by the square root of the product of
their item counts. For two items the roles are swapped. Rating values are ignored.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tastemesh.functions.scores import cosine
from tastemesh.operators.blocks import pack_runs
from tastemesh.operators.classes import EquivalenceClasses
from tastemesh.operators.overlap import OverlapIndex, Probes, TuningConfig
from tastemesh.operators.ratings import rated_pairs
from tastemesh.operators.relational import broadcast_if_small
from tastemesh.sources.scratch import materialize, materialize_measured

DAMPED_WEIGHT = "1 / ln(1 + holders)"


class SimilarityIndex:
    """A nearest-neighbor index over the users or the items of the rating graph.

    ``subject`` is the id column of the entities being compared: ``"user_id"`` or ``"item_id"``. ``pairs``
    holds the materialized distinct user-item pairs. Subjects with identical feature sets form equivalence
    ``classes``. ``index`` holds one representative per class, so duplicates add results but no search cost.
    """

    def __init__(
        self, ratings: DataFrame, subject: str, tuning: TuningConfig = TuningConfig()
    ):
        feature_col = {"user_id": "item_id", "item_id": "user_id"}[subject]
        self.subject = subject
        # Range partitioning helps map-side aggregation per subject and still splits a hot key across tasks.
        partitioned = ratings.select(subject, feature_col).repartitionByRange(
            subject, feature_col
        )
        self.pairs = materialize(
            rated_pairs(partitioned).sortWithinPartitions(subject, feature_col)
        )
        self.classes = EquivalenceClasses(
            self.pairs.selectExpr(f"{subject} AS entry", f"{feature_col} AS key")
        )
        self.index = OverlapIndex(self.classes.postings(), tuning)

    def nearest(
        self, k: int, targets: DataFrame | None = None, packed: bool = False
    ) -> DataFrame:
        """Return the exact ``k`` nearest neighbors of every subject, or of those in ``targets``.

        Columns: the subject, ``rank, neighbor_id, n_shared, similarity``. If ``packed``, the last four are
        arrays, as returned by ``pack_runs``.
        """
        return self._gathered(k, targets, packed, leaders_only=False)

    def probably_nearest(
        self,
        k: int,
        n_orders: int,
        targets: DataFrame | None = None,
        packed: bool = False,
    ) -> DataFrame:
        """Approximate ``nearest``. May miss neighbors sharing only popular features; raise ``n_orders`` for better recall."""
        if not n_orders:
            return self._gathered(k, targets, packed, leaders_only=True)
        approx_matches = self.index.likely_matches(
            self.probes(targets), cosine, k + 1, n_orders
        )
        return self._as_neighbors(approx_matches, k, targets, packed)

    def class_pairs_from(self, min_similarity: float) -> DataFrame:
        """Return ``class_id, other_id, n_shared, cooccurrence, similarity`` once per class pair meeting the threshold.

        A class with several members may be paired with itself. ``cooccurrence`` is the similarity before
        normalization. Each pair is emitted only by its larger set. A shared feature weighs at most 1 / ln 3,
        which gives a lower bound on the size of the smaller set.
        """
        min_size_ratio = (max(0.0, min_similarity - 1e-9) * math.log(3)) ** 2
        size_filter = (
            f"entry_size BETWEEN {min_size_ratio}D * probe_size AND probe_size"
        )
        matches = self.index.matches_from(
            self.probes(), cosine, min_similarity, size_filter
        )
        return matches.filter(
            "entry_size < probe_size OR probe < entry OR probe = entry AND copies > 1"
        ).selectExpr(
            "probe AS class_id",
            "entry AS other_id",
            "n_shared",
            "overlap AS cooccurrence",
            "score AS similarity",
        )

    def pairs_from(self, min_similarity: float) -> DataFrame:
        """Return each pair that meets ``min_similarity`` once, with the lower id first.

        Columns: the subject, ``neighbor_id, n_shared, cooccurrence, similarity``.
        """
        pairs = materialize(self.class_pairs_from(min_similarity)).selectExpr(
            "*", "class_id AS a", "other_id AS b"
        )
        pairs = self.classes.expand(self.classes.expand(pairs, "a"), "b").filter(
            "class_id != other_id OR a < b"
        )
        return pairs.selectExpr(
            f"least(a, b) AS {self.subject}",
            "greatest(a, b) AS neighbor_id",
            "n_shared",
            "cooccurrence",
            "similarity",
        )

    def probes(self, targets: DataFrame | None = None) -> Probes:
        """Build probes for the classes of all subjects, or of those in ``targets``, allowing self-matches."""
        entries = (
            None
            if targets is None
            else self._askers(targets).select("entry").distinct()
        )
        return self.index.entries_as_probes(
            DAMPED_WEIGHT, entries, find_themselves=True
        )

    def _askers(self, targets: DataFrame | None) -> DataFrame:
        return self.classes.classify(
            None if targets is None else targets.select(self.subject)
        )

    def _gathered(
        self, k: int, targets: DataFrame | None, packed: bool, leaders_only: bool
    ) -> DataFrame:
        """Find the top ``k + 1`` subjects per class, then remove each member from its own neighbor list."""
        target_classes, metrics = materialize_measured(
            self._askers(targets), n="count(*)"
        )
        entries = (
            None
            if targets is None
            else broadcast_if_small(target_classes.select("entry"), metrics["n"])
        )
        probes = self.index.entries_as_probes(
            DAMPED_WEIGHT, entries, find_themselves=True
        )
        probes = (
            probes
            if targets is None
            else replace(probes, rows=materialize(probes.rows))
        )
        salted_targets = self.classes.in_lanes(target_classes)
        extra_members = self.classes.further_members(k + 1)
        matches, remaining = self.index.best_lists(
            probes, cosine, k + 1, 0.0, leaders_only, salted_targets, extra_members
        )
        matches = matches.selectExpr(
            "explode(asked_by) AS member", "entry", "n_shared", "score"
        )
        matches = matches.selectExpr(
            "*",
            f"coalesce(nullif(int(array_position(entry, member)), 0), {k + 1}) AS own_rank",
        )

        def exclude_self(column: str) -> str:
            return f"concat(slice({column}, 1, own_rank - 1), slice({column}, own_rank + 1, {k}))"

        n_neighbors = "size(entry) - int(own_rank <= size(entry))"
        neighbors = matches.filter(f"{n_neighbors} > 0").selectExpr(
            f"member AS {self.subject}",
            f"sequence(1, {n_neighbors}) AS rank",
            f"{exclude_self('entry')} AS neighbor_id",
            f"{exclude_self('n_shared')} AS n_shared",
            f"{exclude_self('score')} AS similarity",
        )
        if not packed:
            neighbors = neighbors.selectExpr(
                self.subject,
                "inline(arrays_zip(rank, neighbor_id, n_shared, similarity))",
            )
        if remaining is None:
            return neighbors
        search = (
            partial(self.index.likely_matches, n_orders=0)
            if leaders_only
            else self.index.best_by_rows
        )
        return neighbors.unionByName(
            self._as_neighbors(search(remaining, cosine, k + 1), k, targets, packed)
        )

    def _as_neighbors(
        self, class_matches: DataFrame, k: int, targets: DataFrame | None, packed: bool
    ) -> DataFrame:
        neighbors = self.classes.best_members(
            class_matches, self._askers(targets), k
        ).selectExpr(
            f"probe AS {self.subject}",
            "rank",
            "entry AS neighbor_id",
            "n_shared",
            "score AS similarity",
        )
        return pack_runs(neighbors, self.subject) if packed else neighbors
