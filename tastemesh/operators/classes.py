"""Equivalence classes of entries with identical key sets, so that a search compares only one entry per class.

A class is represented by its lowest member id, and an entry without duplicates is a singleton class. Key sets are
treated as equal if their fingerprints match: the set size and four sums of independent 32-bit key hashes. The sums
are aggregated in parallel however large a set is, and two different sets collide with probability 2^-128.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.scores import order_by_score_desc, rank_key
from tastemesh.operators.relational import (
    join_skewed,
    salt_bucket_count,
    repartition_by_keys,
    summarize,
    top_k,
)
from tastemesh.sources.scratch import materialize, materialize_measured

MEMBERS_PER_LANE = 1024
FINGERPRINT = {"size": "count(*)"} | {
    f"sum_{n}": f"sum(shiftright(xxhash64({n}, key), 32))" for n in range(4)
}


class EquivalenceClasses:
    """The equivalence classes of a materialized table of distinct ``entry, key`` rows.

    ``members`` has ``member, entry, copies`` for non-singleton classes: ``entry`` is the class representative
    and ``copies`` is the class size. ``largest`` is the maximum class size.
    """

    def __init__(self, postings: DataFrame):
        self._postings = postings
        fingerprints = summarize(postings, "entry", **FINGERPRINT).withColumnRenamed(
            "entry", "member"
        )
        duplicates = summarize(
            fingerprints, list(FINGERPRINT), entry="min(member)", copies="count(*)"
        ).filter("copies > 1")
        members = join_skewed(fingerprints, duplicates, list(FINGERPRINT)).select(
            "member", "entry", "copies"
        )
        self.members, metrics = materialize_measured(
            members, largest="coalesce(max(copies), 1)"
        )
        self.largest: int = metrics["largest"]

    def postings(self) -> DataFrame:
        """Return ``entry, key, copies`` for each representative, materialized because an index reads it five times."""
        if self.largest == 1:
            return self._postings.selectExpr("entry", "key", "1L AS copies")
        classified = join_skewed(
            self._postings.withColumnRenamed("entry", "member"),
            self.members,
            "member",
            "left",
        )
        representatives = classified.filter("entry IS NULL OR entry = member")
        return materialize(
            representatives.selectExpr(
                "member AS entry", "key", "coalesce(copies, 1L) AS copies"
            )
        )

    def classify(self, ids: DataFrame | None = None) -> DataFrame:
        """Map each distinct id in the one-column ``ids`` (default: all entries) to its class, as ``member, entry``."""
        ids = (
            (self._postings.select("entry") if ids is None else ids)
            .toDF("member")
            .distinct()
        )
        return ids.join(self.members, "member", "left").selectExpr(
            "member", "coalesce(entry, member) AS entry"
        )

    def expand(
        self, df: DataFrame, class_col: str, has_duplicates: str = "true"
    ) -> DataFrame:
        """Replicate each row for every member of its class, setting ``class_col`` to the member. Reads ``df`` twice.

        The SQL predicate ``has_duplicates`` can exclude singleton classes, so that their rows skip the join.
        """
        if self.largest == 1:
            return df
        members = self.members.withColumnRenamed("entry", class_col)
        replicas = df.filter(has_duplicates)
        join_keys = [class_col]
        if self.largest > MEMBERS_PER_LANE:
            n_buckets = salt_bucket_count("copies", MEMBERS_PER_LANE)
            join_keys = [class_col, "lane"]
            members = members.selectExpr(
                "*", f"pmod(xxhash64(member), {n_buckets}) AS lane"
            )
            replicas = repartition_by_keys(
                join_skewed(replicas, members.select(join_keys).distinct(), class_col),
                *join_keys,
            )
        replicas = join_skewed(
            replicas, members.filter(f"member != {class_col}").drop("copies"), join_keys
        )
        return df.unionByName(
            replicas.withColumn(class_col, F.col("member")).select(df.columns)
        )

    def further_members(self, n: int) -> DataFrame | None:
        """Return ``entry, others``: each class's ``n`` lowest member ids, excluding the representative.

        Return None if there are no duplicates.
        """
        if self.largest == 1:
            return None
        lowest_members = top_k(self.members, "entry", "member", n).filter(
            "member != entry"
        )
        return summarize(lowest_members, "entry", others="collect_list(member)")

    def in_lanes(self, requesters: DataFrame) -> DataFrame:
        """Group ``classify`` output into ``probe, asked_by`` salt buckets of up to about ``MEMBERS_PER_LANE`` members."""
        with_counts = join_skewed(
            requesters, summarize(requesters, "entry", n="count(*)"), "entry"
        )
        salt_expr = f"pmod(xxhash64(member), {salt_bucket_count('n', MEMBERS_PER_LANE)}) AS lane"
        salted = with_counts.selectExpr("entry AS probe", "member", salt_expr)
        return summarize(
            salted, ["probe", "lane"], asked_by="collect_list(member)"
        ).drop("lane")

    def best_members(
        self, top_classes: DataFrame, requesters: DataFrame, k: int
    ) -> DataFrame:
        """Return the top ``k`` other members for each ``classify`` row, given the top ``k + 1`` classes for its class.

        ``top_classes`` has ``probe, rank, entry, copies, score``, and a class may match itself. No member
        outranks its class representative, so those classes contain the top ``k + 1`` members. That ranking is
        built once per class, and each requester then only drops its self-match.
        """
        self_key_expr = f"max(if(entry = probe, {rank_key('score')}, NULL)) OVER (PARTITION BY probe) AS own_key"
        ranked = top_classes.selectExpr("*", self_key_expr)
        if self.largest > 1:
            ranked = top_k(
                self._contenders(ranked, k + 1),
                "probe",
                order_by_score_desc("score", "entry"),
                k + 1,
            )
        matches = join_skewed(
            ranked, requesters.withColumnRenamed("entry", "probe"), "probe"
        ).filter("entry != member")
        ranks_after_requester = f"own_key >= {rank_key('score')} + int(member > entry)"
        updated_cols = {
            "probe": F.col("member"),
            "rank": F.expr(f"if({ranks_after_requester}, rank - 1, rank)"),
        }
        return (
            matches.withColumns(updated_cols)
            .filter(f"rank <= {k}")
            .select(top_classes.columns)
        )

    def _contenders(self, top_classes: DataFrame, n: int) -> DataFrame:
        """Expand each class into as many of its lowest member ids as fit in the top ``n`` after higher-ranked classes."""
        higher_score_frame = f"ORDER BY {rank_key('score')} DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        free_slots_expr = f"{n} - greatest(sum(copies) OVER (PARTITION BY probe {higher_score_frame}), rank - 1) AS room"
        lowest_members = summarize(
            top_k(self.members, "entry", "member", n),
            "entry",
            ids="sort_array(collect_list(member))",
        )
        return join_skewed(
            top_classes.selectExpr("*", free_slots_expr).filter("room > 0"),
            lowest_members,
            "entry",
            "left",
        ).selectExpr(
            "* EXCEPT (rank, entry, room, ids)",
            "explode(coalesce(slice(ids, 1, int(room)), array(entry))) AS entry",
        )
