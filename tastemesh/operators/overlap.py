"""Exact top-k similarity search over sparse sets, avoiding a quadratic join on popular keys.

An *entry* is a set of *keys*: a user and their items, or an item and its features. A *probe* is a
query set of weighted keys. Their *overlap* is the sum of the probe's weights over the keys they share,
and a *score* is any function of the overlap and the two sizes that is increasing in the overlap and
non-increasing in the entry's size.

Joining probes to entries by key finds every overlap, but a key with a million postings yields a
trillion pairs. Keys with many postings, the *hot* keys, are therefore handled separately:

1. Each probe and entry stores its hot keys *inline* in a short array, most popular first (``carried``
   in column and field names). The array is repeated in each of an entry's postings, so a large entry
   omits the hot keys that have fewer postings than it has keys, and is joined on those like regular keys.
2. A probe is joined to all postings of its regular keys. The hot-key part of each overlap is computed
   from the two arrays.
3. Any other match shares only hot keys with the probe. Under the least popular shared key, the score
   depends only on the entry's size and which more popular keys it contains. Entries that agree on
   both are *equivalent*, and only their lowest ids can win the tie-break. This prunes a hot key's
   postings to a few candidates.
4. For each hot key, probes and candidates are scored by tiled matrix multiplication, which emits
   only each probe's top matches (see ``tiles``). When there are many tiles, step 2 and a first tile
   give each probe a *score threshold*, and tiles whose entries are too large to reach it are skipped.

In a self-join, step 2 does not produce a row per pair either. Blocks of probes fetch their keys'
posting lists (see ``blocks``), and step 4 runs once per distinct search, which yields one more list
to fetch. Probes too large for a block fall back to the row-based join, as do all probes of an index
whose entries typically have many inline hot keys.

The result is exact: anything pruned in steps 3 and 4 provably ranks below the k-th match.
"""

from __future__ import annotations

import math
import threading
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.packed import all_in_lists, best_in_lists
from tastemesh.functions.scores import Score, order_by_score_desc, rank_key
from tastemesh.operators.blocks import BlockKernel, map_with_lists
from tastemesh.operators.relational import (
    broadcast_if_small,
    salted_join,
    join_skewed,
    salt_bucket_count,
    number_rows,
    repartition_by_keys,
    summarize,
    top_k,
    union_all,
)
from tastemesh.operators.tiles import (
    UNLIMITED,
    PostingBlocks,
    TileConfig,
    raise_score_thresholds,
    with_score_thresholds,
    with_score,
)
from tastemesh.session import get_parallelism
from tastemesh.sources.scratch import materialize, materialize_measured

LARGEST_HANDFUL = 12
LARGE_ENTRY = 256
MANY_HOT_KEYS = 3
MEETINGS_PER_TASK = 10_000_000
SMALL_INDEX_ROWS = 1_000_000
PAIR_COLUMNS = ("probe", "entry", "probe_size", "entry_size", "copies")
BEST_FIRST = order_by_score_desc("score", "entry")
# Maximum number of keys, and of total postings across those keys, for a probe to fit in a block.
MOST_KEYS, MOST_GATHERED = 200_000, 2_000_000
# The kinds of candidate list that a probe can request.
NOT_CARRYING, CARRYING, LEADERS, CHALLENGERS = range(4)
MATCH_LISTS = ("entry", "entry_size", "copies", "n_shared", "overlap", "score")
LISTS_SCHEMA = """probe BIGINT, probe_size BIGINT, asked_by ARRAY<BIGINT>, entry ARRAY<BIGINT>,
    entry_size ARRAY<BIGINT>, copies ARRAY<BIGINT>, n_shared ARRAY<BIGINT>, overlap ARRAY<DOUBLE>,
    score ARRAY<DOUBLE>"""
LINK_SCHEMA = "probe BIGINT, entry BIGINT, copies BIGINT, n_shared BIGINT, overlap DOUBLE, score DOUBLE"


@dataclass(frozen=True)
class TuningConfig:
    """Performance settings that control how work is distributed. They do not affect exact results.

    ``hot_above``: entry count above which a key is hot. ``carried``: maximum inline hot keys per
    probe or entry; the remaining, less popular ones are joined like regular keys. ``twins_kept``:
    candidates kept per group of equivalent entries; a probe that needs more also scans the rest.
    """

    hot_above: int = 1000
    carried: int = 128
    twins_kept: int = 512
    tiling: TileConfig = TileConfig()

    @classmethod
    def for_top(cls, k: int) -> TuningConfig:
        """Return settings for a top-``k`` search; tiling pays off once a key has several times ``k`` postings."""
        return cls(hot_above=max(200, 4 * k), twins_kept=max(cls.twins_kept, k + 1))


@dataclass(frozen=True)
class Probes:
    """The query side of an ``OverlapIndex`` search.

    ``rows``: ``probe, key, weight, n_entries, probe_size, n_excluded`` and ``carried``, which maps the
    probe's hot keys, most popular first, to their weights. ``largest``: the maximum ``probe_size``.
    ``overflows``: whether any probe has hot keys that are not inlined. ``most_excluded``: the maximum
    ``n_excluded``. ``excluded``: the ``probe, entry`` pairs that must not match, or None if the probes
    are entries and exclude at most self-matches.
    """

    rows: DataFrame
    largest: int
    overflows: bool
    most_excluded: int
    excluded: DataFrame | None = None

    def allowed(self, pairs: DataFrame) -> DataFrame:
        if self.excluded is None:
            return pairs.filter("probe != entry") if self.most_excluded else pairs
        return pairs.join(self.excluded, ["probe", "entry"], "left_anti")


class OverlapIndex:
    """An inverted index over distinct ``entry, key`` rows, materialized once with its search metadata.

    ``postings`` is read several times, so pass a materialized table. An optional ``copies`` column gives
    each entry's multiplicity. The ``rows`` attribute adds the key's ``n_entries`` and ``holders`` (the
    count including copies), as well as ``entry_size``, the entry's inline ``hot_keys`` and their
    ``hot_holders``. Searches return at least ``probe, entry, copies, n_shared, overlap, score``.
    """

    def __init__(self, postings: DataFrame, tuning: TuningConfig = TuningConfig()):
        self._tuning = tuning
        self._cut: dict[int, PostingBlocks] = {}
        self._cutting = threading.Lock()
        self._context = copy_context()
        self._is_hot = f"n_entries > {tuning.hot_above}"
        self._lanes = f"least({salt_bucket_count('n_entries', tuning.hot_above)}, {4 * get_parallelism(postings.sparkSession)})"

        postings = (
            postings
            if "copies" in postings.columns
            else postings.selectExpr("*", "1L AS copies")
        )
        counts, key_stats = materialize_measured(
            _key_counts(postings), n_hot=f"count_if({self._is_hot})"
        )
        postings_with_counts = join_skewed(postings, counts, "key")
        hot_rows = join_skewed(
            postings,
            broadcast_if_small(counts.filter(self._is_hot), 3 * key_stats["n_hot"]),
            "key",
        )
        entries = summarize(postings, "entry", entry_size="count(*)")
        entries = entries.join(
            self._hottest(hot_rows, "entry", "holders, n_entries"), "entry", "left"
        )
        inline_keys_expr = f"filter(hottest, hot -> entry_size <= greatest({LARGE_ENTRY}, hot.n_entries))"
        entries = entries.withColumn("hottest", F.expr(inline_keys_expr)).selectExpr(
            "entry",
            "entry_size",
            "coalesce(hottest.key, array()) AS hot_keys",
            "coalesce(hottest.holders, array()) AS hot_holders",
        )
        self.rows, stats = materialize_measured(
            join_skewed(postings_with_counts, entries, "entry"),
            n="count(*)",
            n_hot=f"count_if({self._is_hot})",
            n_carried="count_if(array_contains(hot_keys, key))",
            usually_carried="coalesce(avg(size(hot_keys)), 0D)",
            entries="coalesce(sum(1 / entry_size), 1D)",
            largest_entry="coalesce(max(entry_size), 0)",
            most_entries="coalesce(max(n_entries), 0)",
        )
        self.largest_entry: int = stats["largest_entry"]
        self._most_entries = stats["most_entries"]
        self._handful = min(
            LARGEST_HANDFUL, 1 + math.ceil(1.5 * stats["usually_carried"])
        )
        self._is_small = (
            stats["n"] * (1 + stats["usually_carried"] / self._handful)
            <= SMALL_INDEX_ROWS
        )
        self._has_hot_keys = stats["n_hot"] > 0
        self._is_dense = stats["usually_carried"] >= MANY_HOT_KEYS
        self.is_mostly_hot: bool = stats["n_carried"] >= MANY_HOT_KEYS * round(
            stats["entries"]
        )
        self._overflows = stats["n_hot"] > stats["n_carried"]
        self._postings = self.rows.selectExpr(
            "* EXCEPT (holders, hot_holders)",
            "array_contains(hot_keys, key) AS is_carried",
        )

    def entries_as_probes(
        self, weight: str, only: DataFrame | None = None, find_themselves: bool = False
    ) -> Probes:
        """Build probes from the indexed entries; ``weight`` is a positive SQL expression over a key's ``holders``.

        ``only`` restricts the probes to the ids in its ``entry`` column. All entries remain searchable.
        """
        rows = (
            self.rows
            if only is None
            else join_skewed(self.rows, only, "entry", "left_semi")
        )
        n_excluded = 0 if find_themselves else 1
        rows = rows.selectExpr(
            "entry AS probe",
            "key",
            f"double({weight}) AS weight",
            "n_entries",
            "entry_size AS probe_size",
            f"{n_excluded}L AS n_excluded",
            f"map_from_arrays(hot_keys, transform(hot_holders, holders -> double({weight}))) AS carried",
        )
        return Probes(rows, self.largest_entry, self._overflows, n_excluded)

    def weighted_probes(
        self, probe_keys: DataFrame, weight: str, excluded: DataFrame
    ) -> Probes:
        """Build probes from distinct ``probe, key`` rows.

        ``weight`` is a positive SQL expression over those rows and ``holders``. Keys missing from the
        index are dropped and do not count toward ``probe_size``. ``excluded`` lists distinct
        ``probe, entry`` pairs that must not match.
        """
        weighted_keys = join_skewed(probe_keys, _key_counts(self.rows), "key")
        weighted_keys = materialize(
            weighted_keys.selectExpr(
                "probe", "key", f"double({weight}) AS weight", "n_entries"
            )
        )
        probes, stats = materialize_measured(
            summarize(
                weighted_keys,
                "probe",
                probe_size="count(*)",
                n_hot=f"count_if({self._is_hot})",
            )
            .join(self._hottest(weighted_keys, "probe", "weight"), "probe", "left")
            .join(summarize(excluded, "probe", n_excluded="count(*)"), "probe", "left"),
            largest="coalesce(max(probe_size), 0)",
            most_hot="coalesce(max(n_hot), 0)",
            most_excluded="coalesce(max(n_excluded), 0)",
        )
        probes = probes.selectExpr(
            "probe",
            "probe_size",
            "coalesce(n_excluded, 0) AS n_excluded",
            "coalesce(map_from_arrays(hottest.key, hottest.weight), map()) AS carried",
        )
        rows = join_skewed(weighted_keys, probes, "probe")
        overflows = stats["most_hot"] > self._tuning.carried
        return Probes(
            rows, stats["largest"], overflows, stats["most_excluded"], excluded
        )

    def best_matches(
        self, probes: Probes, score: Score, k: int, at_least: float = 0.0
    ) -> DataFrame:
        """Return each probe's top ``k`` entries that share a key and score ``at_least``, with their ``rank``."""
        if probes.excluded is not None:
            return self.best_by_rows(probes, score, k, at_least)
        lists, remaining = self.best_lists(probes, score, k, at_least)
        best = lists.selectExpr(
            "*", f"posexplode(arrays_zip({', '.join(MATCH_LISTS)})) AS (place, found)"
        )
        best = best.selectExpr("probe", "probe_size", "found.*", "place + 1 AS rank")
        return (
            best.union(
                self.best_by_rows(remaining, score, k, at_least).select(best.columns)
            )
            if remaining
            else best
        )

    def best_lists(
        self,
        probes: Probes,
        score: Score,
        k: int,
        at_least: float = 0.0,
        leaders_only: bool = False,
        asked_by: DataFrame | None = None,
        others: DataFrame | None = None,
    ) -> tuple[DataFrame, Probes | None]:
        """Return self-join ``best_matches`` as ``MATCH_LISTS`` per probe, and any probes that need a row-based join.

        ``leaders_only`` returns ``likely_matches`` without MinHash candidates instead. Given ``probe, asked_by``
        rows, a probe's lists are repeated for each of its ``asked_by`` arrays. ``entry, others`` rows list the
        duplicate ids that an entry with copies represents, all higher than its own; these are then ranked too.
        """
        if self.is_mostly_hot and not leaders_only:
            # These probes rarely share a search, and without per-probe thresholds the tiles emit k rows per key.
            return (
                self.rows.sparkSession.createDataFrame([], LISTS_SCHEMA).limit(0),
                probes,
            )
        requests, candidates = self._requests(
            probes, score, k, at_least, LEADERS if leaders_only else CHALLENGERS
        )
        kernel = partial(best_in_lists, score, k, at_least)
        return self._gather(
            probes,
            requests,
            _to_list_fragments(candidates, others),
            kernel,
            LISTS_SCHEMA,
            asked_by,
        )

    def listed_matches(self, probes: Probes, score: Score) -> DataFrame:
        """Return all self-join ``joined_matches`` as ``LINK_SCHEMA`` plus ``hot_overlap``, without shuffling pairs."""
        requests, candidates = self._requests(probes, score, 0, 0.0, None)
        kernel = partial(all_in_lists, score)
        schema = f"{LINK_SCHEMA}, hot_overlap DOUBLE"
        matches, remaining = self._gather(
            probes, requests, _to_list_fragments(candidates, None), kernel, schema
        )
        return (
            matches.union(self.joined_matches(remaining, score).select(matches.columns))
            if remaining
            else matches
        )

    @staticmethod
    def _gather(
        probes: Probes,
        askers: DataFrame,
        lists: DataFrame,
        kernel: BlockKernel,
        schema: str,
        asked_by: DataFrame | None = None,
    ) -> tuple[DataFrame, Probes | None]:
        """Apply ``kernel`` to the requests that fit in a block; return its output and any oversized probes."""
        if asked_by is None:
            askers = askers.selectExpr("*", "array(probe) AS asked_by")
        else:
            askers = askers.join(asked_by, "probe")
        fits_block = f"n_members <= {MOST_GATHERED}"
        askers, stats = materialize_measured(
            askers,
            n=f"coalesce(sum(if({fits_block}, n_members, 0)), 0)",
            n_large=f"count_if(NOT {fits_block})",
        )
        list_keys_expr = "inline(arrays_zip(keys, kinds)) AS (key, kind)"
        matches = map_with_lists(
            askers.filter(fits_block),
            "probe",
            list_keys_expr,
            lists,
            stats["n"],
            kernel,
            schema,
        )
        if not stats["n_large"] and probes.largest <= MOST_KEYS:
            return matches, None
        oversized_ids = broadcast_if_small(
            askers.filter(f"NOT {fits_block}").select("probe"), stats["n_large"]
        )
        oversized_rows = join_skewed(probes.rows, oversized_ids, "probe", "left_semi")
        oversized_rows = oversized_rows.union(
            probes.rows.filter(f"probe_size > {MOST_KEYS}")
        )
        return matches, replace(probes, rows=materialize(oversized_rows))

    def best_by_rows(
        self, probes: Probes, score: Score, k: int, at_least: float = 0.0
    ) -> DataFrame:
        """Compute ``best_matches`` with a row per pair; supports any exclusions and splits a probe across tasks."""
        best = self._best_met(probes, self.joined_matches(probes, score, at_least), k)
        if not self._has_hot_keys:
            return best
        posting_blocks = self._strips(k + probes.most_excluded)
        queries = with_score_thresholds(
            self._seekers(probes, f"{k} + n_excluded"), at_least
        )
        if posting_blocks.are_many or self._is_dense or probes.excluded is not None:
            best = materialize(best)
            queries = posting_blocks.scouted(
                raise_score_thresholds(queries, best.filter(f"rank = {k}")),
                score,
                "is_rarest",
            )
        return top_k(
            self._merge(best, posting_blocks.best(queries, score), probes, score),
            "probe",
            BEST_FIRST,
            k,
        )

    def likely_matches(
        self, probes: Probes, score: Score, k: int, n_orders: int
    ) -> DataFrame:
        """Approximate self-join ``best_matches`` at a per-probe cost independent of the index size.

        For hot keys, a probe is compared only with each key's smallest entries and with ``n_orders`` blocks
        of entries that sort next to it by the MinHash signature of their hot keys. Scores are exact, but a
        better entry that shares only hot keys with the probe can be missed.
        """
        n_candidates = k + probes.most_excluded
        smallest_entries = self._leaders(n_candidates)
        minhash_pairs = (
            self._lookalikes(probes, n_orders, max(n_candidates, 32))
            if n_orders
            else None
        )
        return self._best_met(
            probes,
            self._meet(probes, score, "true", smallest_entries, minhash_pairs),
            k,
        )

    def matches_from(
        self, probes: Probes, score: Score, at_least: float, size_filter: str = "true"
    ) -> DataFrame:
        """Return all pairs that share a key, score ``at_least`` and satisfy the SQL predicate ``size_filter``."""
        matches = probes.allowed(
            self.joined_matches(probes, score, at_least, size_filter)
        )
        if not self._has_hot_keys:
            return matches
        hot_matches = self._strips(UNLIMITED).best(
            with_score_thresholds(self._seekers(probes, f"{UNLIMITED}"), at_least),
            score,
        )
        return self._merge(matches, hot_matches.filter(size_filter), probes, score)

    def joined_matches(
        self,
        probes: Probes,
        score: Score,
        at_least: float = 0.0,
        size_filter: str = "true",
    ) -> DataFrame:
        """Like ``matches_from``, but only for pairs that share a key not inlined on both sides.

        Exclusions are not applied. ``hot_overlap`` is the part of the overlap from keys inlined on both sides.
        """
        matches = self._meet(probes, score, size_filter, self._postings.limit(0))
        return (
            matches.filter(f"{rank_key('score')} >= {rank_key(at_least)}")
            if at_least
            else matches
        )

    def _leaders(self, n: int) -> DataFrame:
        return top_k(
            self._postings.filter("is_carried"), "key", "entry_size, entry", n
        ).drop("rank")

    def _requests(
        self,
        probes: Probes,
        score: Score,
        k: int,
        at_least: float,
        hot_kind: int | None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return a row per probe with its requested lists and their total ``n_members``, and the rows of all lists."""
        n_candidates = k + probes.most_excluded
        is_inlined = "map_contains_key(carried, key)"
        probes = replace(probes, rows=probes.rows.filter(f"probe_size <= {MOST_KEYS}"))
        rows = probes.rows.selectExpr(
            "*", f"if({is_inlined}, {n_candidates}, n_entries) AS n"
        )
        requests = [rows.selectExpr("*", f"{NOT_CARRYING} AS kind")]
        candidates = [
            self._postings.filter("NOT is_carried").selectExpr(
                "*", f"{NOT_CARRYING} AS kind"
            )
        ]
        if probes.overflows:
            overflow = rows.filter(
                f"{self._is_hot} AND NOT {is_inlined} AND n_entries <= {MOST_GATHERED}"
            )
            inlined = join_skewed(
                self._postings.filter("is_carried"),
                overflow.select("key").distinct(),
                "key",
                "semi",
            )
            requests.append(
                overflow.selectExpr("probe", "key", "weight", f"{CARRYING} AS kind")
            )
            candidates.append(inlined.selectExpr("*", f"{CARRYING} AS kind"))
        if self._has_hot_keys and hot_kind == LEADERS:
            requests.append(
                rows.filter(is_inlined).selectExpr(
                    "probe", "key", "0D AS weight", f"{LEADERS} AS kind"
                )
            )
            candidates.append(
                self._leaders(n_candidates).selectExpr("*", f"{LEADERS} AS kind")
            )
        elif self._has_hot_keys and hot_kind == CHALLENGERS:
            searches, hot_matches = self._shared_searches(
                probes, score, n_candidates, at_least
            )
            requests.append(
                searches.selectExpr(
                    "probe", "search AS key", "0D AS weight", f"{CHALLENGERS} AS kind"
                )
            )
            candidates.append(
                hot_matches.selectExpr("*", "probe AS key", f"{CHALLENGERS} AS kind")
            )
        weights_on_first_key = F.expr(
            "if(size(carried) = 0 OR key = get(map_keys(carried), 0), carried, NULL)"
        )
        probe_requests = summarize(
            repartition_by_keys(
                union_all(requests, allow_missing=True).withColumn(
                    "carried", weights_on_first_key
                ),
                "probe",
            ),
            "probe",
            probe_size="max(probe_size)",
            n_excluded="max(n_excluded)",
            n_members="sum(n)",
            carried="first(carried, true)",
            wanted="collect_list(struct(kind, key, weight))",
        ).selectExpr(
            "* EXCEPT (carried, wanted)",
            *("wanted.kind AS kinds", "wanted.key AS keys", "wanted.weight AS weights"),
            *("map_keys(carried) AS hot", "map_values(carried) AS hot_weights"),
        )
        return probe_requests, union_all(candidates, allow_missing=True)

    def _shared_searches(
        self, probes: Probes, score: Score, n: int, at_least: float
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``probe, search`` per hot-key query, and each search's top ``n`` with the search id as ``probe``.

        Queries with the same size, keys and weights match the same entries, so they are deduplicated.
        """
        queries = self._seekers(probes, f"{n}")
        dedup_keys = ["key", "probe_size", "keys", "weights"]
        searches = queries.drop("probe", "is_rarest").distinct()
        searches = materialize(
            searches.selectExpr("*", "monotonically_increasing_id() AS search")
        )
        posting_blocks = self._strips(n)
        unique_queries = with_score_thresholds(
            searches.withColumnRenamed("search", "probe"), at_least
        )
        if posting_blocks.are_many:
            unique_queries = posting_blocks.scouted(unique_queries, score, "true")
        return join_skewed(
            queries, searches.select(*dedup_keys, "search"), dedup_keys
        ), materialize(posting_blocks.best(unique_queries, score))

    def _hottest(
        self, key_rows: DataFrame, owner: str, value_columns: str
    ) -> DataFrame:
        """Collect the hot keys to inline per ``owner``, most popular first, each with its ``value_columns``."""
        top_keys = top_k(
            key_rows.filter(self._is_hot),
            owner,
            "n_entries DESC, key",
            self._tuning.carried,
        )
        return summarize(
            top_keys,
            owner,
            hottest=f"sort_array(collect_list(struct(rank, key, {value_columns})))",
        )

    def _lookalikes(self, probes: Probes, n_orders: int, block_size: int) -> DataFrame:
        """Generate candidate pairs within blocks of entries sorted by hot-key MinHash signature, once per ordering."""
        entries = self.rows.filter("size(hot_keys) > 1 AND key = get(hot_keys, 0)")
        signature = "sort_array(transform(hot_keys, hot_key -> xxhash64(ordering, hot_key))) AS signature"
        seeded = entries.selectExpr(
            "entry",
            "entry_size",
            "hot_keys",
            f"explode(sequence(1, {n_orders})) AS ordering",
        )
        sorted_entries = number_rows(
            seeded.selectExpr("*", signature), ["signature", "entry"], "position"
        )
        blocks = sorted_entries.selectExpr(
            "*", f"position div {block_size} AS block", "signature[0] AS lowest"
        )
        probe_rows = probes.rows.filter("key = get(map_keys(carried), 0)")
        probe_rows = probe_rows.join(
            blocks.selectExpr("entry AS probe", "block", "lowest"), "probe"
        )
        candidates = self._in_handfuls(
            blocks.select("block", "lowest", "entry", "entry_size", "hot_keys")
        )
        return repartition_by_keys(probe_rows, "block", "lowest").join(
            candidates, ["block", "lowest"]
        )

    def _best_met(self, probes: Probes, matches: DataFrame, k: int) -> DataFrame:
        if probes.excluded is not None:
            # Prune within the existing partitions to reduce the shuffle for the exclusion anti-join.
            rank_expr = f"row_number() OVER (PARTITION BY probe, part ORDER BY {BEST_FIRST}) AS place"
            matches = matches.selectExpr("*", rank_expr).filter(
                f"place <= {k} + n_excluded"
            )
        return top_k(probes.allowed(matches), "probe", BEST_FIRST, k)

    def _meet(
        self,
        probes: Probes,
        score: Score,
        size_filter: str,
        hot_postings: DataFrame,
        minhash_pairs: DataFrame | None = None,
    ) -> DataFrame:
        """Compute exact scores for candidate pairs.

        Candidates share a key not inlined on both sides, join through ``hot_postings`` or are in ``minhash_pairs``.
        """
        not_overflow = (
            f"NOT ({self._is_hot}) OR map_contains_key(carried, key)"
            if probes.overflows
            else "true"
        )
        terms = self._join_shown(
            probes.rows.filter(not_overflow), hot_postings
        ).selectExpr("*", "NOT is_carried AS key_counts")
        if probes.overflows:
            overflow = probes.rows.filter(f"NOT ({not_overflow})")
            chunked_postings = self._in_handfuls(self._postings.filter(self._is_hot))
            overflow_terms = salted_join(
                overflow, chunked_postings, "key", self._lanes, "entry"
            )
            terms = terms.unionByName(
                overflow_terms.selectExpr("*", "true AS key_counts")
            )
        if minhash_pairs is not None:
            terms = terms.unionByName(
                minhash_pairs.selectExpr("*", "false AS key_counts"),
                allowMissingColumns=True,
            )

        weights = [f"try_element_at(carried, hot_{i})" for i in range(self._handful)]
        terms = terms.filter(size_filter).selectExpr(
            *PAIR_COLUMNS,
            "n_excluded",
            "is_first",
            "if(is_first AND key_counts, weight, NULL) AS key_weight",
            " + ".join(f"int({weight} IS NOT NULL)" for weight in weights)
            + " AS n_carried",
            " + ".join(f"coalesce({weight}, 0D)" for weight in weights)
            + " AS carried_weight",
        )
        # Each join match of a pair repeats all of the entry's hot-key chunks, so divide by the match count.
        hot_overlap = "sum(carried_weight) / count_if(is_first)"
        return self._per_pair(
            terms,
            probes,
            score,
            n_excluded="max(n_excluded)",
            n_shared="count(key_weight) + sum(n_carried) div count_if(is_first)",
            overlap=f"coalesce(sum(key_weight), 0D) + {hot_overlap}",
            hot_overlap=hot_overlap,
        )

    def _join_shown(self, probe_rows: DataFrame, hot_postings: DataFrame) -> DataFrame:
        """Join probe rows by key to ``hot_postings`` and to the postings whose key is not inlined."""
        non_inlined = self._postings.filter("NOT is_carried")
        if self._is_small:
            # Repartition by probe before the broadcast join to avoid shuffling the pairs.
            candidates = self._in_handfuls(non_inlined.unionByName(hot_postings)).drop(
                "n_entries"
            )
            return repartition_by_keys(probe_rows, "probe").join(
                F.broadcast(candidates), "key"
            )
        # Salt the join: replicate a hot key's few candidates to every bucket and spread its probes across them.
        candidates = self._in_handfuls(
            non_inlined.unionByName(repartition_by_keys(hot_postings, "key", "entry"))
        )
        candidates = candidates.selectExpr(
            "* EXCEPT (n_entries)", f"explode(sequence(0L, {self._lanes} - 1)) AS lane"
        )
        probe_rows = probe_rows.selectExpr(
            "*", f"pmod(xxhash64(probe), {self._lanes}) AS lane"
        )
        return probe_rows.join(candidates, ["key", "lane"]).drop("lane")

    def _seekers(self, probes: Probes, wanted: str) -> DataFrame:
        """Build one query per probe and inline hot key, covering that key and the more popular ones.

        This prefix overlap is an underestimate except at the least popular key that a pair shares, so a
        pair's maximum score is the exact one.
        """
        hot_rows = probes.rows.filter(self._is_hot).selectExpr(
            "*", "array_position(map_keys(carried), key) AS place"
        )
        queries = hot_rows.filter("place > 0").selectExpr(
            "probe",
            "probe_size",
            "key",
            "slice(map_keys(carried), 1, place) AS keys",
            "slice(map_values(carried), 1, place) AS weights",
            "place = size(carried) AS is_rarest",
            f"bigint({wanted}) AS wanted",
        )
        return queries.selectExpr(
            "*", "aggregate(weights, 0D, (total, weight) -> total + weight) AS overlap"
        )

    def _strips(self, max_matches: int) -> PostingBlocks:
        """Return the hot-key posting blocks for queries of up to ``max_matches`` matches, cached per index."""
        with self._cutting:
            if max_matches not in self._cut:
                # Build in the index's scratch scope so the blocks have the same lifetime as its rows.
                self._cut[max_matches] = self._context.run(
                    self._cut_strips, max_matches
                )
            return self._cut[max_matches]

    def _cut_strips(self, max_matches: int) -> PostingBlocks:
        postings = self._postings.filter("is_carried").selectExpr(
            "* EXCEPT (hot_keys, is_carried)",
            "slice(hot_keys, 1, array_position(hot_keys, key)) AS keys",
        )
        group_limit = min(max_matches, self._tuning.twins_kept)
        top_postings = (
            postings
            if max_matches == UNLIMITED
            else top_k(postings, ["key", "entry_size", "keys"], "entry", group_limit)
        )
        candidates = top_postings.selectExpr(*postings.columns, "0 AS n_ahead")
        if group_limit < max_matches < UNLIMITED:
            candidates = candidates.unionByName(
                postings.join(top_postings, ["key", "entry"], "anti").withColumn(
                    "n_ahead", F.lit(group_limit)
                )
            )
        return PostingBlocks(candidates, self._most_entries, self._tuning.tiling)

    def _merge(
        self, matches: DataFrame, hot_matches: DataFrame, probes: Probes, score: Score
    ) -> DataFrame:
        parts = (
            part.select(*PAIR_COLUMNS, "n_shared", "overlap")
            for part in (matches, probes.allowed(hot_matches))
        )
        return self._per_pair(
            union_all(parts),
            probes,
            score,
            n_shared="max(n_shared)",
            overlap="max(overlap)",
        )

    def _per_pair(
        self, rows: DataFrame, probes: Probes, score: Score, **aggregates: str
    ) -> DataFrame:
        """Aggregate and score each pair, partitioned by probe for later ranking; very large probes are salted."""
        keys_per_task = (
            self._tuning.carried
            if probes.overflows
            else MEETINGS_PER_TASK // self._tuning.hot_above + 1
        )
        if probes.largest > keys_per_task:
            salt_expr = f"pmod(xxhash64(entry), {salt_bucket_count('probe_size', keys_per_task)}) AS part"
            rows = repartition_by_keys(rows.selectExpr("*", salt_expr), "probe", "part")
        else:
            rows = repartition_by_keys(rows, "probe").selectExpr("*", "0L AS part")
        passthrough = {name: f"max({name})" for name in PAIR_COLUMNS[2:]}
        return with_score(
            summarize(rows, ["probe", "part", "entry"], **passthrough, **aggregates),
            score,
        )

    def _in_handfuls(self, postings: DataFrame) -> DataFrame:
        """Split ``hot_keys`` into fixed-width chunks of columns, one row each; array sums do not support codegen."""
        start_expr = f"explode(sequence(0, greatest(size(hot_keys) - 1, 0), {self._handful})) AS start"
        chunk_columns = (
            f"get(hot_keys, start + {i}) AS hot_{i}" for i in range(self._handful)
        )
        chunks = postings.selectExpr("*", start_expr)
        return chunks.selectExpr(
            "* EXCEPT (hot_keys, start)", "start = 0 AS is_first", *chunk_columns
        )


def _to_list_fragments(candidates: DataFrame, others: DataFrame | None) -> DataFrame:
    """Convert each row to a fragment of its ``key, kind`` list's flat arrays, concatenated when sent to a block."""
    optional_columns = ("array(0L) AS others", "0D AS overlap", "0L AS n_shared")
    if others is not None:
        with_duplicates = join_skewed(
            candidates.filter("copies > 1"), others, "entry", "left"
        )
        candidates = candidates.filter("copies = 1").unionByName(with_duplicates, True)
    candidates = candidates.unionByName(
        candidates.limit(0).selectExpr(*optional_columns), True
    )
    hot_keys, duplicate_ids = (
        f"coalesce({name}, array())" for name in ("hot_keys", "others")
    )
    return candidates.selectExpr(
        *(
            "key",
            "kind",
            *(f"array({name}) AS {name}" for name in ("entry", "entry_size", "copies")),
        ),
        *(f"{hot_keys} AS hot_keys", f"array(size({hot_keys})) AS n_hot"),
        *(f"{duplicate_ids} AS others", f"array(size({duplicate_ids})) AS n_others"),
        *(
            f"if(kind = {CHALLENGERS}, array({name}), array()) AS {name}"
            for name in ("overlap", "n_shared")
        ),
    )


def _key_counts(postings: DataFrame) -> DataFrame:
    return summarize(postings, "key", n_entries="count(*)", holders="sum(copies)")
