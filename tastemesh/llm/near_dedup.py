"""Near-duplicate detection by Jaccard similarity of word shingles, using SetSketch LSH.

1. Sketch every text, and collapse texts with identical shingle sets into one *node*.
2. Bucket nodes that match on a band of registers. Pair each with the bucket's most central node,
   so the number of candidate pairs is linear in the bucket size.
3. Prune candidates by the joint likelihood of their sketches, and verify the rest on the full sets.
4. A bucket is *unresolved* if its other members still span several components, since they may match
   each other. An exact prefix filter generates candidate pairs among those nodes for step 3.
5. Where that filter would still generate too many pairs, compare the full sets in tiles (see ``crowds``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tastemesh.llm.batches import (
    WordBatch,
    binary_array,
    sizes_to_offsets,
    enumerate_groups,
    flatten_bytes,
    map_chunks,
    with_kernel_result,
    mix64,
)
from tastemesh.llm.crowds import CandidateBlocks
from tastemesh.llm.rows import doc_key, text_bytes, unpack
from tastemesh.llm.setsketch import JointLikelihood, SetSketch
from tastemesh.llm.sieve import BloomFilterSet, join_doc_attributes, fetch_texts
from tastemesh.operators.graph import connected_components
from tastemesh.operators.relational import (
    join_skewed,
    repartition_by_keys,
    summarize,
    top_row,
    union_all,
)
from tastemesh.sources.scratch import (
    materialize,
    materialize_measured,
    materialize_result,
)

IS_CROWDED = "n_entries > 64"
# Up to this many blocks, an all-pairs comparison costs no more than merging within each block first.
FEW_BLOCKS = 3


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
    words = WordBatch(texts, lower=True)
    sizes = np.minimum(words.counts, np.maximum(words.counts - shingle_words + 1, 1))
    text_idx, position = enumerate_groups(sizes)
    first_word = words.bounds[text_idx] + position
    text_end = words.bounds[text_idx + 1]
    hashes = words.hashes()
    shingles = np.zeros(len(text_idx), np.uint64)
    for step in range(shingle_words):
        shingles = mix64(
            shingles
            + hashes.take(first_word + step, mode="clip")
            * (first_word + step < text_end)
        )
    for start, end in pairwise(sizes_to_offsets(sizes)):
        shingles[start:end].sort()
    is_new = (position == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_new], sizes_to_offsets(
        np.bincount(text_idx[is_new], minlength=len(texts))
    )


@dataclass(frozen=True)
class NearDuplicateRule:
    """Defines near duplicates as texts whose shingle sets have at least ``min_percent`` Jaccard similarity.

    A shingle is ``shingle_words`` consecutive words with ASCII letters lowercased; a shorter text is a
    single shingle. LSH banding and the likelihood test each have a false negative rate of at most
    ``max_miss`` at the threshold, and a much lower one for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    max_miss: float = 5e-6
    sketch: SetSketch = SetSketch()

    def signatures(self, texts: pa.Array) -> dict:
        """Compute each text's ``n_shingles``, a 128-bit ``digest`` of its shingle set, and its LSH ``bands``."""
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        band_width = self.sketch.band_width(self.min_percent / 100, self.max_miss)
        bands = self.sketch.band_keys(
            self.sketch.registers(shingles, offsets), band_width
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        return {"n_shingles": np.diff(offsets), "digest": digests, "bands": list(bands)}

    def evidence(self, nodes: pa.Array, texts: pa.Array) -> dict:
        """Compute each node's ``size``, ``registers`` and ``shingles`` for verifying candidate pairs."""
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        registers = self.sketch.registers(shingles, offsets).astype("<u2")
        return {
            "node": nodes,
            "size": np.diff(offsets),
            "registers": binary_array(
                registers.ravel(), np.arange(len(texts) + 1) * registers[0].nbytes
            ),
            "shingles": pa.ListArray.from_arrays(
                offsets.astype(np.int32), shingles.view(np.int64)
            ),
        }

    def plausible(
        self,
        a: pa.Array,
        b: pa.Array,
        a_size: pa.Array,
        a_registers: pa.Array,
        b_size: pa.Array,
        b_registers: pa.Array,
    ) -> dict:
        """Return the pairs whose sketches indicate they may reach the similarity threshold."""
        left, right = (
            flatten_bytes(side)[0].view("<u2").reshape(len(a), -1)
            for side in (a_registers, b_registers)
        )
        likelihood = JointLikelihood(
            self.sketch, left, right, a_size.to_numpy(), b_size.to_numpy()
        )
        is_candidate = likelihood.may_reach(self.min_percent / 100, self.max_miss)
        return {"a": a.filter(is_candidate), "b": b.filter(is_candidate)}


def _shared_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``band, node, n_members`` for LSH buckets with more than one node."""
    bands = nodes.selectExpr("node", "explode(bands) AS band")
    shared_bands = materialize(
        summarize(bands, "band", n_members="count(*)").filter("n_members > 1")
    )
    return materialize(
        BloomFilterSet(shared_bands, "band")
        .passing(bands, "band")
        .join(shared_bands, "band")
    )


def _join_node_attributes(
    pairs: DataFrame, attributes: DataFrame, *columns: str
) -> DataFrame:
    """Return ``a, b`` with the given columns of each endpoint's ``node``, as ``a_<column>`` then ``b_<column>``.

    ``a`` may be a hot key. It is joined last, when the rows are large enough for Spark to detect and split the skew.
    """
    for side in ("b", "a"):
        pairs = pairs.join(
            attributes.selectExpr(
                f"node AS {side}", *(f"{name} AS {side}_{name}" for name in columns)
            ),
            side,
        )
    return pairs.select(
        "a", "b", *(f"{side}_{name}" for side in "ab" for name in columns)
    )


def _confirmed(
    pairs: DataFrame, evidence: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return the near-duplicate ``a, b`` pairs, prefiltered by sketch and verified by exact Jaccard similarity."""
    candidates = map_chunks(
        _join_node_attributes(pairs, evidence, "size", "registers"),
        rule.plausible,
        "a BIGINT, b BIGINT",
    )
    overlap = "size(array_intersect(a_shingles, b_shingles))"
    total_size = "(size(a_shingles) + size(b_shingles))"
    is_match = (
        f"{100 + rule.min_percent}L * {overlap} >= {rule.min_percent}L * {total_size}"
    )
    return (
        _join_node_attributes(candidates, evidence, "shingles")
        .filter(is_match)
        .select("a", "b")
    )


def _build_prefix_index(members: DataFrame, min_percent: int) -> DataFrame:
    """Build a ``shingle, node, root, size, reach`` prefix index from materialized ``node, root, size, shingles`` rows.

    With shingles ordered by ascending frequency, the overlap of two sets is bounded by each set's suffix
    length from their first shared shingle. This gives the maximum size of a matching set, stored as
    ``reach``. Shingles from edits and text-specific wording are rare, so texts that are only loosely
    similar exhaust their reach before any common shingle.
    """
    shingles = members.selectExpr(
        "node", "root", "size", "explode(shingles) AS shingle"
    )
    shared_shingles = summarize(shingles, "shingle", n_holders="count(*)").filter(
        "n_holders > 1"
    )
    suffix_length = "row_number() OVER (PARTITION BY node ORDER BY n_holders DESC, shingle) AS n_left"
    entries = join_skewed(shingles, shared_shingles, "shingle").selectExpr(
        "*", suffix_length
    )
    entries = entries.filter(f"100L * n_left >= {min_percent} * size")
    max_match_size = f"{100 + min_percent}L * n_left div {min_percent} - size AS reach"
    return materialize(
        entries.selectExpr("shingle", "node", "root", "size", max_match_size)
    )


def _cross_component_entries(entries: DataFrame) -> DataFrame:
    """Return entries whose shingle spans several components; ``is_outsider`` flags those outside the largest."""
    component_stats = summarize(
        entries, ["shingle", "root"], n="count(*)", size="min(size)"
    )
    shingle_stats = summarize(
        component_stats,
        "shingle",
        main="max(struct(n, root))",
        n_entries="sum(n)",
        least_size="min(size)",
    )
    cross_entries = join_skewed(
        entries, shingle_stats.filter("main.n < n_entries"), "shingle"
    ).filter("reach >= least_size")
    return cross_entries.selectExpr(
        *entries.columns, "n_entries", "root != main.root AS is_outsider"
    )


def _cross_component_pairs(cross_entries: DataFrame) -> DataFrame:
    """Return candidate ``a, b`` pairs that share a shingle and belong to different components."""
    probe_entries = cross_entries.filter("is_outsider").selectExpr(
        "shingle", "struct(node, root, size, reach) AS other"
    )
    pairs = repartition_by_keys(probe_entries, "shingle").join(cross_entries, "shingle")
    pairs = pairs.filter(
        "other.root != root AND size <= other.reach AND other.size <= reach"
    )
    return pairs.selectExpr(
        "least(node, other.node) AS a", "greatest(node, other.node) AS b"
    ).distinct()


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components whose roots are connected by ``a, b`` edges, and return the updated ``node, root``."""
    root_mapping = connected_components(edges).selectExpr(
        "node AS root", "root AS merged"
    )
    return materialize(
        roots.join(root_mapping, "root", "left").selectExpr(
            "node", "coalesce(merged, root) AS root"
        )
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return ``node, root`` for each node that shares an LSH bucket with another."""
    buckets = _shared_lsh_buckets(nodes)
    members = summarize(buckets, "node", centrality="sum(n_members)").join(
        nodes.select("node", "doc"), "node"
    )
    members = materialize(members)
    schema = "node BIGINT, size BIGINT, registers BINARY, shingles ARRAY<BIGINT>"
    evidence = materialize(
        map_chunks(
            fetch_texts(docs, members).select("node", "text"), rule.evidence, schema
        )
    )

    centres = summarize(
        buckets.join(members, "node"),
        "band",
        centre="max(struct(centrality, node)).node",
    )
    centre_pairs = materialize(
        join_skewed(buckets, centres, "band").filter("node != centre").drop("n_members")
    )
    edges = _confirmed(
        centre_pairs.selectExpr("centre AS a", "node AS b").distinct(), evidence, rule
    )
    roots = _merge_components(members.selectExpr("node", "node AS root"), edges)

    centre_pairs = centre_pairs.join(roots, "node")
    unresolved_buckets = summarize(
        centre_pairs, "band", is_open="min(root) != max(root)"
    ).filter("is_open")
    unresolved_nodes = (
        join_skewed(centre_pairs, unresolved_buckets, "band")
        .select("node", "root")
        .distinct()
    )
    return _resolve_components(
        materialize(unresolved_nodes.join(evidence, "node")), roots, rule
    )


def _resolve_components(
    unresolved_nodes: DataFrame, roots: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return ``roots`` after merging all near duplicates among ``unresolved_nodes``.

    Large candidate groups are first merged within blocks, reassigned each iteration, as long as that halves the
    component count. If the texts match at all, few remain unmerged, and only those are compared with all others.
    """
    entries = _build_prefix_index(unresolved_nodes, rule.min_percent)
    prev_n_components = math.inf
    root_edges = []
    for iteration in count():
        cross_entries, metrics = materialize_measured(
            _cross_component_entries(entries), n_crowded=f"count_if({IS_CROWDED})"
        )
        if not metrics["n_crowded"]:
            break
        blocks = CandidateBlocks(cross_entries.filter(IS_CROWDED), iteration)
        if (
            blocks.most_blocks <= FEW_BLOCKS
            or 2 * (n_components := blocks.count_components()) > prev_n_components
        ):
            root_edges = [blocks.all_merges(unresolved_nodes, rule.min_percent)]
            break
        roots = _merge_components(
            roots, blocks.merges_within_blocks(unresolved_nodes, rule.min_percent)
        )
        prev_n_components = n_components
        entries = materialize(
            cross_entries.drop("root").join(roots, "node").select(entries.columns)
        )
    edges = _confirmed(
        _cross_component_pairs(cross_entries.filter(f"NOT {IS_CROWDED}")),
        unresolved_nodes,
        rule,
    )
    root_edges.append(
        _join_node_attributes(edges, roots, "root").selectExpr(
            "a_root AS a", "b_root AS b"
        )
    )
    return _merge_components(roots, union_all(root_edges))


def _assign_groups(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return ``place, n_shingles, first`` per row, where ``place`` is the row's ``doc`` and a unique ``serial``."""
    schema = "n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>"
    signatures = with_kernel_result(
        docs.selectExpr(f"{doc_key()} AS doc", "text"),
        rule.signatures,
        schema,
        text_bytes(),
    )
    signatures = materialize(
        signatures.selectExpr(
            "struct(doc, monotonically_increasing_id() AS serial) AS place", "result.*"
        )
    )
    non_empty = signatures.filter("n_shingles > 0")
    nodes = materialize(top_row(non_empty, "digest", "place")).selectExpr(
        "*", "place.serial AS node", "place.doc"
    )
    components = nodes.join(_find_components(docs, nodes, rule), "node", "left")
    components = components.selectExpr(
        "digest", "place", "coalesce(root, node) AS root"
    )
    canonical = join_skewed(
        components, summarize(components, "root", first="min(place)"), "root"
    ).select("digest", "first")
    empty = signatures.filter("n_shingles = 0").selectExpr(
        "place", "n_shingles", "place AS first"
    )
    return (
        join_skewed(non_empty, canonical, "digest")
        .select(empty.columns)
        .unionByName(empty)
    )


def find_near_duplicate_groups(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    Each group is a connected component of near duplicates, identified by its smallest id (nulls last).
    Exactly one row with that id is ``kept``, even if the input has duplicate rows. A text that is null
    or has no words forms its own component. Other columns are ignored, and empty input produces no
    rows.
    """
    return materialize_result(
        docs.sparkSession, lambda: _assign_groups(docs, rule)
    ).selectExpr(
        "place.doc.id AS doc_id",
        "n_shingles",
        "first.doc.id AS component_id",
        "place = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as ``kept``, with all their columns."""

    def find_duplicates() -> DataFrame:
        duplicates = _assign_groups(docs, rule).filter("place != first")
        return duplicates.selectExpr(
            "place.doc", "place.doc = first.doc AS is_first"
        ).distinct()

    flagged = join_doc_attributes(
        docs, materialize_result(docs.sparkSession, find_duplicates)
    )
    deduplicated_canonical = top_row(
        flagged.filter("is_first"), doc_key("row.doc_id", "row.text"), "row.doc_id"
    )
    return unpack(
        flagged.filter("is_first IS NULL").unionByName(deduplicated_canonical)
    )
