"""Merkle manifest of a dataset with an inclusion proof for every row, using nested interval encoding.

Each node stores the interval ``[low, high)`` of leaf ranks that it covers. Its parent is the node one
level up whose interval contains its own. Intervals on a level are aligned to a fixed width, so
``low div width`` is an equi-join key for the containment join, with one parent and a few children per
key. The parts of the parent's interval on either side of the child's cover the child's siblings.

Proofs are built top-down, with each node propagating its proof to its children. A proof is larger than
most documents, and this way it is shuffled once per group of sibling leaves rather than once per leaf.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.operators.relational import (
    join_skewed,
    number_rows_by_key,
    summarize,
    top_row,
    union_all,
)
from tastemesh.sources.folders import Folder
from tastemesh.sources.scratch import materialize, materialize_measured

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
DIGEST_CHARS = 64
IS_ROOT = "high - low = n_leaves"
# Non-null key that preserves the sort order of sources: null first, then by UTF-8 bytes.
SOURCE_KEY = "coalesce(concat('+', string(source)), '')"
EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before STRING, after STRING>>)"


def leaf_digest(fields: Sequence[str] = FIELDS) -> str:
    """Return SQL for a row's SHA-256, encoding each field as ``<byte length>:<value>``, or ``-`` if null."""
    encoded_fields = (
        f"coalesce(concat(octet_length(string({name})), ':', string({name})), '-')"
        for name in fields
    )
    return f"sha2(concat({', '.join(encoded_fields)}), 256)"


def root_from_proof(leaf: str, proof: str = "proof") -> str:
    """Return SQL that recomputes the Merkle root from a leaf digest and its proof, without reading the manifest."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


def proof_digest(proof: str = "proof") -> str:
    """Return SQL for the SHA-256 of all sibling digests in a proof, ordered leaf to root and left to right."""
    return f"sha2(array_join(transform({proof}, step -> step.before || step.after), ''), 256)"


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees with at most ``height`` levels above their leaves.

    ``nodes`` has the columns ``tree, level, low, high, n_leaves, digest`` and ``children``, the concatenated
    child digests. Leaves are at level 0 and retain any additional columns.
    """

    nodes: DataFrame
    height: int

    @staticmethod
    def grow(leaves: DataFrame, order_by: Sequence[str]) -> MerkleForest:
        """Build one Merkle tree per ``tree`` key over the ``digest`` column.

        ``leaves`` must be materialized, and ``order_by`` must order each tree's rows without ties.
        """
        interval_exprs = ("place - 1 AS low", "place AS high", "n_places AS n_leaves")
        ranked = number_rows_by_key(leaves, "tree", order_by).selectExpr(
            *leaves.columns, *interval_exprs
        )
        nodes, metrics = materialize_measured(ranked, most="coalesce(max(n_leaves), 0)")
        forest = MerkleForest(
            nodes.selectExpr("*", "0 AS level", "string(NULL) AS children"), 0
        )
        while FAN_OUT**forest.height < metrics["most"]:
            level = forest.height + 1
            parents = summarize(
                nodes.filter(f"NOT {IS_ROOT}").selectExpr(
                    "*", f"low div {FAN_OUT**level} AS bucket"
                ),
                ["tree", "bucket", "n_leaves"],
                low="min(low)",
                high="max(high)",
                children="array_join(sort_array(collect_list(struct(low, digest))).digest, '')",
            )
            nodes = materialize(
                parents.selectExpr("* EXCEPT (bucket)", "sha2(children, 256) AS digest")
            )
            level_nodes = nodes.selectExpr("*", f"{level} AS level")
            forest = MerkleForest(
                forest.nodes.unionByName(level_nodes, allowMissingColumns=True), level
            )
        return forest

    @property
    def leaves(self) -> DataFrame:
        return self.nodes.filter("level = 0").drop("children")

    @property
    def roots(self) -> DataFrame:
        return self.nodes.filter(IS_ROOT).select(
            "tree", "level", "low", "high", "digest"
        )

    def prove(self, target_leaves: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add the inclusion ``proof`` and the tree's ``crown`` to each leaf identified by ``tree, low, high``.

        ``root_proofs`` is ``roots`` with two extra columns: the ``proof`` that continues above each root and
        an arbitrary per-tree payload, ``crown``. Rows with no leaf position get nulls.
        """
        level_proofs = []
        for level in range(self.height, -1, -1):
            nodes = (
                self.nodes.filter(f"level = {level}").select(
                    "tree", "low", "high", "children"
                )
                if level
                else target_leaves
            )
            virtual_parents = root_proofs.filter(f"level = {level}").selectExpr(
                "tree", "low", "high", "string(NULL) AS children", "proof", "crown"
            )
            level_proofs = [
                _propagate_proofs(
                    union_all([virtual_parents, *level_proofs]), nodes, FAN_OUT**level
                )
            ]
        return level_proofs[0]


def _propagate_proofs(parents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Join nodes spanning up to ``width`` leaves to their parents, inheriting ``crown`` and prepending a ``proof`` step."""
    same_bucket = f"tree = parent.tree AND low div {width * FAN_OUT} = parent.low div {width * FAN_OUT}"
    join_condition = F.expr(
        f"{same_bucket} AND parent.low <= low AND high <= parent.high"
    )
    left_siblings = (
        f"left(parent.children, int((low - parent.low) div {width}) * {DIGEST_CHARS})"
    )
    right_siblings = f"right(parent.children, int((parent.high - high + {width - 1}) div {width}) * {DIGEST_CHARS})"
    step = f"if(parent.children IS NULL, {EMPTY_PROOF}, array(named_struct('before', {left_siblings}, 'after', {right_siblings})))"
    joined = nodes.join(
        parents.selectExpr("struct(*) AS parent"), join_condition, "left"
    )
    return joined.selectExpr(
        *nodes.columns, f"{step} || parent.proof AS proof", "parent.crown"
    )


@dataclass(frozen=True)
class Manifest:
    """Two-tier Merkle manifest: one ``documents`` tree per source, and a ``sources`` tree over their roots (*subroots*)."""

    documents: MerkleForest
    sources: MerkleForest

    @staticmethod
    def of(docs: DataFrame) -> Manifest:
        """Build a manifest over the ``FIELDS`` of every row, ignoring other columns.

        Leaves are sorted by ``doc_id`` ascending, nulls last, then by digest. Duplicate rows each get their
        own leaf. Null and empty values hash differently, and a null source sorts first. The root of a
        single-leaf tree is the leaf itself. An empty table produces no nodes.
        """
        leaves = docs.selectExpr(
            f"{SOURCE_KEY} AS tree", "doc_id", f"{leaf_digest()} AS digest"
        )
        leaves = materialize(
            leaves.selectExpr("*", "monotonically_increasing_id() AS serial")
        )
        documents = MerkleForest.grow(
            leaves, ["doc_id IS NULL", "doc_id", "digest", "serial"]
        )
        subroots = documents.roots.selectExpr(
            "'' AS tree", "digest", "struct(tree, level, low, high) AS subtree"
        )
        return Manifest(
            documents, MerkleForest.grow(materialize(subroots), ["subtree.tree"])
        )

    @staticmethod
    def read(spark: SparkSession, path: str) -> Manifest:
        """Load a manifest saved by ``write``."""
        tables = (
            spark.read.parquet(Folder(spark, path).child(name))
            for name in ("documents", "sources")
        )
        return Manifest(
            *(
                MerkleForest(nodes, summarize(nodes, top="max(level)").first().top or 0)
                for nodes in tables
            )
        )

    def write(self, path: str) -> None:
        """Write the nodes as two Parquet tables under ``path``. The tables must not already exist."""
        folder = Folder(self.sources.nodes.sparkSession, path)
        self.documents.nodes.write.parquet(folder.child("documents"))
        self.sources.nodes.write.parquet(folder.child("sources"))

    def root(self) -> str | None:
        """Return the dataset's Merkle root, or None if the dataset is empty."""
        return summarize(self.sources.roots, root="max(digest)").first().root

    def proofs(self) -> DataFrame:
        """Return ``doc_id, leaf, subroot, root, proof`` for every leaf.

        A proof has one step per level, holding the sibling digests ``before`` and ``after`` the node, as
        expected by ``root_from_proof``.
        """
        return self._proven(self.documents.leaves).selectExpr(
            "doc_id", "digest AS leaf", "crown.*", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy or subset of the dataset, returning the ``proofs`` columns, ``folded_root`` and ``verified``.

        Each row is matched to a leaf by digest, falling back to the first leaf with the same ID (null-safe).
        The row is verified if the root recomputed from its own digest and that leaf's proof matches the
        manifest root. Rows whose ID is not in the manifest get nulls and fail verification.
        """
        expected = self.documents.leaves.selectExpr(
            "array(doc_id) AS id",
            "digest AS own",
            "struct(tree, low, high, digest AS leaf) AS place",
        )
        actual = docs.selectExpr(
            "doc_id", "array(doc_id) AS id", f"{leaf_digest()} AS own"
        )
        for join_key in ("own", "id"):
            first_leaves = top_row(
                expected.select(join_key, "place"), join_key, "place"
            ).selectExpr(join_key, f"place AS by_{join_key}")
            actual = join_skewed(actual, first_leaves, join_key, "left")
        target_leaves = actual.selectExpr(
            "doc_id", "own", "coalesce(by_own, by_id) AS at"
        ).select("doc_id", "own", "at.*")
        recomputed = self._proven(target_leaves).selectExpr(
            "doc_id",
            "leaf",
            "crown.*",
            "proof",
            f"{root_from_proof('own')} AS folded_root",
        )
        return recomputed.selectExpr(
            "*", "coalesce(folded_root = root, false) AS verified"
        )

    def _proven(self, target_leaves: DataFrame) -> DataFrame:
        dataset_root = self.sources.roots.selectExpr(
            "*", f"{EMPTY_PROOF} AS proof", "digest AS crown"
        )
        subroots = self.sources.prove(self.sources.leaves, dataset_root)
        subroot_proofs = subroots.selectExpr(
            "subtree.*", "proof", "struct(digest AS subroot, crown AS root) AS crown"
        )
        return self.documents.prove(target_leaves, materialize(subroot_proofs))
