"""Test the manifest against a list-based reference Merkle tree."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
import pytest

from tastemesh.llm.manifest import FIELDS, Manifest
from tests.llm.support import (
    DOCUMENTS,
    documents,
    table,
    make_dirty_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = (row[name] for name in FIELDS)
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_root_from_proof(node: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings + node + right_siblings)
    return node


def reference_merkle_tree(nodes: list[str]) -> tuple[str, list[list]]:
    """Return the Merkle root of the given digests and an inclusion proof for each."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + 16] for start in range(0, len(nodes), 16)]
    root, parent_proofs = reference_merkle_tree(
        [digest("".join(group)) for group in groups]
    )
    steps = [
        [("".join(group[:i]), "".join(group[i + 1 :])) for i in range(len(group))]
        for group in groups
    ]
    return root, [
        [step, *rest]
        for group_steps, rest in zip(steps, parent_proofs)
        for step in group_steps
    ]


def reference_merkle_proofs(docs: pa.Table) -> list[tuple]:
    """Return a (row, leaf, subroot, root, proof) tuple for each row."""

    def sort_key(row: dict) -> tuple:
        source = row["source"] is not None, (row["source"] or "").encode()
        return source, row["doc_id"] is None, row["doc_id"] or 0, leaf_of(row)

    sources = [
        list(rows)
        for _, rows in groupby(
            sorted(docs.to_pylist(), key=sort_key), lambda row: row["source"]
        )
    ]
    trees = [reference_merkle_tree(list(map(leaf_of, rows))) for rows in sources]
    root, subroot_proofs = (
        reference_merkle_tree([subroot for subroot, _ in trees])
        if trees
        else (None, [])
    )
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for rows, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for row, proof in zip(rows, proofs)
    ]


def make_documents_by_source(sizes: dict) -> list[tuple]:
    names = [name for name, size in sizes.items() for _ in range(size)]
    return [(7 - n, f"Text {n}", "en", name, 6) for n, name in enumerate(names)]


TREE_CASES = {
    "empty": [],
    "one row": make_documents_by_source({"a": 1}),
    "one source": make_documents_by_source({None: 17}),
    "trees of every height": make_documents_by_source(
        {None: 2, "": 1, "a": 16, "Z": 17, "￮": 256, "😀": 257, "é": 33}
    ),
    "many sources": make_documents_by_source({f"s{n}": 1 + n % 2 for n in range(273)}),
    "unruly": make_dirty_documents(),
}


@pytest.mark.parametrize("shape", TREE_CASES)
def test_proofs_match_reference_and_all_rows_verify(spark, shape):
    docs = with_conflicting_columns(documents(spark, TREE_CASES[shape]))
    expected = reference_merkle_proofs(table(DOCUMENTS, TREE_CASES[shape]))
    manifest = Manifest.of(docs)
    assert_rows(manifest.proofs(), [(row["doc_id"], *rest) for row, *rest in expected])
    assert_rows(
        manifest.verify(docs).select("leaf", "verified"),
        [(row[1], True) for row in expected],
    )
    assert manifest.root() == (expected[0][3] if expected else None)


def test_saved_manifest_detects_modified_and_unknown_rows(spark, tmp_path):
    rows = [(n, "Same", "en", "web", 4) for n in range(40)] + [
        (None, "No id"),
        (50, None),
        (51, "ab", "c"),
    ]
    Manifest.of(documents(spark, rows)).write(str(tmp_path / "manifest"))
    modified = [
        (1, "same", "en", "web", 4),
        (2, "Same", "en", "books", 4),
        (None, "Other"),
        (50, ""),
        (51, "b", "ca"),
    ]
    tampered_df = documents(spark, [rows[0], rows[0], *modified, (99, "Foreign")])
    report = Manifest.read(spark, str(tmp_path / "manifest")).verify(tampered_df)
    entries = {
        row["doc_id"]: (leaf, proof)
        for row, leaf, _, _, proof in reference_merkle_proofs(table(DOCUMENTS, rows))
    }
    expected = [
        (
            row.doc_id,
            entries[row.doc_id][0],
            compute_root_from_proof(leaf_of(row.asDict()), entries[row.doc_id][1]),
            row.doc_id == 0,
        )
        for row in tampered_df.filter("doc_id IS DISTINCT FROM 99").collect()
    ]
    assert_rows(
        report.select("doc_id", "leaf", "folded_root", "verified"),
        [*expected, (99, None, None, False)],
    )
