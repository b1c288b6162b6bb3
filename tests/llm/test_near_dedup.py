from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from tastemesh.llm import crowds, near_dedup
from tastemesh.llm.batches import sizes_to_offsets
from tastemesh.llm.near_dedup import (
    NearDuplicateRule,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tastemesh.llm.setsketch import JointLikelihood, SetSketch
from tests.llm.support import (
    documents,
    generate_words,
    split_lowercase_words,
    make_dirty_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows

SKETCH = SetSketch()


def compute_sketches(*sets: np.ndarray) -> np.ndarray:
    return SKETCH.registers(
        np.concatenate(sets), sizes_to_offsets([len(elements) for elements in sets])
    )


def reference_near_duplicate_groups(rows: list[tuple], width: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    texts = [split_lowercase_words(row[1]) for row in rows]
    shingles = [
        (
            {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))}
            if w
            else set()
        )
        for w in texts
    ]
    roots = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (rows[i][0], len(shingles[i]), rows[root][0], i == root)
        for i, root in enumerate(roots)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edit_indices = rng.sample(range(len(words)), n_edits)
    return [
        f"edit{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    singleton, small, large, union, empty = compute_sketches(
        elements[:1], elements[:40], elements[30:], elements, elements[:0]
    )
    assert np.array_equal(SetSketch.merge(small, large), union)
    assert (
        np.array_equal(SetSketch.merge(singleton, empty), singleton) and singleton.all()
    )


@pytest.mark.parametrize(
    "n_left, n_right, n_shared", [(90, 90, 80), (400, 500, 400), (300, 280, 190)]
)
def test_jaccard_estimate_is_accurate_with_no_false_negatives(
    n_left, n_right, n_shared
):
    unions = np.random.default_rng(1).integers(
        0, 2**64, (400, n_left + n_right - n_shared), np.uint64
    )
    left = compute_sketches(*unions[:, :n_left])
    right = compute_sketches(*unions[:, -n_right:])
    likelihood = JointLikelihood(
        SKETCH, left, right, np.full(400, n_left), np.full(400, n_right)
    )
    true_jaccard = n_shared / unions.shape[1]
    assert likelihood.estimate().mean() == pytest.approx(true_jaccard, abs=0.005)
    assert likelihood.estimate().std() < 1.1 * np.sqrt(
        true_jaccard * (1 - true_jaccard) / SKETCH.n_registers
    )
    assert set(likelihood.may_reach(0.8, 5e-6)) == {true_jaccard >= 0.8}
    if true_jaccard >= 0.8:
        assert (
            (SKETCH.band_keys(left, 6) == SKETCH.band_keys(right, 6)).any(axis=1).all()
        )


def test_connected_components_match_all_pairs_reference(spark):
    rng = random.Random(6)
    base = generate_words(rng, 150)
    passage = generate_words(rng, 60)
    stream = generate_words(rng, 400)
    variants = [apply_random_edits(rng, base, rng.randint(0, 9)) for _ in range(200)]
    edited_variants = [apply_random_edits(rng, words, 1) for words in variants[:80]]
    shared_prefix_docs = [
        passage + generate_words(rng, rng.randint(0, 25)) for _ in range(120)
    ]
    chain = [stream[start : start + 103] for start in range(0, 290, 10)]
    texts = [
        " ".join(words)
        for words in variants + edited_variants + shared_prefix_docs + chain
    ]
    rows = make_dirty_documents() + list(
        zip(rng.sample(range(1000, 9000), len(texts)), texts)
    )
    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)),
        NearDuplicateRule(shingle_words=4),
    )
    assert_rows(groups, reference_near_duplicate_groups(rows, 4))


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(7)
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    base = generate_words(rng, 150)
    find_near_duplicate_groups(
        documents(
            spark,
            [(n, " ".join(apply_random_edits(rng, base, n % 9))) for n in range(1500)],
        )
    )
    assert sum(pair_counts) < 0.01 * math.comb(1500, 2)


@pytest.mark.parametrize("texts_per_block", [1000, 350, 120])
def test_templated_pages_are_grouped_exactly_with_few_candidate_pairs(
    spark, monkeypatch, texts_per_block
):
    """Every tenth word takes one of two values, so all pairs are similar and about 1 in 300 meets the threshold."""
    rng = random.Random(8)
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    monkeypatch.setattr(crowds, "SHINGLES_PER_BLOCK", 400 * texts_per_block)
    rows = [
        (n, " ".join(f"w{i}{rng.choice('ab') * (i % 10 == 5)}" for i in range(400)))
        for n in range(600)
    ]
    expected = reference_near_duplicate_groups(rows, 4)
    assert_rows(
        find_near_duplicate_groups(
            documents(spark, rows), NearDuplicateRule(shingle_words=4)
        ),
        expected,
    )
    assert 50 < sum(is_kept for *_, is_kept in expected) < 200 and sum(
        pair_counts
    ) < 30 * len(rows)


def test_threshold_is_inclusive_and_dedup_preserves_all_columns(spark):
    words = [f"w{n}" for n in range(400)]
    at_threshold = [(201, " ".join(words[:104])), (202, " ".join(words[:84]))]
    below_threshold = [(203, " ".join(words[200:304])), (204, " ".join(words[200:283]))]
    rows = make_dirty_documents() + at_threshold + below_threshold
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect())
    assert {row.doc_id for row in deduplicated} & {201, 202, 203, 204} == {
        201,
        203,
        204,
    }
    assert_rows(
        [(row.doc_id,) for row in deduplicated],
        [group[:1] for group in reference_near_duplicate_groups(rows, 5) if group[3]],
    )
