"""Tests for per-tile sparse matrix products and top-k selection against naive reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tastemesh.functions import products
from tastemesh.functions.products import SparseProduct, top_k_cells


@pytest.mark.parametrize("most_dense_keys", [0, 3, 256])
def test_overlaps_match_reference_with_dense_and_sparse_keys(
    monkeypatch, most_dense_keys
):
    monkeypatch.setattr(products, "MOST_DENSE_CELLS", 70 * most_dense_keys)
    monkeypatch.setattr(products, "CELLS_AT_ONCE", 1)
    rng = random.Random(1)
    keys = range(-(2**40), 300 - 2**40)
    key_sets = [
        list({*rng.choices(keys, [1 / n for n in range(1, 301)], k=n % 9)})
        for n in range(120)
    ]
    left, right = key_sets[:50], key_sets[50:]
    weights = [[rng.random() for _ in left_keys] for left_keys in left]
    product = SparseProduct(pa.chunked_array([left]), pa.chunked_array([right]))
    blocks = [
        (rows, product.counts(rows), product.sums(rows, np.concatenate(weights)))
        for rows in product.blocks()
    ]
    shared_weights = [
        [[w for key, w in zip(*left_row) if key in right_keys] for right_keys in right]
        for left_row in zip(left, weights)
    ]
    assert [row for rows, _, _ in blocks for row in range(50)[rows]] == list(range(50))
    assert np.vstack([block[1] for block in blocks]).tolist() == [
        list(map(len, row)) for row in shared_weights
    ]
    assert np.allclose(
        np.vstack([block[2] for block in blocks]),
        [list(map(sum, row)) for row in shared_weights],
    )


@given(arrays(float, (4, 10), elements=st.integers(0, 4)), st.integers(1, 11))
def test_top_k_cells_matches_stable_sort(matrix, k):
    thresholds, scores = matrix[:, 0], matrix[:, 1:]
    top_columns = np.argsort(-scores, kind="stable")[:, :k]
    expected = [
        (row, column)
        for row in range(4)
        for column in sorted(top_columns[row])
        if scores[row, column] >= thresholds[row]
    ]
    assert list(zip(*top_k_cells(scores, thresholds, k))) == expected
