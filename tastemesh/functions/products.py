"""Pairwise overlaps of two bounded lists of sets, computed as a sparse matrix product within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from tastemesh.functions.scores import RANK_KEY_SCALE, Score

# An output block of this size fits in the CPU cache along with its few copies.
CELLS_AT_ONCE = 2**17
# Each block scans the entire dense matrix, so blocks get more rows when there are many dense keys, up to this size.
MOST_BLOCK_CELLS = 2**20
# One scatter-add costs about as much as this many multiply-adds in a dense product.
SCATTER_COST = 300
# Maximum number of cells in the dense matrix of either side.
MOST_DENSE_CELLS = 2**22


def _explode_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of each element in a list column."""
    lists = lists.combine_chunks()
    return (
        np.arange(len(lists), dtype=np.int32).repeat(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


class SparseProduct:
    """The product ``left @ right.T``, where each side is a sparse matrix with a row per set and a column per key.

    Keys shared by many pairs become dense columns and are multiplied with BLAS. The remaining keys scatter-add
    their weight to only the pairs that share them, so keys missing from either side cost nothing.
    """

    def __init__(self, left: pa.ChunkedArray, right: pa.ChunkedArray):
        self.n_rows = len(left)
        self.n_columns = len(right)
        (self._rows, left_keys), (columns, right_keys) = _explode_lists(
            left
        ), _explode_lists(right)
        encoded = pa.array(np.concatenate((left_keys, right_keys))).dictionary_encode()
        keys, (left_keys, right_keys) = encoded.dictionary, np.split(
            encoded.indices.to_numpy(), [len(left_keys)]
        )
        n_left, n_right = (
            np.bincount(side, minlength=len(keys)) for side in (left_keys, right_keys)
        )

        dense = np.argsort(-n_left * n_right)[
            : MOST_DENSE_CELLS // max(self.n_rows, self.n_columns)
        ]
        dense = dense[
            SCATTER_COST * n_left[dense] * n_right[dense] > self.n_rows * self.n_columns
        ]
        slots = np.full(len(keys), -1, np.int32)
        slots[dense] = np.arange(len(dense))
        is_dense = slots[right_keys] >= 0
        # float32 represents counts exactly up to 2^24 and is twice as fast as float64.
        self._dense = np.zeros(
            (len(dense), self.n_columns), np.float32 if len(keys) < 2**24 else float
        )
        self._dense[slots[right_keys[is_dense]], columns[is_dense]] = 1

        self._keys = left_keys
        self._slots = slots
        self._n_partners = np.where(slots < 0, n_right, 0)
        self._partners = columns[~is_dense][np.argsort(right_keys[~is_dense])]
        self._first_partner = np.cumsum(self._n_partners) - self._n_partners

    def blocks(self) -> Iterator[slice]:
        """Return row slices for computing the product block by block."""
        block_size = max(
            16,
            max(CELLS_AT_ONCE, min(self._dense.size, MOST_BLOCK_CELLS))
            // self.n_columns,
        )
        return (
            slice(start, min(start + block_size, self.n_rows))
            for start in range(0, self.n_rows, block_size)
        )

    def counts(self, rows: slice) -> np.ndarray:
        """Count the keys that each left set in ``rows`` shares with each right set."""
        terms = self._terms(rows)
        return self._times(
            self._dense, rows, np.ones(terms.stop - terms.start, self._dense.dtype)
        )

    def sums(self, rows: slice, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` over each pair's shared keys; ``weights`` is aligned with the flattened left sets."""
        return self._times(self._dense_doubles, rows, weights[self._terms(rows)])

    @cached_property
    def _dense_doubles(self) -> np.ndarray:
        return self._dense.astype(float)

    def _terms(self, rows: slice) -> slice:
        return slice(*self._rows.searchsorted(np.int32([rows.start, rows.stop])))

    def _times(self, dense: np.ndarray, rows: slice, values: np.ndarray) -> np.ndarray:
        row = self._rows[self._terms(rows)] - rows.start
        keys = self._keys[self._terms(rows)]
        slot = self._slots[keys]
        n = self._n_partners[keys]
        left = np.zeros((rows.stop - rows.start, len(dense)), dense.dtype)
        left[row[slot >= 0], slot[slot >= 0]] = values[slot >= 0]
        product = left @ dense
        posting_idx = np.arange(n.sum()) + np.repeat(
            self._first_partner[keys] - (np.cumsum(n) - n), n
        )
        np.add.at(
            product.reshape(-1),
            np.repeat(row * self.n_columns, n) + self._partners[posting_idx],
            values.repeat(n),
        )
        return product


def top_k_cells(
    rank_keys: np.ndarray, thresholds: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``wanted`` values at or above its threshold; lower columns win ties."""
    cutoffs, is_candidate = thresholds.copy(), rank_keys >= thresholds[:, None]
    if rows_over_limit := [
        row
        for row, row_mask in enumerate(is_candidate)
        if np.count_nonzero(row_mask) > wanted
    ]:
        cutoffs[rows_over_limit] = np.partition(rank_keys[rows_over_limit], -wanted)[
            :, -wanted
        ]
        is_candidate = rank_keys >= cutoffs[:, None]
    row, column = np.divmod(np.flatnonzero(is_candidate), rank_keys.shape[1])
    is_tied = rank_keys[row, column] == cutoffs[row]
    n_above, n_tied = (
        np.bincount(row[mask], minlength=len(rank_keys)) for mask in (~is_tied, is_tied)
    )
    tie_ranks = np.cumsum(is_tied) + (n_above + n_tied - np.cumsum(n_tied))[row]
    keep_mask = ~is_tied | (tie_ranks <= wanted)
    return row[keep_mask], column[keep_mask]


def best_in_tile(score: Score, seekers: pa.Table, shown: pa.Table) -> Iterator[dict]:
    """Yield the top ``wanted`` entries of ``shown``, and possibly a few more, for each probe in ``seekers``.

    Entries that rank below the probe's threshold (``bar``, with ``bar_entry`` as the tie-breaker) are excluded.
    """
    seekers, shown = seekers.sort_by("wanted"), shown.sort_by("entry")
    probe_data = {
        name: seekers[name].to_numpy() for name in ("probe", "probe_size", "wanted")
    }
    entry_data = {
        name: shown[name].to_numpy() for name in ("entry", "entry_size", "copies")
    }
    thresholds = seekers["bar"].to_numpy()
    threshold_ids = seekers["bar_entry"].to_numpy()
    probe_sizes = probe_data["probe_size"].astype(float)
    entry_sizes = entry_data["entry_size"].astype(float)
    product, (_, weights) = SparseProduct(
        seekers["keys"], shown["keys"]
    ), _explode_lists(seekers["weights"])
    for rows in product.blocks():
        n_shared = product.counts(rows)
        overlap = product.sums(rows, weights)
        rank_keys = (
            score(overlap, probe_sizes[rows, None], entry_sizes) * RANK_KEY_SCALE
        )
        row, column = top_k_cells(
            np.rint(rank_keys, out=rank_keys),
            thresholds[rows],
            int(probe_data["wanted"][rows].max()),
        )
        meets_threshold = (rank_keys[row, column] > thresholds[rows][row]) | (
            entry_data["entry"][column] <= threshold_ids[rows][row]
        )
        row, column = row[meets_threshold], column[meets_threshold]
        yield {
            **{name: values[rows][row] for name, values in probe_data.items()},
            **{name: values[column] for name, values in entry_data.items()},
            "n_shared": n_shared[row, column].astype(np.int64),
            "overlap": overlap[row, column],
        }


def compute_tile_overlap_stats(seekers: pa.Table, shown: pa.Table) -> Iterator[dict]:
    """Yield, per probe, the total ``copies`` sharing exactly one key and the maximum ``overlap / sqrt(entry_size)``.

    Probes and entries are the same sets, so self-matches are excluded from the maximum.
    """
    probes = seekers["probe"].to_numpy()
    entries = shown["entry"].to_numpy()
    copies = shown["copies"].to_numpy().astype(float)
    scales = shown["entry_size"].to_numpy() ** -0.5
    product, (_, weights) = SparseProduct(
        seekers["keys"], shown["keys"]
    ), _explode_lists(seekers["weights"])
    for rows in product.blocks():
        n_shared = product.counts(rows)
        overlap = product.sums(rows, weights)
        overlap *= scales
        overlap[probes[rows, None] == entries] = 0
        yield {
            "key": seekers["key"][rows].to_numpy(),
            "probe": probes[rows],
            "n_reached": ((n_shared == 1) @ copies).astype(np.int64),
            "strongest": overlap.max(axis=1),
        }
