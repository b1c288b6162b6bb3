"""SetSketch (Ertl, 2021): a compact sketch that is both mergeable and locality-sensitive.

Each set element generates ascending points with exponentially distributed spacings and assigns each
to a random register. A register stores the truncated negative logarithm of its minimum point. The
sketch of a union is the register-wise maximum, and the probability that two sets match in a register
is at least their Jaccard similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tastemesh.llm.batches import enumerate_groups, mix64

# The increment of the SplitMix64 generator.
STREAM_STEP = 0x9E3779B97F4A7C15
SETS_PER_CHUNK = 256


@dataclass(frozen=True)
class SetSketch:
    """A sketch of ``n_registers`` 16-bit registers; the default ``base`` and ``rate`` support up to 10**18 elements."""

    n_registers: int = 256
    base: float = 1.001
    rate: float = 20.0

    def registers(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set from the concatenated 64-bit ``elements``. Empty sets get zeros."""
        chunks = (
            offsets[start : start + SETS_PER_CHUNK + 1]
            for start in range(0, len(offsets) - 1, SETS_PER_CHUNK)
        )
        mins = np.concatenate(
            [
                self._lowest_points(elements[chunk[0] : chunk[-1]], np.diff(chunk))
                for chunk in chunks
            ]
        )
        return np.clip(
            np.floor(1 - np.log(mins) / math.log(self.base)), 0, 2**16 - 1
        ).astype(np.uint16)

    def _lowest_points(self, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute each register's minimum point. Stop sampling an element once it exceeds all of its set's minima."""
        mins = np.full((len(sizes), self.n_registers), np.inf)
        set_ids, _ = enumerate_groups(sizes)
        last_points, n_drawn = np.zeros(len(seeds)), 0
        while len(seeds):
            draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 4, dtype=np.uint64) + 1
            bits = mix64(seeds + draws[:, None] * np.uint64(STREAM_STEP))
            points = last_points - np.log(
                ((bits >> 24).view(np.int64) + 0.5) / 2**40
            ).cumsum(axis=0)
            register_ids = (bits & 0xFFFFFF).view(np.int64) * self.n_registers >> 24
            np.minimum.at(
                mins.reshape(-1),
                (set_ids * self.n_registers + register_ids).ravel(),
                points.ravel(),
            )
            active = np.flatnonzero(points[-1] < mins.max(axis=1)[set_ids])
            seeds = seeds[active]
            set_ids = set_ids[active]
            last_points = points[-1][active]
            n_drawn += len(draws)
        return mins / (self.rate * self.n_registers)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(left, right)

    def band_width(self, similarity: float, max_miss_rate: float) -> int:
        """Return the largest LSH band width with a false negative rate within ``max_miss_rate`` at this similarity."""
        for width in range(self.n_registers, 0, -1):
            if (1 - similarity**width) ** (self.n_registers // width) <= max_miss_rate:
                return width
        raise ValueError("Too few registers for this similarity")

    def band_keys(self, registers: np.ndarray, width: int) -> np.ndarray:
        """Compute each sketch's LSH keys by hashing each band of ``width`` registers with its band number."""
        n_bands = self.n_registers // width
        keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
        for offset in range(width):
            keys = mix64(keys + registers[:, offset : n_bands * width : width])
        return keys.view(np.int64)


class JointLikelihood:
    """Likelihood of Jaccard similarity for sketch pairs, given their counts of higher, lower and equal registers."""

    def __init__(
        self,
        sketch: SetSketch,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ):
        self.base = sketch.base
        self.counts = [
            (left > right).sum(axis=1),
            (left < right).sum(axis=1),
            (left == right).sum(axis=1),
        ]
        self.left_share = n_left / (n_left + n_right)
        self.ceiling = np.minimum(n_left, n_right) / np.maximum(n_left, n_right)

    def at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of a similarity, valid up to ``ceiling``, the maximum that the set sizes allow."""
        p_higher, p_lower = (
            -np.log1p(((1 - share) * similarity - share) * (1 - 1 / self.base))
            / math.log(self.base)
            for share in (self.left_share, 1 - self.left_share)
        )
        probabilities = np.maximum(
            [p_higher, p_lower, 1 - p_higher - p_lower], np.finfo(float).tiny
        )
        return (self.counts * np.log(probabilities)).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Find each pair's maximum likelihood similarity by ternary search, since the log-likelihood is concave."""
        low = np.zeros_like(self.ceiling)
        high = self.ceiling
        for _ in range(30):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = self.at(mid_low) < self.at(mid_high)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        return (low + high) / 2

    def may_reach(self, similarity: float, max_miss_rate: float) -> np.ndarray:
        """Flag pairs that may meet the ``similarity`` threshold, using a likelihood-ratio test.

        The false negative rate at the threshold is below ``max_miss_rate``.
        """
        estimate = self.estimate()
        is_plausible = self.at(similarity) - self.at(estimate) >= math.log(
            max_miss_rate
        )
        return (self.ceiling >= similarity) & ((estimate >= similarity) | is_plausible)
