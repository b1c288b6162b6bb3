"""Similarity metrics and helpers for ranking and clipping scores."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Numbers = TypeVar("Numbers", Column, np.ndarray)
# The similarity of two sets, given their weighted overlap and sizes. Uses only arithmetic operators, so
# the same function works on both Spark columns and NumPy arrays.
Score = Callable[[Numbers, Numbers, Numbers], Numbers]

RANK_KEY_SCALE = 10**9
MIN_RATING = 1
MAX_RATING = 10
MID_RATING = (MIN_RATING + MAX_RATING) / 2
MIN_LIKED_RATING = 8


def cosine(overlap: Numbers, probe_size: Numbers, entry_size: Numbers) -> Numbers:
    return overlap / (probe_size * entry_size) ** 0.5


def jaccard(overlap: Numbers, probe_size: Numbers, entry_size: Numbers) -> Numbers:
    return overlap / (probe_size + entry_size - overlap)


def rank_key(score: str | float) -> str:
    """Build SQL that scales the score by ``RANK_KEY_SCALE`` and rounds it to a whole number.

    A floating-point sum depends on the order of its terms, and therefore on partitioning. Comparing
    scores at nine decimal places lets equal scores tie regardless of summation order.
    """
    return f"rint(double({score}) * {RANK_KEY_SCALE}D)"


def order_by_score_desc(score: str, tie_breaker: str) -> str:
    """Build an ORDER BY list that sorts by descending score, then by ascending ``tie_breaker``."""
    return f"{rank_key(score)} DESC, {tie_breaker}"


def clip_to_rating_scale(prediction: str) -> str:
    """Build SQL that clips the prediction to the rating scale."""
    return f"least({MAX_RATING}D, greatest({MIN_RATING}D, {prediction}))"
