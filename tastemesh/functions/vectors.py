"""SQL expressions for vector arithmetic on short, fixed-length arrays.

The expressions are unrolled, which keeps them inside whole-stage code generation, whereas
``aggregate`` and ``zip_with`` would be interpreted.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import batched

ORTHOGONAL_SIGNS = ("++++", "+-+-", "++--", "+--+")


def vector(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def dot(left: str, right: str, dim: int) -> str:
    """Build SQL for the dot product of two array columns."""
    return (
        "("
        + " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(dim))
        + ")"
    )


def norm(column: str, dim: int) -> str:
    """Build SQL for the L2 norm of an array column."""
    return f"sqrt({dot(column, column, dim)})"


def hyperplane_hash(column: str, dim: int, n_planes: int, rng: random.Random) -> str:
    """Build SQL for the Gray code rank of an array column's random-hyperplane LSH signature.

    Adjacent signatures differ by one bit, so vectors with similar directions sort close together. Hyperplanes
    are generated in orthogonal groups of four that use only four coordinates, which keeps them cheap to evaluate.
    """
    planes = []
    while len(planes) < n_planes:
        coordinates = [
            f"{rng.choice('+-')}{column}[{i}]" for i in rng.sample(range(dim), dim)
        ]
        for group in batched(coordinates, 4):
            planes += [
                " ".join(f"{sign} ({x})" for sign, x in zip(signs, group))
                for signs in ORTHOGONAL_SIGNS
            ]
    xor_masks = (
        f"if({plane} > 0, {2 ** (n_planes - bit) - 1}L, 0L)"
        for bit, plane in enumerate(planes[:n_planes])
    )
    return " ^ ".join(xor_masks)
