"""k-means in exact integer arithmetic, using pairwise bisector tests to find the nearest centroid.

A point is closer to centroid b than to a if and only if ``2 (b - a) . x > b . b - a . a``. These normals
and thresholds are precomputed for every pair. Starting from centroid 0, each centroid is compared with
the point's nearest so far, so k - 1 sign tests find the nearest and only its distance is computed.

Points are never shuffled. Each iteration shuffles per-batch partial sums by cluster and collects the totals.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.batches import annotate, sizes_to_offsets, map_chunks
from tastemesh.llm.rows import pack, unpack
from tastemesh.operators.relational import summarize
from tastemesh.sources.scratch import materialize

# Up to this squared norm, every sign test and squared distance fits in 64 bits.
MAX_SQUARED_LENGTH = 2**60
# Limit on the total components of the pairwise normals (128 MiB), since each task builds its own copy.
MAX_NORMAL_VALUES = 2**24
# Vector components per chunk, sized to stay in the CPU cache during the nearest-centroid search.
VALUES_PER_CHUNK = 2**17


class Centroids:
    """Integer centroids, stored as the rows of ``matrix`` and indexed by cluster id."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = np.asarray(matrix, np.int64)

    @cached_property
    def _bisectors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The bisector normals and thresholds between each centroid and all lower-indexed centroids."""
        sq_norms = (self.matrix**2).sum(axis=1)
        return [
            (2 * (centroid - self.matrix[:i]), sq_norms[i] - sq_norms[:i])
            for i, centroid in enumerate(self.matrix)
        ]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, breaking ties by lowest index."""
        best_ids = np.zeros(len(points), np.int32)
        for candidate_id, (normals, thresholds) in enumerate(self._bisectors[1:], 1):
            best_ids[
                np.einsum("ij,ij->i", normals[best_ids], points) > thresholds[best_ids]
            ] = candidate_id
        return best_ids

    def digests(self) -> list[str]:
        """Return the SHA-256 of each centroid, serialized as comma-separated decimal integers."""
        return [
            hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()
            for row in self.matrix.tolist()
        ]

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` and the squared ``distance`` to its centroid to ``KMeans.quantize`` output."""
        return annotate(
            points,
            self._assigned,
            "cluster INT, distance BIGINT",
            "row.point",
            VALUES_PER_CHUNK,
        )

    def moved(self, points: DataFrame) -> Centroids:
        """Return centroids updated to the floored mean of their points; empty clusters keep their centroid."""
        schema = "cluster INT, n BIGINT, sums ARRAY<BIGINT>"
        partial_sums = map_chunks(
            points.select("point"), self._sums, schema, 8 * VALUES_PER_CHUNK
        )
        partial_sums = partial_sums.selectExpr(
            "cluster", "n", "posexplode(sums) AS (axis, part)"
        )
        totals = summarize(
            partial_sums,
            ["cluster", "axis"],
            total="sum(CAST(part AS DECIMAL(28)))",
            n="sum(n)",
        )
        matrix = self.matrix.copy()
        for cluster, axis, total, n in totals.collect():
            matrix[cluster, axis] = int(total) // n
        return Centroids(matrix)

    def _as_matrix(self, points: pa.Array) -> np.ndarray:
        return (
            points.flatten()
            .to_numpy()
            .astype(np.int64)
            .reshape(len(points), self.matrix.shape[1])
        )

    def _assigned(self, points: pa.Array) -> dict:
        points = self._as_matrix(points)
        clusters = self.nearest(points)
        return {
            "cluster": clusters,
            "distance": ((points - self.matrix[clusters]) ** 2).sum(axis=1),
        }

    def _sums(self, points: pa.Array) -> dict:
        points = self._as_matrix(points)
        blocks = np.array_split(points, points.size // VALUES_PER_CHUNK + 1)
        clusters = np.concatenate([self.nearest(block) for block in blocks])
        nonempty_clusters, sizes = np.unique(clusters, return_counts=True)
        sums = np.add.reduceat(
            points[np.argsort(clusters)], sizes_to_offsets(sizes)[:-1]
        )
        return {"cluster": nonempty_clusters, "n": sizes, "sums": list(sums)}


@dataclass(frozen=True)
class KMeans:
    """Clusters ``vec_id, embedding`` rows around ``k`` centroids; the result does not depend on partitioning.

    Each component x is quantized to ``floor(scale * x)``. Centroids are initialized from the vectors with
    the lowest SHA-256 of ``<seed>:<vec_id>`` and updated for up to ``rounds`` iterations.
    """

    k: int
    dimensions: int
    rounds: int = 5
    scale: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.dimensions, self.scale) < 1:
            raise ValueError("k, dimensions and scale must be positive")
        if self.k * (self.k - 1) // 2 * self.dimensions > MAX_NORMAL_VALUES:
            raise ValueError(
                "The bisectors of so many centroids do not fit a task; cluster in two levels"
            )

    def cluster(self, vectors: DataFrame) -> DataFrame:
        """Return the valid rows with ``cluster, distance, cluster_inertia, inertia`` and ``centroid_sha256``.

        The two inertias are the squared distances summed over the row's cluster and over all rows, or null on
        64-bit overflow. Rows are filtered as in ``quantize``. Duplicate rows each count, null ids are chosen
        last during initialization, and an input with fewer than ``k`` rows gets one centroid per row.
        Other columns are preserved, except ``point`` and any named like an output. Empty input returns no rows.
        """
        points = self.quantize(vectors)
        training_points = materialize(points.select("vec_id", "point"))
        centroids = self.fit(training_points)
        inertias = summarize(
            centroids.assign(training_points),
            "cluster",
            inertia="sum(CAST(distance AS DECIMAL(28)))",
        )
        inertias = dict(inertias.collect())

        def lookup_by_cluster(values: list) -> Column:
            return F.lit([str(value) for value in values]).cast("ARRAY<STRING>")[
                F.col("row.cluster")
            ]

        return unpack(
            pack(centroids.assign(points).drop("point")),
            cluster_inertia=lookup_by_cluster(
                [inertias.get(i, 0) for i in range(self.k)]
            ).try_cast("BIGINT"),
            inertia=F.lit(str(sum(map(int, inertias.values())))).try_cast("BIGINT"),
            centroid_sha256=lookup_by_cluster(centroids.digests()),
        )

    def quantize(self, vectors: DataFrame) -> DataFrame:
        """Keep rows whose ``embedding`` is finite and has the expected dimensions, and add its quantized ``point``.

        A point with a norm above 2^30 raises an error, because its distances could overflow 64 bits.
        """
        sized_vectors = vectors.filter(f"size(embedding) = {self.dimensions}")
        points = annotate(
            sized_vectors,
            self._points,
            "point ARRAY<INT>",
            "CAST(row.embedding AS ARRAY<DOUBLE>)",
        )
        return points.filter("point IS NOT NULL")

    def fit(self, points: DataFrame) -> Centroids:
        """Fit centroids to a materialized DataFrame of ``vec_id, point``, stopping early on convergence."""
        sample_key = F.expr(f"sha2(concat('{self.seed}:', vec_id), 256)")
        initial_rows = (
            points.orderBy(sample_key.asc_nulls_last(), "point").limit(self.k).collect()
        )
        centroids = Centroids(
            np.reshape(
                [row.point for row in initial_rows],
                (len(initial_rows), self.dimensions),
            )
        )
        for _ in range(self.rounds):
            previous = centroids
            centroids = centroids.moved(points)
            if np.array_equal(previous.matrix, centroids.matrix):
                break
        return centroids

    def _points(self, embeddings: pa.Array) -> dict:
        values = (
            embeddings.flatten()
            .to_numpy(False)
            .reshape(len(embeddings), self.dimensions)
        )
        is_finite = np.isfinite(values).all(axis=1)
        points = np.floor(self.scale * values[is_finite])
        if ((points**2).sum(axis=1) > MAX_SQUARED_LENGTH).any():
            raise ValueError(
                "A vector is too long for exact 64-bit distances; choose a smaller scale"
            )
        offsets = sizes_to_offsets(self.dimensions * is_finite).astype(np.int32)
        return {
            "point": pa.ListArray.from_arrays(
                offsets, points.astype(np.int32).ravel(), mask=pa.array(~is_finite)
            )
        }
