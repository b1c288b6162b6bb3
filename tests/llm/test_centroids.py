"""Test clustering against a brute-force k-means that uses exact Python integer arithmetic."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tastemesh.llm.centroids import Centroids, KMeans
from tests.llm.support import (
    EMBEDDINGS,
    make_edge_case_embeddings,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

RESULT_COLUMNS = (
    "vec_id",
    "cluster",
    "distance",
    "cluster_inertia",
    "inertia",
    "centroid_sha256",
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def reference_k_means(rows: list[tuple], model: KMeans) -> list[tuple]:
    points = [
        (vec_id, [math.floor(model.scale * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == model.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    init_candidates = sorted(
        (vec_id is None, sha256(f"{model.seed}:{vec_id}"), point)
        for vec_id, point in points
    )
    centroids = [point for *_, point in init_candidates[: model.k]]
    for _ in range(model.rounds):
        clusters = [nearest(point, centroids)[1] for _, point in points]
        for index in set(clusters):
            members = [
                point
                for (_, point), cluster in zip(points, clusters)
                if cluster == index
            ]
            centroids[index] = [sum(axis) // len(members) for axis in zip(*members)]
    assignments = [nearest(point, centroids) for _, point in points]
    inertias = Counter()
    for distance, cluster in assignments:
        inertias[cluster] += distance
    return [
        (
            vec_id,
            cluster,
            distance,
            inertias[cluster],
            inertias.total(),
            sha256(",".join(map(str, centroids[cluster]))),
        )
        for (vec_id, _), (distance, cluster) in zip(points, assignments)
    ]


@pytest.mark.parametrize("reach", [2, 2**29])
def test_finds_nearest_centroid_and_breaks_ties_by_lowest_index(reach):
    centroids, points = np.split(
        np.random.default_rng(0).integers(-reach, reach, (430, 3)), [30]
    )
    expected = [nearest(point, centroids.tolist())[1] for point in points.tolist()]
    assert Centroids(centroids).nearest(points).tolist() == expected


CASES = {
    "awkward rows": (make_edge_case_embeddings(), KMeans(7, 64, rounds=3)),
    "fewer rows than centroids": (make_edge_case_embeddings()[-14:], KMeans(40, 64)),
    "equal centroids, some left empty": (
        [(n, [n % 2, -0.001]) for n in range(30)],
        KMeans(5, 2, seed=3),
    ),
    "large components": (
        [(n, [n * 1e5, -n * 7.7]) for n in range(-20, 20)],
        KMeans(3, 2),
    ),
    "no usable row": ([(1, None), (2, [1.0])], KMeans(3, 2)),
    "empty": ([], KMeans(3, 2)),
}


@pytest.mark.parametrize("case", CASES)
def test_clusters_match_reference_k_means(spark, case):
    rows, model = CASES[case]
    vectors = with_conflicting_columns(
        spark.createDataFrame(table(EMBEDDINGS, rows)).repartition(3)
    )
    result = model.cluster(
        vectors.selectExpr(
            "*", "'old' AS point", "'old' AS cluster", "'old' AS inertia"
        )
    )
    assert_rows(
        result.select(*RESULT_COLUMNS, "row"),
        [(*row, "extra") for row in reference_k_means(rows, model)],
    )


def test_rejects_overflowing_vectors_and_oversized_models(spark):
    with pytest.raises(Exception, match="too long for exact"):
        KMeans(1, 1).cluster(spark.createDataFrame(table(EMBEDDINGS, [(1, [1e30])])))
    with pytest.raises(ValueError, match="do not fit"):
        KMeans(10_000, 64)
