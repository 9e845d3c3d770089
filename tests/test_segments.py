"""Tests for segmentation against NumPy reference implementations of k-means and the exact silhouette score."""

import numpy as np
import pandas as pd
import pytest
from casalens.segments.kmeans import REFERENCE_CENTROIDS, assign, step
from casalens.segments.scaling import SCALED_COLUMNS, FEATURES
from casalens.segments.silhouette import compute_silhouettes
from tests import expected


def scaled(homes: pd.DataFrame) -> np.ndarray:
    values = homes[list(FEATURES)].to_numpy()
    return (values - values.mean(axis=0)) / values.std(axis=0)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = np.square(points[:, None] - centroids).sum(axis=2)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def lloyd(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        labels, _ = find_nearest_centroids(points, centroids)
        previous = centroids
        centroids = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(previous)
            ]
        )
        if np.square(centroids - previous).sum() <= 1e-4:
            break
    return centroids, iteration


def lowest_inertia(points: np.ndarray, k: int) -> float:
    initializations = (
        np.random.default_rng(seed).choice(points, k, replace=False)
        for seed in range(10)
    )
    return min(
        find_nearest_centroids(points, lloyd(points, init)[0])[1].sum()
        for init in initializations
    )


def exact_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    sizes = np.bincount(labels)
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels)):
        if sizes[label] > 1:
            dist_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
            intra_dist = dist_sums[label] / (sizes[label] - 1)
            inter_dist = min(
                dist_sums[other] / sizes[other]
                for other in np.flatnonzero(sizes)
                if other != label
            )
            scores[i] = (inter_dist - intra_dist) / max(intra_dist, inter_dist)
    return scores


def as_frame(spark, points):
    return spark.createDataFrame(
        pd.DataFrame(points, columns=SCALED_COLUMNS, dtype=float)
    )


@pytest.fixture(scope="module", params=["sample", "small_sample", "odd"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def points(source) -> np.ndarray:
    return scaled(expected.homes(source))


def test_ties_resolve_to_lower_cluster_id_and_empty_cluster_keeps_centroid(spark):
    centroids = np.array([[-1.0, 0, 0, 0], [1.0, 0, 0, 0]])
    [stats] = step(as_frame(spark, [[0, 2, 0, 0]]), [centroids])
    assert (stats.homes.tolist(), stats.inertia.tolist()) == ([1, 0], [5, 0])
    assert stats.centres.tolist() == [[0, 2, 0, 0], [1, 0, 0, 0]]


def test_step_aggregates_all_blocks_without_exploding_points_per_clustering(
    spark, monkeypatch
):
    points = np.random.default_rng(1).integers(-3, 4, (24_000, 4)).astype(float)
    clusterings = [points[:2], points[2:9], points[[9, 9, 10]]]
    monkeypatch.setattr("casalens.segments.kmeans.assign", None)
    monkeypatch.setattr("casalens.segments.kmeans.DISTANCES_PER_TASK", 1000)
    for stats, centroids in zip(
        step(as_frame(spark, points).repartition(2), clusterings),
        clusterings,
        strict=True,
    ):
        labels, sq_distances = find_nearest_centroids(points, centroids)
        means = [
            points[labels == i].mean(axis=0) if i in labels else c
            for i, c in enumerate(centroids)
        ]
        assert stats.homes.tolist() == np.bincount(labels).tolist()
        assert np.allclose(
            stats.inertia, np.bincount(labels, sq_distances)
        ) and np.allclose(stats.centres, means)


def test_silhouette_is_zero_for_singleton_and_null_with_only_one_cluster(spark):
    def compute_scores(points) -> list[tuple]:
        result_df = compute_silhouettes(
            assign(as_frame(spark, points), [REFERENCE_CENTROIDS])
        )
        return sorted(result_df.select("grupo", "silhouette", "overall").collect())

    assert compute_scores(REFERENCE_CENTROIDS[[0, 0, 0, 3]]) == [
        (0, 1, 0.75),
        (3, 0, 0.75),
    ]
    assert compute_scores(REFERENCE_CENTROIDS[[1, 1]]) == [(1, None, None)]
