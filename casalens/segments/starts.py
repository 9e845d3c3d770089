"""K-means centroid selection using random restarts.

Every restart is fitted on the full dataset, and the one with the lowest inertia is selected. A single
scan advances all restarts for all cluster counts. To reduce the number of scans, each restart is
initialized from the weighted cell means of a bounded grid, so it begins close to convergence.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from casalens.functions.sql import records
from casalens.segments.kmeans import (
    MAX_ITERATIONS,
    TOLERANCE,
    PackedPoints,
    pack_points,
    run_until_converged,
    step,
)
from casalens.segments.scaling import SCALED_COLUMNS, aggregate_to_grid
from casalens.session import register_module_by_value

register_module_by_value(__name__)

CLUSTER_COUNTS = tuple(range(2, 9))
GRID_STEPS = 32
NUM_STARTS = 10

# Number of k-means++ candidates sampled for each initial centroid after the first; the best is kept.
_NUM_DRAWS = 4

# Initializing extra centroids and then pruning the least useful ones avoids most poor local optima.
_EXTRA_CENTROIDS = 2

# Grid iterations are cheap, so they use a tighter tolerance than the refinement on the full dataset.
_GRID_TOLERANCE = TOLERANCE / 4


def learn_centres(
    points: DataFrame,
    group_counts: Sequence[int],
    starts: int = NUM_STARTS,
    seed: int = 42,
) -> list[np.ndarray]:
    """Return the lowest-inertia centroids for each cluster count. Deterministic for a given `seed`."""
    packed_points = pack_points(points)
    candidates = run_kmeans_restarts(points, group_counts, starts, seed, packed_points)
    # Round so that floating-point noise cannot break ties between restarts that reach the same clusters.
    inertias = [
        float(f"{cluster_stats.inertia.sum():.9e}")
        for cluster_stats in step(packed_points, candidates)
    ]
    ranked_candidates = [candidates[i] for i in np.argsort(inertias, kind="stable")]
    return [
        next(centroids for centroids in ranked_candidates if len(centroids) == k)
        for k in group_counts
    ]


def run_kmeans_restarts(
    points: DataFrame,
    group_counts: Sequence[int],
    starts: int = NUM_STARTS,
    seed: int = 42,
    packed_points: PackedPoints | None = None,
) -> list[np.ndarray]:
    """Fit every restart for every cluster count on all `points` and return the final centroids.

    Restarts with identical initial centroids are deduplicated.
    """
    run_params = [
        {"k": str(k), "seed": str(seed + restart)}
        for k in group_counts
        for restart in range(starts)
    ]
    init_rows = (
        aggregate_to_grid(points, GRID_STEPS)
        .selectExpr("*", f"inline({records(run_params)})")
        .repartition(
            min(len(run_params), points.sparkSession.sparkContext.defaultParallelism),
            "k",
            "seed",
        )
        .groupBy("k", "seed")
        .applyInPandas(_initialize_centroids, "centres ARRAY<ARRAY<DOUBLE>>")
        .collect()
    )
    distinct_inits = sorted(
        {tuple(sorted(map(tuple, row.centres))) for row in init_rows}
    )
    initial_centroids = list(map(np.array, distinct_inits)) or [
        np.zeros((k, len(SCALED_COLUMNS))) for k in group_counts
    ]
    return [
        result.centres
        for result in run_until_converged(packed_points or points, initial_centroids)
    ]


def _initialize_centroids(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Fit the initial centroids for one restart on the grid cells."""
    k, seed = key
    cells = cells.sort_values("cell")
    means = np.asfortranarray(cells[list(SCALED_COLUMNS)])
    weights = cells["homes"].to_numpy(float)

    def compute_inertia(centroids: np.ndarray) -> float:
        return _squared_distances(centroids, means).min(axis=0) @ weights

    rng = np.random.default_rng([k, seed])
    centroids = _run_weighted_kmeans(
        _init_kmeans_plus_plus(means, weights, k + _EXTRA_CENTROIDS, rng),
        means,
        weights,
    )
    while len(centroids) > k:
        pruned_centroids = min(
            (np.delete(centroids, i, axis=0) for i in range(len(centroids))),
            key=compute_inertia,
        )
        centroids = _run_weighted_kmeans(pruned_centroids, means, weights)
    return pd.DataFrame({"centres": [centroids.tolist()]})


def _run_weighted_kmeans(
    centroids: np.ndarray, means: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    for _ in range(MAX_ITERATIONS):
        member_weights = (
            _squared_distances(centroids, means).argmin(axis=0)
            == np.arange(len(centroids))[:, None]
        ) * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        previous = centroids
        centroids = np.divide(
            member_weights @ means, sizes, out=centroids.copy(), where=sizes > 0
        )
        if np.square(centroids - previous).sum() <= _GRID_TOLERANCE:
            break
    return centroids


def _init_kmeans_plus_plus(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select `k` centroids with greedy k-means++, favouring cells far from those already selected."""

    def sample_cells(sample_weights: np.ndarray, count: int) -> np.ndarray:
        return rng.choice(
            means,
            count,
            p=sample_weights / sample_weights.sum() if sample_weights.any() else None,
        )

    centroids = sample_cells(weights, 1)
    while len(centroids) < k:
        min_sq_dist = _squared_distances(centroids, means).min(axis=0)
        candidates = sample_cells(weights * min_sq_dist, _NUM_DRAWS)
        candidate_inertias = (
            np.minimum(_squared_distances(candidates, means), min_sq_dist) @ weights
        )
        centroids = np.vstack([centroids, candidates[candidate_inertias.argmin()]])
    return centroids


def _squared_distances(centroids: np.ndarray, means: np.ndarray) -> np.ndarray:
    return sum(
        np.square(centroid_coords[:, None] - cell_coords)
        for centroid_coords, cell_coords in zip(centroids.T, means.T)
    )
