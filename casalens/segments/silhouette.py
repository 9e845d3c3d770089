"""Approximate mean silhouette coefficient over all homes, using Euclidean distance.

The exact value requires all pairwise distances, and Spark ML's evaluator computes a different metric
based on squared distances. Instead, Spark aggregates each cluster to a count, mean and variance per
cell of a bounded grid. These statistics closely approximate the mean distance between two cells, so
every home contributes while the cost after the scan is independent of the input size.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from casalens.operators.reports import summarize
from casalens.segments.scaling import SCALED_COLUMNS, aggregate_to_grid
from casalens.session import register_module_by_value

register_module_by_value(__name__)

GRID_STEPS = 16

# Each clustering's cells are split into this many shards, each scored against the full grid.
NUM_SHARDS = 8

_CELLS_PER_BLOCK = 64


def compute_silhouettes(assignments_df: DataFrame) -> DataFrame:
    """Compute the size, inertia and `silhouette` per `k` and `grupo`, plus the `overall` silhouette per `k`.

    Both silhouette columns are null for a clustering with only one non-empty cluster.
    """
    variance_expr = " + ".join(f"var_pop({column})" for column in SCALED_COLUMNS)
    scored_df = (
        aggregate_to_grid(
            assignments_df,
            GRID_STEPS,
            "k",
            "grupo",
            inertia="sum(squared_distance)",
            spread=variance_expr,
        )
        .selectExpr("*", f"explode(sequence(0, {NUM_SHARDS - 1})) AS share")
        .repartition(NUM_SHARDS, "k", "share")
        .groupBy("k", "share")
        .applyInPandas(
            _score_shard, "k INT, grupo INT, homes BIGINT, inertia DOUBLE, score DOUBLE"
        )
    )
    clusters_df = summarize(
        scored_df,
        ["k", "grupo"],
        size="sum(homes)",
        inertia="sum(inertia)",
        total="sum(homes * score)",
    )
    return clusters_df.selectExpr(
        "k",
        "grupo",
        "size AS homes",
        "inertia",
        "total / size AS silhouette",
        "sum(total) OVER (PARTITION BY k) / sum(size) OVER (PARTITION BY k) AS overall",
    )


def compare_cluster_counts(assignments_df: DataFrame) -> DataFrame:
    """Return one row per `k` with the home count, total inertia and mean silhouette."""
    return summarize(
        compute_silhouettes(assignments_df),
        ["k"],
        homes="sum(homes)",
        inertia="sum(inertia)",
        silhouette="max(overall)",
    )


def _score_shard(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Compute the silhouette `score` for each cell in one shard of a clustering."""
    _, shard = key
    cells = cells.sort_values(["grupo", "cell"])
    indices = np.arange(shard, len(cells), NUM_SHARDS)
    scores = np.full(len(indices), np.nan)
    if cells["grupo"].nunique() > 1:
        for start in range(0, len(indices), _CELLS_PER_BLOCK):
            block = slice(start, start + _CELLS_PER_BLOCK)
            scores[block] = _compute_silhouette_scores(cells, indices[block])
    return cells.iloc[indices][["k", "grupo", "homes", "inertia"]].assign(score=scores)


def _compute_silhouette_scores(cells: pd.DataFrame, indices: np.ndarray) -> np.ndarray:
    """Compute (b - a) / max(a, b) for a home in each cell at `indices`. Singleton clusters score 0."""
    labels = pd.factorize(cells["grupo"])[0]
    member_counts = (labels[:, None] == np.unique(labels)) * cells["homes"].to_numpy(
        float
    )[:, None]
    cluster_sizes = member_counts.sum(axis=0)
    own_cluster_index = (np.arange(len(indices)), labels[indices])
    num_other_members = cluster_sizes[labels[indices]] - 1
    distance_sums = _mean_distances(cells, indices) @ member_counts
    intra_dist = distance_sums[own_cluster_index] / np.maximum(num_other_members, 1)
    distance_sums[own_cluster_index] = np.inf
    inter_dist = (distance_sums / cluster_sizes).min(axis=1)
    return np.where(
        num_other_members > 0,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def _mean_distances(cells: pd.DataFrame, indices: np.ndarray) -> np.ndarray:
    """Estimate the mean distance from a home in each cell at `indices` to the homes in every cell."""
    variances = cells["spread"].to_numpy()
    centroid_sq_dist = sum(
        np.square(mean[indices, None] - mean)
        for mean in (cells[column].to_numpy() for column in SCALED_COLUMNS)
    )
    mean_sq_dist = centroid_sq_dist + variances[indices, None] + variances
    # Correct the RMS distance: the mean distance is lower, by up to 1/8 when two cells overlap.
    separation = np.divide(
        centroid_sq_dist,
        mean_sq_dist,
        out=np.ones_like(centroid_sq_dist),
        where=mean_sq_dist > 0,
    )
    distances = np.sqrt(mean_sq_dist) * (7 + np.square(separation)) / 8
    # Account for each home's zero distance to itself within its own cell.
    distances[np.arange(len(indices)), indices] *= np.sqrt(
        1 - 1 / cells["homes"].to_numpy()[indices]
    )
    return distances
