"""K-means (Lloyd's algorithm) from given initial centroids, run as Spark scans over all standardised homes.

Spark ML's k-means does not accept initial centroids and fits one model at a time. Here `clusterings` is a list
of centroid arrays, all updated in a single scan. The `run` column identifies a clustering by its list index.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casalens.functions.sql import literal, records
from casalens.operators.reports import constant_table, summarize
from casalens.segments.scaling import SCALED_COLUMNS
from casalens.session import register_module_by_value
from casalens.sources.scratch import materialize

register_module_by_value(__name__)

# Agreed centroids that keep segment ids stable across exports. Coordinates are in SCALED_COLUMNS order.
REFERENCE_CENTROIDS = np.array(
    [
        (-0.5, -0.5, 0.0, -0.5),
        (-0.5, 1.0, -1.0, -0.5),
        (0.5, 0.5, 0.5, 1.0),
        (2.5, -0.5, 1.5, 1.5),
    ]
)

TOLERANCE = 1e-4
MAX_ITERATIONS = 300

# Statistics accumulated per cluster: inertia, point count and the sum of each feature.
_STATS_PER_CLUSTER = 2 + len(SCALED_COLUMNS)

# Small enough for a block's distances to fit in the CPU cache.
_POINTS_PER_BLOCK = 5_000

# Under a second of work. Late iterations update few clusterings, so with many tasks startup overhead would dominate.
DISTANCES_PER_TASK = 50_000_000

# Approximate cost of reading one point, measured in distance computations.
_DISTANCES_PER_READ = 20


class ClusterStats(NamedTuple):
    """Home count, inertia (sum of squared distances) and centroid of each cluster."""

    homes: np.ndarray
    inertia: np.ndarray
    centres: np.ndarray

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per cluster (`grupo`)."""
        rows = zip(
            range(len(self.homes)),
            self.homes.tolist(),
            self.inertia.tolist(),
            *self.centres.T.tolist(),
        )
        schema = {
            "grupo": "INT",
            "homes": "BIGINT",
            "inertia": "DOUBLE",
            **dict.fromkeys(SCALED_COLUMNS, "DOUBLE"),
        }
        return constant_table(spark, rows, schema)


class KMeansResult(NamedTuple):
    """Final centroids and iteration count of a k-means run."""

    centres: np.ndarray
    iterations: int


def assign(points: DataFrame, clusterings: Sequence[np.ndarray]) -> DataFrame:
    """Return one row per point and clustering, with `run`, `k`, the nearest cluster `grupo` and `squared_distance`.

    Ties go to the lowest cluster id. Centroids are passed as columns rather than as literals in the distance
    expression, so every iteration reuses the same generated code. Unused centroid slots are padded with infinity.
    """
    slots = range(max(map(len, clusterings)))
    centroids_sql = records(
        {
            "run": str(run),
            "k": str(len(centroids)),
            **{
                f"_{column}_{slot}": literal(
                    float(centroids[slot, dim]) if slot < len(centroids) else math.inf
                )
                for slot in slots
                for dim, column in enumerate(SCALED_COLUMNS)
            },
        }
        for run, centroids in enumerate(clusterings)
    )
    distance_exprs = {
        f"_to_{slot}": " + ".join(
            f"pow({column} - _{column}_{slot}, 2)" for column in SCALED_COLUMNS
        )
        for slot in slots
    }
    min_distance_expr = f"least({', '.join(distance_exprs)}, {literal(math.inf)})"
    when_clauses = " ".join(
        f"WHEN _to_{slot} = squared_distance THEN {slot}" for slot in slots
    )
    return (
        points.selectExpr("*", f"inline({centroids_sql})")
        .selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in distance_exprs.items())
        )
        .selectExpr("*", f"{min_distance_expr} AS squared_distance")
        .selectExpr(
            *points.columns,
            "run",
            "k",
            f"CASE {when_clauses} END AS grupo",
            "squared_distance",
        )
    )


class PackedPoints(NamedTuple):
    """Points packed into binary `blocks` to avoid per-row deserialization, with the total point `count`."""

    blocks: DataFrame
    count: int


def pack_points(points: DataFrame | PackedPoints) -> PackedPoints:
    """Pack and materialize the `SCALED_COLUMNS` for repeated scans. Already packed points are returned unchanged."""
    if isinstance(points, PackedPoints):
        return points
    blocks = materialize(
        points.select(*SCALED_COLUMNS).mapInArrow(
            _pack_blocks, "size BIGINT, axes BINARY"
        )
    )
    return PackedPoints(
        blocks.select("axes"), blocks.selectExpr("coalesce(sum(size), 0)").first()[0]
    )


def step(
    points: DataFrame | PackedPoints, clusterings: Sequence[np.ndarray]
) -> list[ClusterStats]:
    """Assign points as in `assign` and update each centroid to its cluster mean. Empty clusters keep their centroid.

    Each task reduces its points to one row of partial sums, so points are not replicated per clustering.
    """
    blocks, num_points = pack_points(points)
    initial_centroids = [np.array(centroids, float) for centroids in clusterings]
    end_offsets = np.cumsum(
        [len(centroids) for centroids in initial_centroids]
    ).tolist()
    num_tasks = (
        1 + num_points * (end_offsets[-1] + _DISTANCES_PER_READ) // DISTANCES_PER_TASK
    )
    totals = np.zeros((end_offsets[-1], _STATS_PER_CLUSTER))
    for row in (
        blocks.coalesce(num_tasks)
        .mapInArrow(
            partial(_compute_partition_stats, initial_centroids), "totals BINARY"
        )
        .collect()
    ):
        totals += np.frombuffer(row.totals).reshape(totals.shape)
    stats = []
    for centroids, run_totals in zip(
        initial_centroids, np.split(totals, end_offsets[:-1])
    ):
        inertia = run_totals[:, 0]
        counts = run_totals[:, 1:2]
        sums = run_totals[:, 2:]
        stats.append(
            ClusterStats(
                counts[:, 0].astype(int),
                inertia,
                np.divide(sums, counts, out=centroids, where=counts > 0),
            )
        )
    return stats


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _POINTS_PER_BLOCK):
            block = batch.slice(offset, _POINTS_PER_BLOCK)
            features = np.array(
                [column.to_numpy(zero_copy_only=False) for column in block.columns],
                float,
            )
            yield pa.record_batch({"size": [len(block)], "axes": [features.tobytes()]})


def _compute_partition_stats(
    clusterings: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the `_STATS_PER_CLUSTER` partial sums for each cluster in every clustering."""
    totals = [
        np.zeros((len(centroids), _STATS_PER_CLUSTER)) for centroids in clusterings
    ]
    for batch in batches:
        for block in batch["axes"]:
            features = np.frombuffer(block.as_py()).reshape(len(SCALED_COLUMNS), -1)
            point_stats = np.vstack([np.ones((2, features.shape[1])), features])
            for centroids, run_totals in zip(clusterings, totals):
                membership, point_stats[0] = _assign_to_centroids(features, centroids)
                run_totals += membership @ point_stats.T
    yield pa.record_batch({"totals": [np.concatenate(totals).tobytes()]})


def _assign_to_centroids(
    features: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a one-hot membership matrix (clusters x points) and each point's squared distance to its centroid."""
    distances = np.zeros((len(centroids), features.shape[1]))
    diffs = np.empty((len(centroids), features.shape[1]))
    for point_coords, centroid_coords in zip(features, centroids.T):
        distances += np.square(
            np.subtract(point_coords, centroid_coords[:, None], out=diffs), out=diffs
        )
    min_distances = distances.min(axis=0)
    membership = distances == min_distances
    unassigned = np.ones(len(min_distances), bool)
    for cluster_mask in membership:
        cluster_mask &= unassigned
        unassigned ^= cluster_mask
    return membership.astype(float), min_distances


def run_until_converged(
    points: DataFrame | PackedPoints,
    clusterings: Sequence[np.ndarray],
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> list[KMeansResult]:
    """Repeat `step` for each clustering until the sum of its squared centroid shifts is at most `tolerance`."""
    results, active_runs = [
        KMeansResult(centroids, 0) for centroids in clusterings
    ], dict(enumerate(clusterings))
    packed_points = pack_points(points)
    for iteration in range(1, max_iterations + 1):
        updated = {
            run: stats.centres
            for run, stats in zip(
                active_runs, step(packed_points, list(active_runs.values()))
            )
        }
        for run, centroids in updated.items():
            results[run] = KMeansResult(centroids, iteration)
        active_runs = {
            run: new_centroids
            for run, new_centroids in updated.items()
            if np.square(new_centroids - active_runs[run]).sum() > tolerance
        }
        if not active_runs:
            break
    return results
