"""A segment classifier persisted as JSON, so that new listings can be classified without retraining."""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame

from casalens.functions.sql import literal
from casalens.segments.kmeans import REFERENCE_CENTROIDS, assign, run_until_converged
from casalens.segments.profiles import build_segmentation
from casalens.segments.scaling import Scales, fit_scales, scaled_feature_exprs
from casalens.sources import files
from casalens.sources.store import Store

SEGMENTATION = "segmentation"
_SEGMENTATION_FILE = "segmentation.json"


@dataclass(frozen=True)
class SegmentClassifier:
    """Nearest-centroid classifier with the training data's `scales` and each cluster's centroid and name."""

    scales: Scales
    centres: list[list[float]]
    names: list[str | None]

    @classmethod
    def learn(
        cls, homes: DataFrame, initial_centroids: np.ndarray = REFERENCE_CENTROIDS
    ) -> "SegmentClassifier":
        """Fit k-means on `homes` starting from `initial_centroids`, and name the resulting clusters."""
        scales = fit_scales(homes)
        z_score_exprs = scaled_feature_exprs(scales)
        [(centroids, _)] = run_until_converged(
            homes.selectExpr(*z_score_exprs), [initial_centroids]
        )
        names = build_segmentation(homes, z_score_exprs, centroids).names
        return cls(
            scales,
            centroids.tolist(),
            [names.get(cluster_id) for cluster_id in range(len(centroids))],
        )

    @classmethod
    def load(cls, store: Store) -> "SegmentClassifier":
        """Load the latest published classifier from `store`."""
        return cls(
            **json.loads(
                files.read_text(
                    store.spark, f"{store.require(SEGMENTATION)}/{_SEGMENTATION_FILE}"
                )
            )
        )

    def publish(self, store: Store) -> None:
        """Replace the classifier in `store`, updating scales, centroids and names together."""
        with store.publishing(SEGMENTATION) as path:
            files.write_text(
                store.spark,
                f"{path}/{_SEGMENTATION_FILE}",
                json.dumps(asdict(self), ensure_ascii=False),
            )

    def classify(self, listings: DataFrame) -> DataFrame:
        """Add the nearest cluster `grupo`, its name `segmento` and the centroid `distance` to a batch or a stream.

        A classifier fitted on an empty dataset has no scaling parameters and returns no rows.
        """
        is_fitted = all(mean is not None for mean, _ in self.scales.values())
        scaled_df = listings.filter(literal(is_fitted)).selectExpr(
            "*", *scaled_feature_exprs(self.scales)
        )
        names_sql = ", ".join(f"string({literal(name)})" for name in self.names)
        return assign(scaled_df, [np.array(self.centres)]).selectExpr(
            *listings.columns,
            "grupo",
            f"array({names_sql})[grupo] AS segmento",
            "sqrt(squared_distance) AS distance",
        )
