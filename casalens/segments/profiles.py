"""Profile the four home clusters and assign each a business-friendly segment name."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from casalens.functions.sql import literal, percent
from casalens.operators.reports import constant_table, summarize
from casalens.segments.kmeans import assign
from casalens.segments.scaling import FEATURES

PROFILED_COLUMNS = (*FEATURES, "precio_millones")

# Segment names in assignment order. Each goes to the remaining cluster with the lowest sort key.
SEGMENT_NAMING_RULES = {
    "Grandes propiedades": lambda cluster: -cluster.area,
    "Compactos en zona cara": lambda cluster: -cluster.m2,
    "Económicos estándar": lambda cluster: cluster.precio,
    "Amplios de precio alto": lambda cluster: 0,
}
NUM_SEGMENTS = len(SEGMENT_NAMING_RULES)

_MEAN_EXPRS = {
    "area": "area",
    "precio": "precio_millones",
    "m2": "precio_m2 / 1e6",
    "dormitorios": "bedrooms",
    "banos": "bathrooms",
}
_PROFILE_SCHEMA = {
    "position": "INT",
    "segmento": "STRING",
    "pct": "DOUBLE",
    "grupo": "INT",
    "avisos": "BIGINT",
    **dict.fromkeys(_MEAN_EXPRS, "DOUBLE"),
}


@dataclass(frozen=True)
class Segmentation:
    """The z-score expressions, centroids and names used to label homes, plus each segment's `profile`."""

    z_scores: list[str]
    centres: np.ndarray
    names: dict[int, str]
    profile: DataFrame

    def label(self, homes: DataFrame) -> DataFrame:
        """Add the cluster id `grupo` and segment name `segmento` without a join."""
        names_sql = ", ".join(
            f"string({literal(self.names.get(cluster_id))})"
            for cluster_id in range(len(self.centres))
        )
        assigned_df = assign(homes.selectExpr("*", *self.z_scores), [self.centres])
        return assigned_df.select(*homes.columns, "grupo").selectExpr(
            "*", f"array({names_sql})[grupo] AS segmento"
        )


def name_clusters(clusters: list[Row]) -> dict[int, str]:
    """Name clusters by their means, since cluster ids are arbitrary. Return no names unless there are exactly four."""
    names: dict[int, str] = {}
    if len(clusters) == NUM_SEGMENTS:
        for name, sort_key in SEGMENT_NAMING_RULES.items():
            _, cluster_id = min(
                (sort_key(cluster), cluster.grupo)
                for cluster in clusters
                if cluster.grupo not in names
            )
            names[cluster_id] = name
    return names


def build_segmentation(
    homes: DataFrame, z_score_exprs: list[str], centroids: np.ndarray
) -> Segmentation:
    """Assign homes to `centroids`, then profile and name the clusters. Position 1 has the lowest mean price."""
    assigned_df = assign(homes.selectExpr("*", *z_score_exprs), [centroids])
    mean_exprs = {name: f"avg({expr})" for name, expr in _MEAN_EXPRS.items()}
    clusters = summarize(
        assigned_df, ["grupo"], avisos="count(*)", **mean_exprs
    ).collect()
    names = name_clusters(clusters)
    total_homes = sum(cluster.avisos for cluster in clusters)
    rows = (
        (
            position,
            names.get(cluster.grupo),
            100 * cluster.avisos / total_homes,
            *cluster,
        )
        for position, cluster in enumerate(
            sorted(clusters, key=lambda cluster: (cluster.precio, cluster.grupo)), 1
        )
    )
    profile_df = constant_table(homes.sparkSession, rows, _PROFILE_SCHEMA)
    output_columns = ("grupo", "segmento", "position", "avisos", "pct", *_MEAN_EXPRS)
    return Segmentation(
        z_score_exprs, centroids, names, profile_df.select(*output_columns)
    )


def mix_by_city(labelled_df: DataFrame) -> DataFrame:
    """Return the home count, mean price and percentage of the city's homes for each city and segment."""
    mix_df = summarize(
        labelled_df,
        ["ciudad", "grupo", "segmento"],
        avisos="count(*)",
        precio="avg(precio_millones)",
    )
    return mix_df.selectExpr(
        "*", f"{percent('avisos', 'sum(avisos) OVER (PARTITION BY ciudad)')} AS pct"
    )
