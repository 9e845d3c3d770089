"""Segmentation jobs. Each reads tables from the `source` directory and writes any stored results to `output`."""

from pyspark.sql import DataFrame, SparkSession

from casalens.cleaning.homes import derived_columns, read_homes
from casalens.cleaning.rules import filter_valid_listings
from casalens.feed.merge import get_latest_updates
from casalens.segments.classifier import SegmentClassifier
from casalens.segments.kmeans import (
    REFERENCE_CENTROIDS,
    assign,
    pack_points,
    run_until_converged,
    step,
)
from casalens.segments.profiles import (
    PROFILED_COLUMNS,
    NUM_SEGMENTS,
    build_segmentation,
    mix_by_city,
)
from casalens.segments.scaling import SCALED_COLUMNS, FEATURES, standardize, z_scores
from casalens.segments.silhouette import compare_cluster_counts, compute_silhouettes
from casalens.segments.starts import CLUSTER_COUNTS, learn_centres
from casalens.sources.store import Store
from casalens.sources.tables import read_table


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    """Convert the four segmentation features to z-scores so that they are weighted equally."""
    return standardize(read_homes(spark, source, "id", *FEATURES)).select(
        "id", *SCALED_COLUMNS
    )


def kmeans_step(spark: SparkSession, source: str) -> DataFrame:
    """Run one k-means iteration from the reference centroids to check how well they still fit the market."""
    [stats] = step(
        standardize(read_homes(spark, source, *FEATURES)), [REFERENCE_CENTROIDS]
    )
    return stats.as_table(spark)


def kmeans_converged(spark: SparkSession, source: str) -> DataFrame:
    """Run k-means to convergence from the reference centroids, updating the segments while preserving their ids."""
    points = pack_points(standardize(read_homes(spark, source, *FEATURES)))
    [(centroids, iterations)] = run_until_converged(points, [REFERENCE_CENTROIDS])
    [stats] = step(points, [centroids])
    stats_df = stats._replace(centres=centroids).as_table(spark)
    return stats_df.selectExpr(
        "grupo", f"{iterations} AS rounds", "homes", "inertia", *SCALED_COLUMNS
    )


def k_selection(spark: SparkSession, source: str) -> DataFrame:
    """Measure cluster cohesion and separation for k = 2 to 8 to help choose the number of clusters."""
    points = standardize(read_homes(spark, source, *FEATURES))
    return compare_cluster_counts(assign(points, learn_centres(points, CLUSTER_COUNTS)))


def _store_segments(
    spark: SparkSession, source: str, output: str | None
) -> dict[str, DataFrame]:
    homes = read_homes(spark, source, "id", *PROFILED_COLUMNS)
    z_score_exprs = z_scores(homes)
    [centroids] = learn_centres(homes.selectExpr(*z_score_exprs), [NUM_SEGMENTS])
    segmentation = build_segmentation(homes, z_score_exprs, centroids)
    return Store(spark, output).write_all(
        segmented_homes=lambda: segmentation.label(homes),
        segment_profiles=lambda: segmentation.profile,
    )


def segment_homes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit four segments, write the labelled homes and segment profiles, and return the labelled homes."""
    return _store_segments(spark, source, output)["segmented_homes"]


def segment_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit and write four segments, and return each one's size and feature means, cheapest first."""
    return _store_segments(spark, source, output)["segment_profiles"].drop("grupo")


def fixed_segment_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the segments defined by the reference centroids, so that results are comparable across exports."""
    homes = read_homes(spark, source, *PROFILED_COLUMNS)
    return build_segmentation(homes, z_scores(homes), REFERENCE_CENTROIDS).profile.drop(
        "position"
    )


def segment_mix_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Break down each city's homes by reference segment to support campaign targeting."""
    homes = read_homes(spark, source, "ciudad", *PROFILED_COLUMNS)
    return mix_by_city(
        build_segmentation(homes, z_scores(homes), REFERENCE_CENTROIDS).label(homes)
    )


def segment_silhouette(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the silhouette score of each segment defined by the reference centroids."""
    points = standardize(read_homes(spark, source, *FEATURES))
    return compute_silhouettes(assign(points, [REFERENCE_CENTROIDS])).select(
        "grupo", "homes", "silhouette", "overall"
    )


def segment_new_listings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a classifier fitted on the export, reload it, and write the segment of each valid listing in the feed."""
    updates = read_table(spark, source, "listing_updates")
    store = Store(spark, output)
    SegmentClassifier.learn(read_homes(spark, source, *PROFILED_COLUMNS)).publish(store)
    feature_exprs = (
        f"{derived_columns().get(name, name)} AS {name}" for name in FEATURES
    )
    listings = filter_valid_listings(get_latest_updates(updates)).selectExpr(
        "id", "update_id", *feature_exprs
    )
    return store.write(
        "segmented_updates",
        SegmentClassifier.load(store).classify(listings).drop(*FEATURES),
    )
