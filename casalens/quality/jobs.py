"""Data quality jobs. Each reads tables from the `source` directory and writes any stored results to `output`."""

import logging

from pyspark.sql import DataFrame, SparkSession

from casalens.functions.sql import literal
from casalens.operators.quantiles import bottom_n_condition
from casalens.operators.reports import summarize
from casalens.quality import area, checks, profile
from casalens.quality.report import build_quality_report
from casalens.schema import FREE_TEXT_COLUMNS
from casalens.scope import HOME_SALES
from casalens.sources import files
from casalens.sources.csv_files import write_csv
from casalens.sources.scratch import materialize
from casalens.sources.store import Store
from casalens.sources.tables import resolve_table_path, read_listings, read_table

log = logging.getLogger(__name__)


def quality_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the raw export's required columns and write the full quality report, containing only metrics."""
    return Store(spark, output).write(
        "quality_report", build_quality_report(read_listings(spark, source))
    )


def dataset_card(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the export's row count, column count and date range. The stored card and the log add its size in MB."""
    listings = read_listings(spark, source)
    size_mb = files.megabytes(spark, resolve_table_path(spark, source, "listings"))
    log.info("The export in %s takes %.1f MB", source, size_mb)
    return (
        Store(spark, output)
        .write("dataset_card", profile.summarise_export(listings, size_mb))
        .drop("megabytes")
    )


def support_card(spark: SparkSession, source: str) -> DataFrame:
    """Check that the second source has area, price and stratum, and report its completeness for cross-checking."""
    return profile.summarise_second_source(
        read_table(spark, source, "support_listings")
    )


def listing_preview(spark: SparkSession, source: str, rows: int = 3) -> DataFrame:
    """Preview the first rows of the export, excluding free-text columns."""
    listings = read_listings(spark, source)
    # Collect the row numbers first so that the full-width read can skip nearly every row group.
    row_numbers = [
        row.row_no for row in listings.select("row_no").orderBy("row_no").take(rows)
    ]
    return listings.filter(f"row_no <= {literal(max(row_numbers, default=None))}").drop(
        *FREE_TEXT_COLUMNS
    )


def inspection_sample(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    size: int = 5000,
    seed: int = 42,
) -> DataFrame:
    """Write a reproducible, exact-size random sample of raw home sales to CSV."""
    sales = read_listings(spark, source).filter(HOME_SALES.is_home_sale)
    is_sampled = bottom_n_condition(
        sales,
        [f"shiftrightunsigned(xxhash64({seed}, row_no), 1)", "row_no"],
        lambda _: size,
    )
    columns = ("row_no", "id", "start_date", "l3", "property_type", "price")
    sample_df = materialize(sales.filter(is_sampled).select(*columns).repartition(1))
    with Store(spark, output).publishing("inspection_sample") as path:
        write_csv(sample_df, path)
    return sample_df


def variable_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Compare the export's columns with the analysts' data dictionary to detect schema drift."""
    return profile.build_column_catalog(
        read_listings(spark, source), read_table(spark, source, "column_roles")
    )


def null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Rank and grade columns by missing values to show which are usable for analysis."""
    return profile.grade_missing_values(read_listings(spark, source))


def column_redundancy(spark: SparkSession, source: str) -> DataFrame:
    """Report metrics showing that the columns dropped during cleaning are constant, duplicated or mostly null."""
    return profile.measure_redundancy(read_listings(spark, source))


def approx_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each column's cardinality in one scan to distinguish constant, categorical and key columns."""
    return profile.estimate_cardinalities(read_listings(spark, source))


def quality_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Count missing values in critical columns per region and month to locate where data quality degrades."""
    return profile.count_missing_by_month(read_listings(spark, source))


def quality_checks(spark: SparkSession, source: str) -> DataFrame:
    """Count the listings flagged by each of the 14 checks to quantify issues before cleaning."""
    return checks.summarise_checks(read_listings(spark, source))


def listing_violations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each listing's failed checks so that they can be corrected at the source."""
    return Store(spark, output).write(
        "listing_violations", checks.find_violations(read_listings(spark, source))
    )


def repeated_id_report(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate ids, showing whether their rows are exact duplicates or conflicting versions."""
    return checks.count_versions_by_id(read_listings(spark, source)).filter(
        "copies > 1"
    )


def text_scan(spark: SparkSession, source: str) -> DataFrame:
    """Count listings whose free text has a likely mobile number (a privacy risk) and those that mention an area."""
    return summarize(
        read_listings(spark, source), n_listings="count(*)", **checks.TEXT_COUNT_EXPRS
    )


def area_bottleneck(spark: SparkSession, source: str) -> DataFrame:
    """Count the home sales excluded for a missing area and those recoverable from free text."""
    return area.coverage(read_listings(spark, source))


def area_coverage_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Compare prices with and without an area per city to check whether requiring one causes selection bias."""
    return area.coverage_by_city(read_listings(spark, source))


def area_from_text(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the areas extracted from free text for home sales missing one, excluding the text itself."""
    return Store(spark, output).write(
        "area_from_text", area.recover_areas(read_listings(spark, source))
    )


def area_text_validation(spark: SparkSession, source: str) -> DataFrame:
    """Measure the accuracy of areas extracted from free text, using listings with a known area."""
    return area.recovery_accuracy(read_listings(spark, source))
