"""End-to-end study jobs. Each reads tables from the `source` directory and writes to the `output` directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casalens.cleaning.audit import build_cleaning_audit
from casalens.cleaning.homes import clean, read_homes
from casalens.feed.refresh import refreshed_export
from casalens.plans import findings
from casalens.plans.analysis import Design, analyse
from casalens.plans.charts import build_chart_points, write_chart_tables
from casalens.plans.study import (
    edition_receipt,
    run_study,
    summarise_sources,
    write_full_summary,
)
from casalens.plans.summary import (
    flatten_summary,
    get_cleaning_metrics,
    read_summary,
    write_summary,
)
from casalens.pricing.boosted import Boosting
from casalens.pricing.features import MODEL_COLUMNS, TARGET
from casalens.quality.profile import grade_missing_values
from casalens.session import alongside
from casalens.sources import files
from casalens.sources.editions import get_current_snapshot
from casalens.sources.store import Store
from casalens.sources.tables import resolve_table_path, read_listings, read_table


def _source_paths(spark: SparkSession, source: str) -> tuple[str, str]:
    return resolve_table_path(spark, source, "listings"), resolve_table_path(
        spark, source, "support_listings"
    )


def market_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Build the dashboard CSV and JSON summary from the raw sources, and return the exported homes."""
    return run_study(
        spark, *_source_paths(spark, source), output, Design(boosting=boosting)
    )


def publish_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Publish a study snapshot of the export, then fully replace it with one that includes the feed updates.

    Both snapshots go to `<output>/current`. Each yields one row, read from its dashboard and summary while current.
    They are computed concurrently, since training leaves most cores idle, and published in order.
    """
    listings_path, support_path = _source_paths(spark, source)
    output, staging_store = Store(spark, output).folder, Store(spark)

    def publish(
        version: int, path: str, before_publish: Callable[[], object] = lambda: None
    ) -> DataFrame:
        run_study(
            spark, path, support_path, output, Design(boosting=boosting), before_publish
        )
        return edition_receipt(get_current_snapshot(spark, output)).selectExpr(
            f"{version} AS edition", "*"
        )

    updates_df = read_table(spark, source, "listing_updates")
    with alongside(spark, lambda: publish(1, listings_path)) as initial_future:
        staging_store.write(
            "listings", refreshed_export(read_listings(spark, source), updates_df)
        )
        refreshed_metrics_df = publish(
            2, staging_store.require("listings"), initial_future.result
        )
    return initial_future.result().union(refreshed_metrics_df)


def study_chart_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write the three scatter chart tables, and return all homes with their chart columns."""
    points_df = build_chart_points(read_homes(spark, source, *MODEL_COLUMNS), boosting)
    write_chart_tables(Store(spark, output), points_df)
    return points_df.select(
        "id", "area", TARGET, "segmento", "is_test", "predicted", "plotted"
    )


def summary_document(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write all study metrics to one JSON document, then read it back and return one row per metric."""
    store = Store(spark, output)
    summarise_sources(store, *_source_paths(spark, source), Design(boosting=boosting))
    return flatten_summary(read_summary(store))


def summary_headlines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a JSON summary of missing values and cleaning only, and return its key metrics."""
    listings = read_listings(spark, source)
    store = Store(spark, output)
    null_metrics_df = grade_missing_values(listings).selectExpr(
        "'nulls' AS section", "column_name AS metric", "missing_pct AS value"
    )
    write_summary(
        store,
        {
            "quality_report": null_metrics_df,
            "cleaning_audit": build_cleaning_audit(
                listings, clean(listings, columns=())
            ),
        },
    )
    return get_cleaning_metrics(read_summary(store))


def business_findings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write the export's findings and limitations, each with a metric, interpretation and recommended action."""
    listings = read_listings(spark, source)
    store = Store(spark, output)
    megabytes = files.megabytes(spark, resolve_table_path(spark, source, "listings"))
    write_full_summary(
        store,
        analyse(
            store, listings, megabytes, Design(boosting=boosting, group_counts=())
        ).tables,
    )
    return store.write(
        "business_findings", findings.build_findings_report(read_summary(store))
    )
