"""Ingestion jobs that convert CSV exports into typed Parquet tables in the `output` folder."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casalens.operators.reports import constant_table
from casalens.quality.profile import summarise_second_source
from casalens.session import run_concurrently
from casalens.sources import csv_records
from casalens.sources.csv_files import find_export, read_export, read_support_export
from casalens.sources.store import Store
from casalens.sources.tables import read_table

log = logging.getLogger(__name__)


def ingest_listing_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest raw CSV records as typed listings, and quarantine invalid records with a rejection reason.

    Neither table is published unless the written rows plus skipped headers reconcile with the input
    row count. A rerun replaces both tables.
    """
    records_df = read_table(spark, source, "export_records")
    store = Store(spark, output)
    classified_df = csv_records.classify(records_df)
    typed_df = csv_records.parse_accepted_listings(classified_df)
    with store.publishing("typed_listings") as typed_path, store.publishing(
        "quarantine"
    ) as quarantine_path:
        accepted_count, quarantined_count, (header_count, total_count) = (
            run_concurrently(
                spark,
                [
                    partial(_write_and_count, typed_df, typed_path),
                    partial(
                        _write_and_count,
                        csv_records.quarantine(classified_df),
                        quarantine_path,
                    ),
                    records_df.selectExpr(
                        f"count_if({csv_records.IS_HEADER})", "count(*)"
                    ).first,
                ],
            )
        )
        summary = f"{accepted_count} accepted, {quarantined_count} quarantined and {header_count} headers of {total_count} records"
        if accepted_count + quarantined_count + header_count != total_count:
            raise RuntimeError(f"The records don't add up: {summary}.")
    log.info("Ingested %s", summary)
    return store.read("typed_listings")


def _write_and_count(frame: DataFrame, path: str) -> int:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path).count()


def load_export(
    spark: SparkSession,
    candidate_paths: Sequence[str],
    output: str | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Load the first CSV export found in `candidate_paths` into the `listings` table.

    `output` can then serve as the source folder for all other jobs. The row count and input size in MB are
    logged and written to `load_report`. A rerun replaces both tables. See `read_export` for `numbered`.
    """
    path, size_mb = find_export(spark, candidate_paths)
    store = Store(spark, output)
    listings_df = store.write("listings", read_export(spark, path, numbered))
    load_stats = (listings_df.count(), size_mb, path)
    log.info("Read %d rows, %.1f MB, from %s", *load_stats)
    report_schema = {"n_rows": "BIGINT", "megabytes": "DOUBLE", "path": "STRING"}
    store.write("load_report", constant_table(spark, [load_stats], report_schema))
    return listings_df


def load_support(
    spark: SparkSession, path: str, output: str | None = None, declared: bool = True
) -> DataFrame:
    """Load the secondary source's CSV files into the typed `support_listings` table. Invalid values become null.

    The row count, column count and share of rows with no area are logged and written to `support_card`.
    A rerun replaces both tables. See `read_support_export` for `declared`.
    """
    store = Store(spark, output)
    support_df = store.write(
        "support_listings", read_support_export(spark, path, declared)
    )
    log.info(
        "Read the second source: %s",
        store.write("support_card", summarise_second_source(support_df))
        .first()
        .asDict(),
    )
    return support_df
