"""Streaming jobs.

Each job reads the files added to the `source` directory since its last run with the same `output`,
updates its output tables, and returns the cumulative result. The result is independent of batch size,
arrival order and restarts, and late-arriving rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from casalens.cleaning.homes import read_homes
from casalens.functions.listing import is_known
from casalens.operators.reports import summarize
from casalens.pricing import flags, requests
from casalens.pricing.boosted import Boosting
from casalens.pricing.features import PHYSICAL_FEATURES, TARGET
from casalens.sources.csv_records import (
    ACCEPTED,
    HEADER,
    QUARANTINED,
    classify,
    parse_records,
)
from casalens.sources.store import Store
from casalens.sources.tables import read_listings, stream_table
from casalens.streaming.monitors import track_daily_quality, track_supply
from casalens.streaming.republications import track_republications
from casalens.streaming.sinks import append_all
from casalens.streaming.valuation import answer_requests, raise_alerts


def stream_ingest_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse incoming CSV records into typed columns, and count accepted and quarantined records per file.

    Parsed and quarantined records go to the `status=accepted` and `status=quarantined` partitions
    of `landed_records`. Both are committed together, and the counts are computed from the stored rows.
    """
    parsed_df = parse_records(
        classify(stream_table(spark, source, "export_records")),
        [
            "record_no",
            "file_name",
            "status",
            "reason",
            f"IF(status = '{QUARANTINED}', record, NULL) AS record",
        ],
        record=f"IF(status = '{ACCEPTED}', record, NULL)",
    )
    store = Store(spark, output)
    file_counts_df = summarize(
        append_all(parsed_df, store, "landed_records", partition_by=["status"]),
        ["file_name"],
        records="count(*)",
        headers=f"count_if(status = '{HEADER}')",
        quarantined=f"count_if(status = '{QUARANTINED}')",
        accepted=f"count_if(status = '{ACCEPTED}')",
    )
    return store.write("file_accounts", file_counts_df)


def stream_quality_daily(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain daily data quality counts for the change feed; late updates count towards their event date."""
    return track_daily_quality(
        stream_table(spark, source, "listing_updates"), Store(spark, output)
    )


def stream_current_supply(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain each listing's latest state, and each city's active listing count and mean price per m2."""
    return track_supply(
        stream_table(spark, source, "listing_updates"), Store(spark, output)
    )


def stream_republications(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Detect updates that republish a known property under another id, so it isn't counted as new supply."""
    updates_df = stream_table(spark, source, "listing_updates")
    store = Store(spark, output)
    return track_republications(updates_df, lambda: read_listings(spark, source), store)


def stream_price_alerts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append one alert per update whose price per m2 deviates from its city's median by more than 15%.

    The first run persists the city medians, so that all alerts use the same baseline.
    """
    updates_df = stream_table(spark, source, "listing_updates")
    store = Store(spark, output)
    city_rates_df = store.read_or_write(
        "city_rates",
        lambda: flags.city_rates(
            read_homes(spark, source, "ciudad").filter(is_known("ciudad"))
        ),
    )
    return raise_alerts(updates_df, city_rates_df, store)


def stream_score_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Score each request once with the stored model, and compare the asking price with the prediction.

    A model is trained only if `output` has none. Invalid requests are quarantined in a separate table.
    """
    requests_df = stream_table(spark, source, "price_requests")
    store = Store(spark, output)
    if not store.current(requests.MODEL_NAME):
        requests.publish_model(
            store,
            read_homes(spark, source, "ciudad", *PHYSICAL_FEATURES, TARGET),
            boosting,
        )
    return answer_requests(requests_df, requests.load_model(store), store)
