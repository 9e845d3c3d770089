"""Change feed jobs. Inputs are read from the `source` directory, and any output tables are written to `output`."""

from pyspark.sql import DataFrame, SparkSession

from casalens.cleaning.homes import clean
from casalens.feed.drift import drift_by_feature
from casalens.feed.history import price_changes_by_city, build_price_history
from casalens.feed.merge import STORED_LISTING_SCHEMA, build_initial_state, merge
from casalens.feed.refresh import detect_changes, refresh_homes
from casalens.session import run_concurrently
from casalens.sources.incremental import IncrementalTable
from casalens.sources.store import Store
from casalens.sources.tables import read_listings, read_table


def upsert_listings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into the listings table, initializing it from the export on the first run.

    The merge is idempotent and ignores stale updates. Readers see the previous snapshot until
    the merge commits. Only changed rows are written.
    """
    updates = read_table(spark, source, "listing_updates")
    table = IncrementalTable(
        Store(spark, output),
        "current_listings",
        STORED_LISTING_SCHEMA,
        bucket=["id"],
        keys=["id"],
    )
    if not table.manifest.commits:
        table.commit(build_initial_state(read_listings(spark, source)))
    merge(table, updates)
    return table.read().drop("changed_at")


def refresh_clean_listings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refresh the cleaned table from the change feed and record which homes were added, removed or changed.

    Deduplication and outlier bounds are recomputed, so homes without an update may also be added or removed.
    """
    listings = read_listings(spark, source)
    updates = read_table(spark, source, "listing_updates")
    store = Store(spark, output)
    old_homes, new_homes = run_concurrently(
        spark, [lambda: clean(listings).homes, lambda: refresh_homes(listings, updates)]
    )
    store.read_or_write("clean_listings", lambda: old_homes)
    return store.write_all(
        clean_listings=lambda: new_homes,
        home_changes=lambda: detect_changes(old_homes, new_homes),
    )["home_changes"]


def price_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each listing's price history with validity intervals for point-in-time lookups."""
    periods = build_price_history(read_table(spark, source, "listing_updates"))
    return Store(spark, output).write("price_history", periods)


def price_cuts_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Measure price cut frequency and size by city, as a proxy for the gap between asking and sale prices."""
    return price_changes_by_city(read_table(spark, source, "listing_updates"))


def feed_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure feature drift between the export and the change feed to detect when the study is stale."""
    return drift_by_feature(
        read_listings(spark, source), read_table(spark, source, "listing_updates")
    )
