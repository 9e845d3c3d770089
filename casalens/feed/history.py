"""Asking price history and price change metrics from the change feed."""

from pyspark.sql import DataFrame

from casalens.cleaning.rules import filter_valid_listings
from casalens.functions.listing import coalesce_unknown
from casalens.functions.sql import percent, records
from casalens.operators.medians import summarize_with_medians
from casalens.operators.ordering import add_bucket_offsets, with_range_buckets
from casalens.operators.reports import summarize
from casalens.scope import HOME_SALES, Scope
from casalens.sources.scratch import materialize


def build_price_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per id and run of same-price updates, in event-time order."""
    runs = _number_price_runs(updates)
    # Each run also emits its start time as the previous version's end time, which avoids a self-join.
    boundary_records = records(
        [
            {
                "version": "version",
                "quote": "quote",
                "since": "since",
                "until": "NULL",
                "size": "size",
            },
            {
                "version": "version - 1",
                "quote": "NULL",
                "since": "NULL",
                "until": "since",
                "size": "0L",
            },
        ]
    )
    periods = summarize(
        runs.selectExpr("id", f"inline({boundary_records})").filter("version > 0"),
        ["id", "version"],
        price="max(quote.price)",
        currency="max(quote.currency)",
        valid_from="min(since)",
        valid_to="min(until)",
        updates="sum(size)",
    )
    return periods.withColumn("version", periods["version"].cast("int"))


def _number_price_runs(updates: DataFrame) -> DataFrame:
    """Find same-price runs within each range bucket (`slab`) and assign a sequential `version` per id.

    A heavily updated id spans multiple buckets. A run that crosses a bucket boundary keeps the same version.
    """
    sort_columns = ("id", "changed_at", "update_id")
    bucketed = with_range_buckets(
        updates.select(*sort_columns, "price", "currency").distinct(), sort_columns
    )
    prices = bucketed.selectExpr(
        *sort_columns, "slab", "struct(price, currency) AS quote"
    )
    bucket_window = "OVER (PARTITION BY id, slab ORDER BY changed_at, update_id)"
    flagged = prices.selectExpr(
        "*", f"int(NOT quote <=> lag(quote) {bucket_window}) AS opens"
    )
    runs = summarize(
        flagged.selectExpr("*", f"sum(opens) {bucket_window} AS version"),
        ["id", "slab", "version", "quote"],
        since="min(changed_at)",
        size="count(*)",
    )
    bucket_boundaries = summarize(
        runs,
        ["id", "slab"],
        opening="min_by(quote, version)",
        closing="max_by(quote, version)",
        runs="count(*)",
    )
    id_window = "OVER (PARTITION BY id ORDER BY slab)"
    with_continuation = bucket_boundaries.selectExpr(
        "*", f"int(opening <=> lag(closing) {id_window}) AS continues"
    )
    offsets = with_continuation.selectExpr(
        "*", f"sum(runs - continues) {id_window} - runs AS carry"
    )
    return add_bucket_offsets(runs, offsets, ["id"], "version")


def price_changes_by_city(updates: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Count listings per city whose last valid price is below or above their first, and compute the median cut."""
    order_key = "struct(changed_at, update_id)"
    price_changes = summarize(
        filter_valid_listings(updates, scope),
        ["id"],
        ciudad=f"max_by({coalesce_unknown('l3')}, {order_key})",
        opening=f"min_by(price, {order_key})",
        closing=f"max_by(price, {order_key})",
    )
    return summarize_with_medians(
        materialize(price_changes.drop("id")),
        ["ciudad"],
        {
            "median_cut_pct": f"IF(closing < opening, {percent('opening - closing', 'opening')}, NULL)"
        },
        advertisements="count(*)",
        lowered="count_if(closing < opening)",
        raised="count_if(closing > opening)",
    )
