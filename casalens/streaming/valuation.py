"""Streaming valuation: price alerts on the change feed, and scoring of sellers' price requests."""

from pyspark.sql import DataFrame

from casalens.cleaning.rules import filter_valid_listings
from casalens.functions.listing import IS_ACTIVE
from casalens.functions.sql import literal
from casalens.pricing.boosted import PREDICTION_COL, PriceModel
from casalens.pricing.features import TARGET
from casalens.pricing.flags import NEAR, flag_by_city_rate, with_flags
from casalens.pricing.requests import is_valid, suggest_prices
from casalens.schema import TABLE_SCHEMAS
from casalens.scope import HOME_SALES, Scope
from casalens.sources.incremental import IncrementalTable
from casalens.sources.store import Store
from casalens.streaming.sinks import append_deduplicated, for_each_batch, utc_day

_ALERT_SCHEMA = {
    "update_id": "BIGINT",
    "id": "STRING",
    PREDICTION_COL: "DOUBLE",
    "diferencia_pct": "DOUBLE",
    "estado_precio": "STRING",
}
_ANSWER_SCHEMA = {
    "request_id": "BIGINT",
    "asking_millions": "DOUBLE",
    PREDICTION_COL: "DOUBLE",
    "estado_precio": "STRING",
}


def raise_alerts(
    updates_df: DataFrame,
    city_rates_df: DataFrame,
    store: Store,
    scope: Scope = HOME_SALES,
) -> DataFrame:
    """Maintain `price_alerts`: valid, active listing updates priced far from their city's price per m2."""
    alerts_table = IncrementalTable(
        store, "price_alerts", _ALERT_SCHEMA, bucket=utc_day("changed_at")
    )

    def append_alerts(batch_df: DataFrame) -> None:
        flagged_df = flag_by_city_rate(
            batch_df.distinct(), city_rates_df, spread_by="update_id"
        )
        append_deduplicated(
            alerts_table,
            flagged_df.filter(f"estado_precio <> {literal(NEAR)}"),
            "update_id",
        )

    active_df = filter_valid_listings(updates_df, scope).filter(IS_ACTIVE)
    prices_df = active_df.selectExpr(
        "update_id",
        "changed_at",
        "id",
        "l3 AS ciudad",
        "area",
        f"price / 1e6 AS {TARGET}",
    )
    for_each_batch(prices_df, store, alerts_table.name, append_alerts)
    return alerts_table.read()


def answer_requests(
    requests_df: DataFrame, model: PriceModel, store: Store, scope: Scope = HOME_SALES
) -> DataFrame:
    """Write valid requests with their prediction and price flag to `price_answers`, and the rest to `invalid_requests`."""
    answers_table = IncrementalTable(
        store, "price_answers", _ANSWER_SCHEMA, bucket=utc_day("requested_at")
    )
    invalid_table = IncrementalTable(
        store,
        "invalid_requests",
        TABLE_SCHEMAS["price_requests"],
        bucket=utc_day("requested_at"),
    )

    def score_batch(batch_df: DataFrame) -> None:
        valid_df = batch_df.filter(is_valid(scope)).selectExpr(
            "*", "asking_price / 1e6 AS asking_millions"
        )
        append_deduplicated(
            answers_table,
            with_flags(suggest_prices(valid_df, model, scope), price="asking_millions"),
            "request_id",
        )
        append_deduplicated(
            invalid_table, batch_df.filter(f"NOT ({is_valid(scope)})"), "request_id"
        )

    for_each_batch(requests_df, store, answers_table.name, score_batch)
    return answers_table.read()
