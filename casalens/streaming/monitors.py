"""Incremental aggregates over the change feed: daily data quality and current housing supply."""

from pyspark.sql import DataFrame

from casalens.cleaning.rules import passes_rules, nullify_inconsistent_values
from casalens.feed.merge import VERSION, get_latest_updates
from casalens.functions.listing import (
    COVERED_OVER_TOTAL,
    HAS_AREA,
    IS_ACTIVE,
    coalesce_unknown,
)
from casalens.operators.reports import constant_table, summarize
from casalens.scope import HOME_SALES, Scope
from casalens.sources import files
from casalens.sources.incremental import IncrementalTable
from casalens.sources.scratch import materialize
from casalens.sources.store import Store
from casalens.streaming.sinks import append_deduplicated, for_each_batch, utc_day

_DAY = utc_day("changed_at")

# Prices per m2 are decimals, so that adding one to a total and later subtracting it causes no rounding error.
_RATE_TYPE = "DECIMAL(28, 18)"
_SUPPLY_TABLE = "current_supply"
_TOTALS_SCHEMA = {
    "ciudad": "STRING",
    "on_offer": "BIGINT",
    "total_m2": "DECIMAL(38, 18)",
    "mean_m2": "DOUBLE",
}


def track_daily_quality(
    updates_df: DataFrame, store: Store, scope: Scope = HOME_SALES
) -> DataFrame:
    """Maintain `daily_quality`: counts of updates and data quality violations per event date."""
    violation_conditions = {
        "late": f"datediff(export_date, {_DAY}) > 1",
        "no_area": f"NOT {HAS_AREA}",
        "bad_price": f"{scope.is_sale} AND {scope.price.holds('price')} IS NOT TRUE",
        "monthly_sales": scope.is_monthly_sale,
        "covered_over_total": COVERED_OVER_TOTAL,
    }
    flagged_df = updates_df.selectExpr(
        "update_id",
        f"{_DAY} AS day",
        *(
            f"{condition} AS is_{name}"
            for name, condition in violation_conditions.items()
        ),
    )
    count_exprs = {
        "updates": "count(*)",
        **{name: f"count_if(is_{name})" for name in violation_conditions},
    }
    update_log = IncrementalTable(
        store, "update_log", dict(flagged_df.dtypes), bucket="day"
    )
    daily_schema = {"day": "DATE", **dict.fromkeys(count_exprs, "BIGINT")}
    daily_table = IncrementalTable(
        store, "daily_quality", daily_schema, bucket="year(day)", keys=["day"]
    )

    def recompute_daily_counts(batch_df: DataFrame) -> None:
        deduplicated_df = append_deduplicated(update_log, batch_df, "update_id")
        daily_table.commit(
            summarize(update_log.beside(deduplicated_df), ["day"], **count_exprs)
        )

    for_each_batch(flagged_df, store, daily_table.name, recompute_daily_counts)
    return daily_table.read()


def track_supply(
    updates_df: DataFrame, store: Store, scope: Scope = HOME_SALES
) -> DataFrame:
    """Maintain the latest state per id in `offer_log`, and active listing totals per city in `current_supply`.

    Each micro-batch subtracts the superseded states from the city totals and adds the new ones.
    """
    states_df = nullify_inconsistent_values(updates_df, scope).selectExpr(
        "id",
        "changed_at",
        "update_id",
        f"{coalesce_unknown('l3')} AS ciudad",
        f"IF({passes_rules(scope)} AND {IS_ACTIVE}, CAST(price / area / 1e6 AS {_RATE_TYPE}), NULL) AS offered_m2",
    )
    offer_log = IncrementalTable(
        store, "offer_log", dict(states_df.dtypes), bucket=["id"], keys=["id"]
    )
    store.read_or_write(
        _SUPPLY_TABLE, lambda: constant_table(store.spark, [], _TOTALS_SCHEMA)
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        latest_df = materialize(get_latest_updates(batch_df))
        existing_df = offer_log.beside(latest_df).selectExpr(
            "id", f"{VERSION} AS held_version", "struct(*) AS held"
        )
        changes_df = materialize(
            latest_df.join(existing_df, "id", "left").filter(
                f"held IS NULL OR {VERSION} > held_version"
            )
        )
        if not changes_df.isEmpty():
            _update_totals(store, changes_df, offer_log.manifest.commits + 1)
            offer_log.commit(changes_df)

    for_each_batch(states_df, store, offer_log.name, upsert_batch)
    return store.read(_SUPPLY_TABLE).drop("total_m2")


def _update_totals(store: Store, changes_df: DataFrame, next_commit: int) -> None:
    """Publish the totals as of `next_commit` of `offer_log`, unless an interrupted batch already published them."""
    marker_file = f"_AS_OF_{next_commit}"
    if files.exists(store.spark, f"{store.require(_SUPPLY_TABLE)}/{marker_file}"):
        return
    deltas_df = changes_df.selectExpr(
        "stack(2, ciudad, 1, offered_m2, held.ciudad, -1, -held.offered_m2)"
    )
    combined_df = (
        store.read(_SUPPLY_TABLE)
        .drop("mean_m2")
        .union(deltas_df)
        .filter("total_m2 IS NOT NULL")
    )
    totals_df = summarize(
        combined_df, ["ciudad"], on_offer="sum(on_offer)", total_m2="sum(total_m2)"
    ).filter("on_offer > 0")
    with store.publishing(_SUPPLY_TABLE) as path:
        totals_df.selectExpr(
            "*", "double(total_m2) / on_offer AS mean_m2"
        ).write.parquet(path)
        files.write_text(store.spark, f"{path}/{marker_file}", "")
