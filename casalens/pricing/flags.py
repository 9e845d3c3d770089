"""Flags for asking prices that are far from an estimate. A flag calls for review; it does not prove mispricing."""

from pyspark.sql import DataFrame

from casalens.functions.sql import literal, percent
from casalens.market.rotation import summarize_time_on_market
from casalens.operators.joins import lookup_join
from casalens.operators.medians import summarize_with_medians
from casalens.operators.reports import with_rank, tabulate
from casalens.pricing.boosted import PREDICTION_COL, Boosting, estimate_out_of_fold
from casalens.pricing.features import TARGET, prepare_features
from casalens.pricing.splits import with_folds

# The three labels of `estado_precio`.
BELOW = "Por debajo del valor estimado"
NEAR = "Cerca del valor estimado"
ABOVE = "Por encima del valor estimado"

THRESHOLD_PCT = 15

# Overpriced homes count as slower only if their median time on market exceeds that of NEAR homes by more than this.
MARGIN_DAYS = 5


def with_flags(
    scored: DataFrame,
    price: str = TARGET,
    threshold_pct: float = THRESHOLD_PCT,
    decimals: int | None = None,
) -> DataFrame:
    """Add `diferencia_pct`, the percentage deviation of `price` from the estimate, and its label `estado_precio`."""
    deviation_expr = percent(f"{price} - {PREDICTION_COL}", PREDICTION_COL)
    if decimals is not None:
        deviation_expr = f"round({deviation_expr}, {decimals})"
    label_expr = f"""CASE
        WHEN diferencia_pct < {-threshold_pct} THEN {literal(BELOW)}
        WHEN diferencia_pct > {threshold_pct} THEN {literal(ABOVE)}
        WHEN {price} IS NOT NULL THEN {literal(NEAR)} END"""
    with_deviation = scored.selectExpr("*", f"{deviation_expr} AS diferencia_pct")
    return with_deviation.selectExpr("*", f"{label_expr} AS estado_precio")


def flag_by_model(homes: DataFrame, boosting: Boosting = Boosting()) -> DataFrame:
    """Flag every home against its out-of-fold prediction from the boosted model."""
    prepared, features = prepare_features(homes)
    return with_flags(estimate_out_of_fold(with_folds(prepared), features, boosting))


def city_rates(homes: DataFrame) -> DataFrame:
    """Compute each city's median price per square meter as `city_rate`."""
    return summarize_with_medians(homes, ["ciudad"], {"city_rate": "precio_m2"})


def flag_by_city_rate(
    listings: DataFrame, rates: DataFrame, spread_by: str = "id"
) -> DataFrame:
    """Flag listings against area times city rate, dropping cities missing from the materialized `rates`.

    Prices in whole millions often fall exactly on the threshold, so the deviation is rounded before comparison.
    """
    joined = lookup_join(listings, rates, ["ciudad"], spread_by)
    return with_flags(
        joined.selectExpr("*", f"area * city_rate / 1e6 AS {PREDICTION_COL}"),
        decimals=6,
    )


def count_by_label(flagged: DataFrame) -> DataFrame:
    """Return the count and percentage of homes for each of the three labels."""
    count_exprs = {
        label: f"count_if(estado_precio = {literal(label)})"
        for label in (BELOW, NEAR, ABOVE)
    }
    rows = (
        {
            "estado_precio": literal(label),
            "avisos": count_expr,
            "total": "count(*)",
            "pct": percent(count_expr),
        }
        for label, count_expr in count_exprs.items()
    )
    return tabulate(flagged, rows)


def get_most_underpriced(flagged: DataFrame, limit: int = 5) -> DataFrame:
    """Return the `limit` underpriced homes with the lowest price relative to their estimate."""
    underpriced = (
        flagged.filter(f"estado_precio = {literal(BELOW)}")
        .orderBy("diferencia_pct", "row_no")
        .limit(limit)
    )
    output_cols = (
        "position",
        "id",
        "ciudad",
        "zona",
        "area",
        "bedrooms",
        TARGET,
        PREDICTION_COL,
        "diferencia_pct",
    )
    return with_rank(underpriced, "diferencia_pct, row_no").select(*output_cols)


def time_on_market_by_label(
    flagged: DataFrame, margin_days: float = MARGIN_DAYS
) -> DataFrame:
    """Summarize time on market of closed listings by label, and report whether overpriced ones took longer."""

    def median_days_sql(label: str) -> str:
        return f"max(IF(estado_precio = {literal(label)}, dias, NULL)) OVER ()"

    return summarize_time_on_market(flagged, "estado_precio").selectExpr(
        "estado_precio",
        "cerrados AS avisos",
        "sum(cerrados) OVER () AS total_closed",
        "dias AS dias_mediana",
        "lentos AS pct_mas_180",
        f"{median_days_sql(ABOVE)} - {median_days_sql(NEAR)} > {margin_days} AS overpriced_slower",
    )
