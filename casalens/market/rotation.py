"""Time-on-market metrics. A closed listing does not necessarily indicate a sale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casalens.functions.listing import is_known
from casalens.functions.sql import percent
from casalens.market.prices import MIN_HOMES_PER_CITY
from casalens.operators.medians import summarize_with_medians
from casalens.operators.reports import with_rank, summarize

SLOW_DAYS = 180

# Columns holding a listing's active status and days on market.
DURATION = ("esta_activo", "dias_publicado")

IS_CLOSED = "(NOT esta_activo AND dias_publicado >= 0)"


def summarize_time_on_market(
    homes: DataFrame, key: str, slow_days: int = SLOW_DAYS
) -> DataFrame:
    """Aggregate closed listings by `key`.

    Returns their count (`cerrados`), median days on market (`dias`) and percentage exceeding `slow_days` (`lentos`).
    """
    groups = summarize_with_medians(
        homes.filter(IS_CLOSED),
        [key],
        {"dias": "dias_publicado"},
        cerrados="count(*)",
        lentos=percent(f"count_if(dias_publicado > {slow_days})"),
    )
    return groups.select(key, "cerrados", "dias", "lentos")


def city_rotation(homes: DataFrame, floor: int = MIN_HOMES_PER_CITY) -> DataFrame:
    """Rank cities with at least `floor` closed listings by descending median days on market."""
    cities = summarize_time_on_market(homes.filter(is_known("ciudad")), "ciudad")
    return with_rank(cities.filter(f"cerrados >= {floor}"), "dias DESC, ciudad")


def listing_status(homes: DataFrame) -> DataFrame:
    """Return one row of listing counts by status: active, closed, and closed with an unknown duration."""
    return summarize(
        homes,
        homes="count(*)",
        active="count_if(esta_activo)",
        closed=f"count_if({IS_CLOSED})",
        undated=f"count(*) - count_if(esta_activo) - count_if({IS_CLOSED})",
        active_pct=percent("count_if(esta_activo)"),
    )


def survival_curve(homes: DataFrame, key: str = "ciudad") -> DataFrame:
    """Compute the Kaplan-Meier share of homes still listed, per `key` and day on which a listing closed.

    Active listings are right-censored at the last date in the data. Homes are pre-aggregated by day,
    so each window partition holds one row per day regardless of group size.
    """
    censor_date = homes.selectExpr("max(greatest(start_date, end_date))").scalar()
    observed = homes.filter(f"{IS_CLOSED} OR (esta_activo AND start_date IS NOT NULL)")
    durations = observed.withColumn("cut_off", censor_date).selectExpr(
        key,
        "esta_activo",
        "IF(esta_activo, datediff(cut_off, start_date), dias_publicado) AS days",
    )
    daily_counts = summarize(
        durations, [key, "days"], leaving="count(*)", closed="count_if(NOT esta_activo)"
    )
    events = daily_counts.selectExpr(
        key,
        "days",
        f"sum(leaving) OVER (PARTITION BY {key} ORDER BY days DESC) AS at_risk",
        "closed",
    ).filter("closed > 0")
    cumulative_window = Window.partitionBy(key).orderBy("days")
    return events.withColumn(
        "still_listed",
        F.product(F.expr("1 - closed / at_risk")).over(cumulative_window),
    )
