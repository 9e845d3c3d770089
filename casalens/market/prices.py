"""Prices per square metre by city, zone and month. Medians are exact except in the `approximate_*` functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casalens.functions.listing import is_known, month_of, coalesce_unknown
from casalens.functions.sql import literal, percent, records
from casalens.operators.medians import summarize_with_medians
from casalens.operators.reports import with_sketch_group, with_rank, summarize, tabulate

CAPITAL = "Bogotá D.C"

# Minimum sample size for reporting a city or zone median.
MIN_HOMES_PER_CITY = 100
MIN_HOMES_PER_ZONE = 30

# Maximum rank error of an approximate quantile, as a fraction of the rows. Tails need more precision than medians.
TAIL_RANK_ERROR = 1 / 4000
MEDIAN_RANK_ERROR = 1 / 500

_SKETCHED_ROWS = "coalesce(sum(size) FILTER (WHERE at = 0), 0)"


def _summarize_price_m2(
    homes: DataFrame, keys: Sequence[str], **medians: str
) -> DataFrame:
    """Aggregate by key: home count (`avisos`), median price in millions per m² (`m2`) and any extra `medians`."""
    # Divide after taking the median so that rounding errors don't break ties between equal medians.
    groups = summarize_with_medians(
        homes, keys, {"pesos": "precio_m2", **medians}, avisos="count(*)"
    )
    return groups.selectExpr(*keys, "avisos", "pesos / 1e6 AS m2", *medians)


def city_ranking(homes: DataFrame, floor: int = MIN_HOMES_PER_CITY) -> DataFrame:
    """Rank cities with at least `floor` homes by descending median price per m²."""
    cities = _summarize_price_m2(
        homes.filter(is_known("ciudad")), ["ciudad"], precio="precio_millones"
    )
    return with_rank(cities.filter(f"avisos >= {floor}"), "m2 DESC, ciudad")


def _summarize_zones(homes: DataFrame, floor: int) -> DataFrame:
    homes_with_zone = homes.filter(f"{is_known('ciudad')} AND {is_known('zona')}")
    return _summarize_price_m2(homes_with_zone, ["ciudad", "zona"]).filter(
        f"avisos >= {floor}"
    )


def zone_ranking(
    homes: DataFrame, city: str = CAPITAL, floor: int = MIN_HOMES_PER_ZONE
) -> DataFrame:
    """Rank the zones of `city` with at least `floor` homes by ascending median price per m²."""
    return with_rank(
        _summarize_zones(homes.filter(f"ciudad = {literal(city)}"), floor).drop(
            "ciudad"
        ),
        "m2, zona",
    )


def zone_spread(homes: DataFrame, floor: int = MIN_HOMES_PER_ZONE) -> DataFrame:
    """Return the most and least expensive zones of each city with two or more zones of at least `floor` homes."""
    spread = summarize(
        _summarize_zones(homes, floor),
        ["ciudad"],
        zones="count(*)",
        dearest_zone="min_by(zona, struct(-m2, zona))",
        dearest_m2="max(m2)",
        cheapest_zone="min_by(zona, struct(m2, zona))",
        cheapest_m2="min(m2)",
        ratio="try_divide(max(m2), min(m2))",
    )
    return spread.filter("zones >= 2")


def monthly_trend(homes: DataFrame) -> DataFrame:
    """Compute each city's monthly median price per m², indexed against the previous calendar month."""
    dated = homes.filter(f"{is_known('ciudad')} AND start_date IS NOT NULL")
    monthly = _summarize_price_m2(
        dated.selectExpr("*", "trunc(start_date, 'month') AS first_day"),
        ["ciudad", "first_day"],
    )
    lag_expr = (
        "lag(struct(first_day, m2)) OVER (PARTITION BY ciudad ORDER BY first_day)"
    )
    return monthly.selectExpr("*", f"{lag_expr} AS previous").selectExpr(
        "ciudad",
        f"{month_of('first_day')} AS month",
        "avisos",
        "m2",
        f"IF(add_months(previous.first_day, 1) = first_day, {percent('m2', 'previous.m2')}, NULL) AS price_index",
    )


def supply_rollup(homes: DataFrame) -> DataFrame:
    """Roll up supply and prices nationally, then by city, property type and month; `*` denotes all values."""
    dimensions = {"ciudad": "ciudad", "tipo": "property_type", "mes": "month"}
    levels = records(
        {
            "level": str(level),
            **{
                name: column if i < level else "'*'"
                for i, (name, column) in enumerate(dimensions.items())
            },
        }
        for level in range(len(dimensions) + 1)
    )
    homes_with_month = homes.selectExpr(
        "*", f"{coalesce_unknown(month_of('start_date'))} AS month"
    )
    return summarize_with_medians(
        homes_with_month.selectExpr(
            f"inline({levels})", "esta_activo", "precio_millones", "precio_m2"
        ),
        ["level", *dimensions],
        {"median_m2": "precio_m2 / 1e6"},
        homes="count(*)",
        active="count_if(esta_activo)",
        mean_price="avg(precio_millones)",
    )


def _weighted_points(
    df: DataFrame, keys: Sequence[str], value_expr: str, rank_error: float
) -> DataFrame:
    """Approximate each key's distribution with evenly spaced quantiles (`point`, indexed by `at`) per sketch group.

    Each point is weighted by its group's `size`. The `rank_error` budget is split equally between the sketch and
    the quantile spacing.
    """
    n_points = round(1 / rank_error)
    fractions = f"CAST(split('{','.join(str((i + 0.5) / n_points) for i in range(n_points))}', ',') AS ARRAY<DOUBLE>)"
    quantiles_expr = f"percentile_approx(value, {fractions}, {2 * n_points})"
    values = with_sketch_group(df.selectExpr(*keys, f"{value_expr} AS value"))
    sketches = summarize(
        values, [*keys, "sketch_group"], size="count(*)", points=quantiles_expr
    )
    return sketches.selectExpr(*keys, "size", "posexplode(points) AS (at, point)")


def approximate_percentiles(
    valid_listings: DataFrame, percentiles: Sequence[int] = (1, 50, 99)
) -> DataFrame:
    """Estimate percentiles of the price per m² in `valid_listings`, using sketches merged in two stages."""
    estimates = f"percentile(point, array({', '.join(literal(percentile / 100) for percentile in percentiles)}), size)"
    return tabulate(
        _weighted_points(valid_listings, [], "price / area", TAIL_RANK_ERROR),
        (
            {
                "percentile": str(percentile),
                "n_rows": _SKETCHED_ROWS,
                "value": f"{estimates}[{i}]",
            }
            for i, percentile in enumerate(percentiles)
        ),
    )


def approximate_city_medians(valid_listings: DataFrame) -> DataFrame:
    """Estimate each known city's median price per m² in `valid_listings`, using sketches merged in two stages."""
    listings_with_city = valid_listings.filter(is_known("l3")).withColumnRenamed(
        "l3", "ciudad"
    )
    points = _weighted_points(
        listings_with_city, ["ciudad"], "price / area / 1e6", MEDIAN_RANK_ERROR
    )
    return summarize(
        points, ["ciudad"], avisos=_SKETCHED_ROWS, m2="percentile(point, 0.5, size)"
    )
