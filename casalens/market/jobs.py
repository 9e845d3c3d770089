"""Market jobs. Each reads its tables from the `source` directory and writes any output tables to `output`."""

from pyspark.sql import DataFrame, SparkSession

from casalens.cleaning.homes import read_homes
from casalens.cleaning.rules import filter_valid_listings
from casalens.market import correlations, prices, rotation
from casalens.market.exploration import (
    EXPLORED_COLUMNS,
    summarize_findings,
    store_market_tables,
)
from casalens.sources.store import Store
from casalens.sources.tables import read_listings, read_table


def market_findings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the city, zone, correlation and time-on-market tables, and return their key metrics."""
    support = read_table(spark, source, "support_listings")
    store = Store(spark, output)
    tables = store_market_tables(store, read_homes(spark, source, *EXPLORED_COLUMNS))
    tables["support_correlation"] = store.write(
        "support_correlation", correlations.correlate_support_area_price(support)
    )
    return summarize_findings(tables)


def city_price_m2(spark: SparkSession, source: str) -> DataFrame:
    """Rank the cities by median price per m², which makes homes of different sizes comparable."""
    return prices.city_ranking(read_homes(spark, source, "ciudad", "precio_millones"))


def zone_price_m2(spark: SparkSession, source: str) -> DataFrame:
    """Rank the capital's zones by median price per m², to show price variation within the city."""
    return prices.zone_ranking(read_homes(spark, source, "ciudad", "zona"))


def zone_spread_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Compare each city's most and least expensive zones, to show where pricing by zone matters."""
    return prices.zone_spread(read_homes(spark, source, "ciudad", "zona"))


def monthly_price_trend(spark: SparkSession, source: str) -> DataFrame:
    """Track each city's median price per m² by month of publication, with a month-on-month index."""
    return prices.monthly_trend(read_homes(spark, source, "ciudad", "start_date"))


def dashboard_rollup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write supply and prices at four rollup levels, because a dashboard cannot re-aggregate medians."""
    columns = (
        "ciudad",
        "property_type",
        "start_date",
        "esta_activo",
        "precio_millones",
    )
    rollup = prices.supply_rollup(read_homes(spark, source, *columns))
    return Store(spark, output).write("dashboard_rollup", rollup)


def approx_tail_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the tail percentiles and median of the price per m² in one scan, skipping deduplication."""
    return prices.approximate_percentiles(
        filter_valid_listings(read_listings(spark, source))
    )


def approx_city_price_m2(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each city's median price per m² in one scan, to profile an export before cleaning."""
    return prices.approximate_city_medians(
        filter_valid_listings(read_listings(spark, source))
    )


def price_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate area, bedrooms and bathrooms with price, to evaluate them as predictors."""
    return correlations.correlate_with_price(
        read_homes(spark, source, *correlations.SIZE_FEATURES, "precio_millones")
    )


def support_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate area and price in the secondary source, to rule out bias from missing data in the primary one."""
    return correlations.correlate_support_area_price(
        read_table(spark, source, "support_listings")
    )


def scatter_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return a deterministic sample of 4,000 homes, small enough to plot price against area."""
    columns = ("id", "row_no", "ciudad", "area", "precio_millones")
    return correlations.scatter_points(read_homes(spark, source, *columns))


def rotation_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Rank the cities by median days on market, to identify slow markets."""
    return rotation.city_rotation(
        read_homes(spark, source, "ciudad", *rotation.DURATION)
    )


def active_share(spark: SparkSession, source: str) -> DataFrame:
    """Count the active listings, whose exclusion biases the time-on-market metrics downwards."""
    return rotation.listing_status(read_homes(spark, source, *rotation.DURATION))


def time_on_market_curve(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each city's share of homes still listed by day, treating active listings as right-censored."""
    columns = ("ciudad", "start_date", "end_date", *rotation.DURATION)
    return rotation.survival_curve(read_homes(spark, source, *columns))
