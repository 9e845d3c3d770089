"""Exploratory analysis stage: write the market tables and summarize their key findings."""

from functools import reduce

from pyspark.sql import DataFrame

from casalens.market import correlations, prices, rotation
from casalens.sources.store import Store

EXPLORED_COLUMNS = (
    "ciudad",
    "zona",
    "precio_millones",
    *correlations.SIZE_FEATURES,
    *rotation.DURATION,
)


def store_market_tables(
    store: Store, homes: DataFrame, city: str = prices.CAPITAL
) -> dict[str, DataFrame]:
    """Write the city ranking, the zone ranking for `city`, the correlations and the time-on-market metrics."""
    return store.write_all(
        city_prices=lambda: prices.city_ranking(homes),
        zone_prices=lambda: prices.zone_ranking(homes, city),
        price_correlations=lambda: correlations.correlate_with_price(homes),
        city_rotation=lambda: rotation.city_rotation(homes),
        listing_status=lambda: rotation.listing_status(homes),
    )


def summarize_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the key metrics from the market tables and `support_correlation`, one row per finding."""

    def select_top_row(
        table_name: str, subject_col: str, value_col: str, descending: bool
    ) -> DataFrame:
        projected = tables[table_name].selectExpr(
            f"{subject_col} AS subject", f"{value_col} AS value"
        )
        return projected.orderBy(
            ["value", "subject"], ascending=[not descending, True]
        ).limit(1)

    def select_metric(df: DataFrame, value_col: str) -> DataFrame:
        return df.selectExpr("string(NULL) AS subject", f"{value_col} AS value")

    findings = {
        "dearest_city": select_top_row("city_prices", "ciudad", "m2", descending=True),
        "dearest_zone": select_top_row("zone_prices", "zona", "m2", descending=True),
        "cheapest_zone": select_top_row("zone_prices", "zona", "m2", descending=False),
        "slowest_city": select_top_row(
            "city_rotation", "ciudad", "dias", descending=True
        ),
        "active_pct": select_metric(tables["listing_status"], "active_pct"),
        "area_correlation": select_metric(
            tables["price_correlations"].filter("feature = 'area'"), "correlation"
        ),
        "support_correlation": select_metric(
            tables["support_correlation"], "correlation"
        ),
    }
    finding_dfs = (
        df.selectExpr(f"'{finding}' AS finding", "*")
        for finding, df in findings.items()
    )
    return reduce(DataFrame.unionByName, finding_dfs)
