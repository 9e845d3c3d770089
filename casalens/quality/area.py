"""Coverage, bias and recovery of missing area values, the main reason listings are excluded from the study."""

from pyspark.sql import DataFrame

from casalens.functions.listing import AREA, HAS_AREA, coalesce_unknown
from casalens.functions.sql import percent
from casalens.functions.text import MENTIONS_AREA, TEXT_AREA
from casalens.operators.medians import summarize_with_medians
from casalens.operators.reports import summarize
from casalens.scope import HOME_SALES, Scope
from casalens.sources.scratch import materialize


def coverage_count_exprs(scope: Scope = HOME_SALES) -> dict[str, str]:
    """Return aggregate expressions counting raw home sales whose area is present, missing or recoverable from text."""
    total_expr = f"count_if({scope.is_home_sale})"
    is_missing_area = f"{scope.is_home_sale} AND NOT {HAS_AREA}"
    return {
        "universe": total_expr,
        "with_area": f"count_if({scope.is_home_sale} AND {HAS_AREA})",
        "without_area": f"count_if({is_missing_area})",
        "without_area_pct": percent(f"count_if({is_missing_area})", total_expr),
        "recoverable": f"count_if({is_missing_area} AND {MENTIONS_AREA})",
    }


def coverage(listings: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Return a single row with the metrics from `coverage_count_exprs`."""
    return summarize(listings.filter(scope.is_home_sale), **coverage_count_exprs(scope))


def coverage_by_city(listings: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Return the count and median price per city of plausibly priced home sales with and without an area."""
    valid_price_df = listings.filter(
        f"{scope.is_home_sale} AND {scope.in_currency} AND NOT {scope.priced_as_rental} "
        f"AND {scope.price.holds('price')}"
    )
    stats_df = summarize_with_medians(
        materialize(
            valid_price_df.selectExpr(
                f"{coalesce_unknown('l3')} AS ciudad",
                f"{HAS_AREA} AS has_area",
                "price",
            )
        ),
        ["ciudad", "has_area"],
        {"millions": "price / 1e6"},
        size="count(*)",
    )
    return summarize(
        stats_df,
        ["ciudad"],
        with_area="sum(IF(has_area, size, 0))",
        without_area="sum(IF(has_area, 0, size))",
        median_with="max(millions) FILTER (WHERE has_area)",
        median_without="max(millions) FILTER (WHERE NOT has_area)",
    )


def recover_areas(listings: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Extract the area from free text for home sales with no value in their area columns."""
    missing_area_df = listings.filter(f"{scope.is_home_sale} AND NOT {HAS_AREA}")
    # Use a generator to block predicate pushdown, which would parse the text for both the filter and the projection.
    extracted_df = missing_area_df.selectExpr(
        "row_no", "id", f"explode(array({TEXT_AREA})) AS text_area"
    )
    return extracted_df.filter("text_area IS NOT NULL").selectExpr(
        "*", f"{scope.area.holds('text_area')} AS plausible"
    )


def recovery_accuracy(
    listings: DataFrame, scope: Scope = HOME_SALES, tolerance: float = 1
) -> DataFrame:
    """Measure how often and how closely the area extracted from text matches the known area, per property type."""
    known_area_df = listings.filter(
        f"{scope.is_home_sale} AND {scope.area.holds(AREA)}"
    )
    errors_df = materialize(
        known_area_df.selectExpr("property_type", f"abs({TEXT_AREA} - {AREA}) AS error")
    )
    return summarize_with_medians(
        errors_df,
        ["property_type"],
        {"median_error": "error"},
        n_listings="count(*)",
        with_mention="count(error)",
        agreeing=f"count_if(error < {tolerance})",
    )
