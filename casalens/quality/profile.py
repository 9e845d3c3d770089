"""Column profiling for the raw export. Each profile is aggregated in a single scan."""

from pyspark.sql import DataFrame

from casalens.functions.listing import (
    HAS_AREA,
    month_of,
    coalesce_unknown,
    parse_strict_date,
)
from casalens.functions.sql import literal, percent
from casalens.operators.reports import with_sketch_group, with_rank, summarize, tabulate
from casalens.schema import EXPORT_SCHEMA
from casalens.scope import HOME_SALES, Scope

# 2**14 registers give a standard error below 1%, in at most 16 kB per column.
SKETCH_BITS = 14

PUBLISHED_DATE_EXPR = f"{parse_strict_date('start_date')} AS published"


def missing(column: str) -> str:
    """Return a SQL expression that counts the nulls in `column`."""
    return f"count(*) - count({column})"


def export_summary_exprs(size_mb: float) -> dict[str, str]:
    """Return aggregates for the export's size and date range. They require the `PUBLISHED_DATE_EXPR` column."""
    return {
        "n_rows": "count(*)",
        "n_columns": str(len(EXPORT_SCHEMA)),
        "first_date": "min(published)",
        "last_date": "max(published)",
        "invalid_dates": missing("published"),
        "megabytes": literal(float(size_mb)),
    }


def summarise_export(listings: DataFrame, size_mb: float) -> DataFrame:
    """Return a single row with the export's size and its range of valid publication dates."""
    return summarize(
        listings.selectExpr(PUBLISHED_DATE_EXPR), **export_summary_exprs(size_mb)
    )


def summarise_second_source(support_listings: DataFrame) -> DataFrame:
    """Return a single row with the second source's size and its null percentages for area and stratum."""
    return summarize(
        support_listings,
        n_rows="count(*)",
        n_columns=str(len(support_listings.columns)),
        area_missing_pct=percent(missing("area")),
        stratum_missing_pct=percent(missing("stratum")),
    )


def _count_missing_values(listings: DataFrame) -> DataFrame:
    return tabulate(
        listings,
        (
            {
                "column_name": literal(column),
                "data_type": literal("text" if data_type == "STRING" else "number"),
                "missing": missing(column),
                "missing_pct": percent(missing(column)),
            }
            for column, data_type in EXPORT_SCHEMA.items()
        ),
    )


def grade_missing_values(
    listings: DataFrame, medium_pct: float = 20, high_pct: float = 90
) -> DataFrame:
    """Return one row per export column, ranked by null count, with a severity based on its null percentage."""
    severity_expr = (
        f"CASE WHEN missing_pct >= {high_pct} THEN 'high' "
        f"WHEN missing_pct >= {medium_pct} THEN 'medium' ELSE 'low' END"
    )
    graded_df = _count_missing_values(listings).selectExpr(
        "column_name", "missing", "missing_pct", f"{severity_expr} AS severity"
    )
    return with_rank(graded_df, "missing DESC, column_name")


def build_column_catalog(listings: DataFrame, roles: DataFrame) -> DataFrame:
    """Return the type, null percentage and role of every column in the export or the data dictionary `roles`."""
    return (
        _count_missing_values(listings)
        .drop("missing")
        .join(roles.select("column_name", "role"), "column_name", "full")
    )


def measure_redundancy(listings: DataFrame) -> DataFrame:
    """Return a single row of metrics that identify redundant columns."""
    counts_df = summarize(
        listings,
        ["ad_type", "price_period"],
        size="count(*)",
        copied="count_if(created_on = start_date)",
        no_l5=missing("l5"),
        no_l6=missing("l6"),
    )
    return summarize(
        counts_df,
        ad_type_values="count(DISTINCT ad_type)",
        created_equals_start_pct=percent("sum(copied)", "sum(size)"),
        l5_missing_pct=percent("sum(no_l5)", "sum(size)"),
        l6_missing_pct=percent("sum(no_l6)", "sum(size)"),
        price_periods="sort_array(collect_set(price_period))",
    )


def estimate_cardinalities(listings: DataFrame) -> DataFrame:
    """Return each export column's exact non-null count and a HyperLogLog estimate of its distinct count."""

    def build_sketch_expr(column: str) -> str:
        # Hash the values first, because the sketch does not support doubles and ignores empty strings.
        hash_expr = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return f"struct(count({column}) AS present, hll_sketch_agg({hash_expr}, {SKETCH_BITS}) AS sketch)"

    def build_merge_exprs(column: str) -> dict[str, str]:
        non_null_count = f"coalesce(sum({column}.present), 0)"
        estimate = f"least({non_null_count}, hll_sketch_estimate(hll_union_agg({column}.sketch)))"
        return {
            "column_name": literal(column),
            "present": non_null_count,
            "distinct_estimate": estimate,
        }

    sketches_df = summarize(
        with_sketch_group(listings),
        ["sketch_group"],
        **{name: build_sketch_expr(name) for name in EXPORT_SCHEMA},
    )
    return tabulate(sketches_df, map(build_merge_exprs, EXPORT_SCHEMA))


def count_missing_by_month(listings: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Count missing values in critical columns, and sales priced monthly, per region and publication month."""
    keyed_df = listings.selectExpr(
        "*",
        f"{coalesce_unknown('l2')} AS region",
        f"{coalesce_unknown(month_of(parse_strict_date('start_date')))} AS month",
    )
    return summarize(
        keyed_df,
        ["region", "month"],
        n_listings="count(*)",
        no_area=f"count_if(NOT {HAS_AREA})",
        no_city=missing("l3"),
        no_price="count_if(price IS NULL OR price = 0)",
        monthly_sales=f"count_if({scope.is_monthly_sale})",
    )
