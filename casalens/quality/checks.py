"""Data quality checks that count and list rule violations in raw listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casalens.functions.listing import COVERED_OVER_TOTAL, IS_ACTIVE
from casalens.functions.sql import literal, percent
from casalens.functions.text import HAS_PHONE, MENTIONS_AREA
from casalens.operators.reports import summarize, tabulate
from casalens.schema import EXPORT_SCHEMA
from casalens.scope import HOME_SALES, Scope

TEXT_COUNT_EXPRS = {
    "with_phone": f"count_if({HAS_PHONE})",
    "mentions_m2": f"count_if({MENTIONS_AREA})",
}
DUPLICATE_COUNT_EXPRS = {
    "duplicate_row": "sum(copies - versions)",
    "repeated_id": "sum(copies - 1)",
}


def violation_conditions(scope: Scope = HOME_SALES) -> dict[str, str]:
    """Map each row-level check name to its SQL violation condition. A null result is not a violation."""
    return {
        "zero_price": "price = 0",
        "huge_price": f"price > {literal(scope.price.high)}",
        "monthly_sale": scope.is_monthly_sale,
        "covered_over_total": COVERED_OVER_TOTAL,
        "huge_area": f"surface_total > {literal(scope.area.high)}",
        "zero_bedrooms": "bedrooms = 0",
        "bedrooms_over_rooms": "bedrooms > rooms",
        "many_bathrooms": f"bathrooms > {literal(scope.room_count.high)}",
        "outside_country": scope.is_misplaced,
        "other_currency": f"NOT {scope.in_currency}",
        "other_country": f"NOT {scope.in_country}",
    }


def row_check_exprs(scope: Scope = HOME_SALES) -> dict[str, str]:
    """Return count expressions for each violation and for active listings, whose end date only appears invalid."""
    return {
        name: f"count_if({cond})"
        for name, cond in {**violation_conditions(scope), "active": IS_ACTIVE}.items()
    }


def find_violations(listings: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Return one row per listing and failed check."""
    conditions = violation_conditions(scope)
    check_names_sql = ", ".join(
        f"IF({cond}, {literal(name)}, NULL)" for name, cond in conditions.items()
    )
    invalid_df = listings.filter(
        " OR ".join(f"({cond})" for cond in conditions.values())
    )
    exploded_df = invalid_df.selectExpr(
        "row_no", f"explode(array({check_names_sql})) AS check_name", "id"
    )
    return exploded_df.filter("check_name IS NOT NULL")


def count_versions_by_id(
    listings: DataFrame, flag_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each id's row count, distinct row count, first and last row number, and the OR of each flag column.

    Rows with the same id are compared by a 128-bit hash of all export columns to avoid shuffling their
    text. Null indicators are hashed too, because the hash function skips nulls.
    """
    hash_inputs = [f"{column} IS NULL, {column}" for column in EXPORT_SCHEMA]
    hashed_df = listings.selectExpr(
        "id",
        "row_no",
        *flag_columns,
        f"xxhash64({', '.join(hash_inputs)}) AS forward",
        f"xxhash64({', '.join(reversed(hash_inputs))}) AS backward",
    )
    flag_exprs = {flag: f"bool_or({flag})" for flag in flag_columns}
    versions_df = summarize(
        hashed_df,
        ["id", "forward", "backward"],
        size="count(*)",
        earliest="min(row_no)",
        latest="max(row_no)",
        **flag_exprs,
    )
    return summarize(
        versions_df,
        ["id"],
        copies="sum(size)",
        versions="count(*)",
        first_row_no="min(earliest)",
        last_row_no="max(latest)",
        **flag_exprs,
    )


def _build_count_table(
    df: DataFrame, count_exprs: dict[str, str], total_expr: str
) -> DataFrame:
    rows = (
        {
            "check_name": literal(name),
            "affected": f"coalesce({count_expr}, 0)",
            "pct": percent(count_expr, total_expr),
        }
        for name, count_expr in count_exprs.items()
    )
    return tabulate(df, rows)


def count_duplicates(version_counts_df: DataFrame) -> DataFrame:
    """Count exact duplicate rows and duplicate ids from the output of `count_versions_by_id`."""
    return _build_count_table(version_counts_df, DUPLICATE_COUNT_EXPRS, "sum(copies)")


def summarise_checks(listings: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Return one row per check with the count and percentage of affected listings."""
    return count_duplicates(count_versions_by_id(listings)).unionByName(
        _build_count_table(listings, row_check_exprs(scope), "count(*)")
    )
