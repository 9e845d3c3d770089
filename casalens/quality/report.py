"""The full data quality report as a long-format table."""

from pyspark.sql import DataFrame

from casalens.functions.sql import literal, percent, records
from casalens.operators.reports import summarize
from casalens.quality.area import coverage_count_exprs
from casalens.quality.checks import (
    DUPLICATE_COUNT_EXPRS,
    TEXT_COUNT_EXPRS,
    count_versions_by_id,
    row_check_exprs,
)
from casalens.quality.profile import missing
from casalens.schema import EXPORT_SCHEMA
from casalens.scope import HOME_SALES, Scope


def build_quality_report(listings: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Report row count, nulls, rule violations, text matches and area coverage as `section`, `metric` and `value`.

    One scan computes all row-level metrics, and a second counts duplicates.
    """
    duplicate_counts_df = summarize(
        count_versions_by_id(listings), **DUPLICATE_COUNT_EXPRS
    )
    return build_metrics_table(
        summarize(listings, figures=row_metrics_sql(scope)), duplicate_counts_df
    )


def row_metrics_sql(scope: Scope = HOME_SALES) -> str:
    """Return a single aggregate expression with one struct per row-level metric."""
    sections = {
        "dataset": {"rows": "count(*)"},
        "nulls": {column: percent(missing(column)) for column in EXPORT_SCHEMA},
        "problems": row_check_exprs(scope),
        "text": TEXT_COUNT_EXPRS,
        "area": coverage_count_exprs(scope),
    }
    return records(
        {
            "section": literal(section),
            "metric": literal(metric),
            "value": f"double({expr})",
        }
        for section, metrics in sections.items()
        for metric, expr in metrics.items()
    )


def build_metrics_table(
    totals_df: DataFrame, duplicate_counts_df: DataFrame
) -> DataFrame:
    """Combine the single-row results of `row_metrics_sql` (as `figures`) and `DUPLICATE_COUNT_EXPRS` in long format."""
    row_metrics_df = totals_df.selectExpr("inline_outer(figures)").filter(
        "section <> 'nulls' OR value > 0"
    )
    duplicate_metrics_df = duplicate_counts_df.unpivot(
        [], list(DUPLICATE_COUNT_EXPRS), "metric", "value"
    )
    return row_metrics_df.union(
        duplicate_metrics_df.selectExpr(
            "'problems'", "metric", "coalesce(double(value), 0)"
        )
    )
