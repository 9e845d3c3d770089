"""Profiling and audit tables for the raw export, computed in as few scans as possible."""

from pyspark.sql import DataFrame

from casalens.cleaning.audit import (
    build_audit_table,
    rule_count_aggregates,
    with_rule_results,
)
from casalens.cleaning.homes import CleaningResult
from casalens.operators.reports import summarize
from casalens.quality.checks import DUPLICATE_COUNT_EXPRS, count_versions_by_id
from casalens.quality.profile import PUBLISHED_DATE_EXPR, export_summary_exprs
from casalens.quality.report import build_metrics_table, row_metrics_sql
from casalens.scope import Scope
from casalens.session import run_concurrently
from casalens.sources.scratch import materialize
from casalens.sources.store import Store


def store_export_tables(
    store: Store,
    listings: DataFrame,
    cleaning: CleaningResult,
    megabytes: float,
    scope: Scope,
) -> dict[str, DataFrame]:
    """Write the dataset card, quality report and cleaning audit, using one scan each for row and ID metrics."""
    validated_df = with_rule_results(listings, scope).selectExpr(
        "*", PUBLISHED_DATE_EXPR, "failed IS NULL AS is_usable"
    )
    card_exprs = export_summary_exprs(megabytes)
    row_agg_df = summarize(
        validated_df,
        figures=row_metrics_sql(scope),
        **card_exprs,
        **rule_count_aggregates()
    )
    id_agg_df = summarize(
        count_versions_by_id(validated_df, ["is_usable"]),
        ids="count_if(is_usable)",
        **DUPLICATE_COUNT_EXPRS
    )
    row_metrics_df, id_metrics_df = run_concurrently(
        store.spark, [lambda: materialize(row_agg_df), lambda: materialize(id_agg_df)]
    )
    return store.write_all(
        dataset_card=lambda: row_metrics_df.select(*card_exprs),
        quality_report=lambda: build_metrics_table(row_metrics_df, id_metrics_df),
        cleaning_audit=lambda: build_audit_table(
            row_metrics_df.withColumn("ids", id_metrics_df.select("ids").scalar()),
            cleaning,
        ),
    )
