"""The JSON summary: the single source of truth for report metrics, which keeps reports consistent with the run."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from casalens.cleaning.rules import Step
from casalens.functions.sql import literal, percent, records
from casalens.operators.reports import tabulate
from casalens.sources.store import Store

SUMMARY_FILE = "resumen.json"


class Section(NamedTuple):
    """Schema of a summary section: a single struct or, if `is_list`, an array of structs sorted by their fields."""

    layout: str
    is_list: bool = True

    @property
    def fields(self) -> dict[str, str]:
        return dict(field.split() for field in self.layout.split(","))

    @property
    def data_type(self) -> str:
        return (
            f"ARRAY<STRUCT<{self.layout}>>"
            if self.is_list
            else f"STRUCT<{self.layout}>"
        )


SECTIONS = {
    "design": Section(
        "city STRING, threshold_pct DOUBLE, most_trees INT, tree_depth INT",
        is_list=False,
    ),
    "dataset_card": Section(
        "n_rows BIGINT, n_columns INT, first_date DATE, last_date DATE, invalid_dates BIGINT, megabytes DOUBLE",
        is_list=False,
    ),
    "support_card": Section(
        "n_rows BIGINT, n_columns INT, area_missing_pct DOUBLE, stratum_missing_pct DOUBLE",
        is_list=False,
    ),
    "quality_report": Section("section STRING, metric STRING, value DOUBLE"),
    "cleaning_audit": Section(
        "step INT, rule STRING, decision STRING, reason STRING, rows_left BIGINT, removed BIGINT"
    ),
    "city_prices": Section(
        "position INT, ciudad STRING, avisos BIGINT, m2 DOUBLE, precio DOUBLE"
    ),
    "zone_prices": Section("position INT, zona STRING, avisos BIGINT, m2 DOUBLE"),
    "price_correlations": Section("feature STRING, homes BIGINT, correlation DOUBLE"),
    "support_correlation": Section("n_rows BIGINT, correlation DOUBLE", is_list=False),
    "city_rotation": Section(
        "position INT, ciudad STRING, cerrados BIGINT, dias DOUBLE, lentos DOUBLE"
    ),
    "listing_status": Section(
        "homes BIGINT, active BIGINT, closed BIGINT, undated BIGINT, active_pct DOUBLE",
        is_list=False,
    ),
    "split_sizes": Section("n_train BIGINT, n_test BIGINT", is_list=False),
    "model_metrics": Section(
        "model STRING, r2 DOUBLE, rmse DOUBLE, mae DOUBLE, mape DOUBLE, negatives BIGINT"
    ),
    "importances": Section(
        "position INT, feature STRING, r2_drop DOUBLE, share_pct DOUBLE"
    ),
    "k_scan": Section("k INT, inertia DOUBLE, silhouette DOUBLE"),
    "segment_profiles": Section(
        "position INT, segmento STRING, avisos BIGINT, pct DOUBLE, area DOUBLE, precio DOUBLE, m2 DOUBLE, "
        "dormitorios DOUBLE, banos DOUBLE"
    ),
    "flag_counts": Section("estado_precio STRING, avisos BIGINT, pct DOUBLE"),
    "most_underpriced": Section(
        "position INT, id STRING, ciudad STRING, zona STRING, area DOUBLE, bedrooms DOUBLE, "
        "precio_millones DOUBLE, precio_estimado DOUBLE, diferencia_pct DOUBLE"
    ),
    "flag_rotation": Section(
        "estado_precio STRING, avisos BIGINT, dias_mediana DOUBLE, pct_mas_180 DOUBLE, overpriced_slower BOOLEAN"
    ),
    "limitations": Section(
        "position INT, topic STRING, value DOUBLE, result STRING, interpretation STRING"
    ),
}

SCHEMA = ", ".join(f"{name} {section.data_type}" for name, section in SECTIONS.items())

# The audit steps summed for each removed-listings metric.
REMOVAL_STEPS = {
    "removed_not_home_sale": (Step.SALES, Step.HOMES),
    "removed_monthly": (Step.NOT_MONTHLY,),
    "removed_no_area": (Step.COMPLETE,),
    "removed_republished": (Step.UNIQUE_PROPERTY,),
    "removed_extremes": (Step.PRICE, Step.AREA, Step.TAILS),
}


def write_summary(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Write the `tables` whose names match a section to a single UTF-8 JSON document."""
    section_cols = (
        _aggregate_section(tables[name], section).scalar().alias(name)
        for name, section in SECTIONS.items()
        if name in tables
    )
    with store.publishing(SUMMARY_FILE) as path:
        store.spark.sql("SELECT 1").select(*section_cols).write.json(
            path, encoding="UTF-8", ignoreNullFields=False
        )


def _aggregate_section(df: DataFrame, section: Section) -> DataFrame:
    """Collapse `df` into a single struct or, for a list section, a sorted array of structs."""
    struct_expr = f"struct({', '.join(section.fields)})"
    return df.selectExpr(
        f"sort_array(collect_list({struct_expr}))" if section.is_list else struct_expr
    )


def read_summary(store: Store) -> DataFrame:
    """Read the summary as a single row with one column per section. Missing sections are null."""
    return store.spark.read.json(store.require(SUMMARY_FILE), SCHEMA, mode="FAILFAST")


def entry(section: str, /, **filters: str | int) -> str:
    """Return SQL that looks up the first record matching `filters` in a list section, or null if none matches."""
    condition = " AND ".join(
        f"entry.{name} = {literal(value)}" for name, value in filters.items()
    )
    return f"get(filter({section}, entry -> {condition}), 0)"


def flatten_summary(summary_df: DataFrame) -> DataFrame:
    """Flatten the summary to long format: `section`, `item` (record index), `figure` (field), and `number` or `text`."""
    section_exprs = (
        f"IF({name} IS NULL, array(), {_flatten_section_sql(name)})"
        for name in SECTIONS
    )
    return summary_df.selectExpr(f"inline(concat({', '.join(section_exprs)}))")


def _flatten_section_sql(name: str) -> str:
    def build_metric_row(field: str, data_type: str) -> dict[str, str]:
        value_expr = f"entry.{field}"
        number_expr, text_expr = (
            (value_expr, "NULL")
            if data_type in ("INT", "BIGINT", "DOUBLE")
            else ("NULL", value_expr)
        )
        key_exprs = {
            "section": literal(name),
            "item": "at + 1",
            "figure": literal(field),
        }
        return key_exprs | {
            "number": f"double({number_expr})",
            "text": f"string({text_expr})",
        }

    section = SECTIONS[name]
    entries_expr = name if section.is_list else f"array({name})"
    metrics_expr = records(
        build_metric_row(field, data_type)
        for field, data_type in section.fields.items()
    )
    return f"flatten(transform({entries_expr}, (entry, at) -> {metrics_expr}))"


def get_cleaning_metrics(summary_df: DataFrame) -> DataFrame:
    """Return the ten key data quality and cleaning metrics used in reports."""

    def get_audit_expr(step: Step, field: str) -> str:
        return f"{entry('cleaning_audit', step=step)}.{field}"

    initial_count = get_audit_expr(Step.RAW, "rows_left")
    final_count = get_audit_expr(Step.TAILS, "rows_left")
    metric_exprs = {
        "initial": initial_count,
        "final": final_count,
        "kept_pct": percent(final_count, initial_count),
        "rules": "size(cleaning_audit) - 1",
        "columns_with_gaps": "size(filter(quality_report, entry -> entry.section = 'nulls' AND entry.value > 0))",
        **{
            name: " + ".join(get_audit_expr(step, "removed") for step in steps)
            for name, steps in REMOVAL_STEPS.items()
        },
    }
    return tabulate(
        summary_df,
        (
            {"figure": literal(name), "value": f"double({expr})"}
            for name, expr in metric_exprs.items()
        ),
    )
