"""Aggregate and row-level audit reports for listings rejected during cleaning."""

from functools import reduce

from pyspark.sql import DataFrame

from casalens.cleaning.homes import (
    PROPERTY_KEY,
    CleaningResult,
    advertisements,
    clean_advertisements,
)
from casalens.cleaning.rules import (
    RULES,
    Step,
    first_failed_step,
    nullify_inconsistent_values,
    filter_valid_listings,
)
from casalens.functions.listing import parse_strict_date
from casalens.functions.sql import literal, percent
from casalens.operators.dedup import first_per_key, get_duplicate_rows
from casalens.operators.reports import with_rank, summarize, tabulate
from casalens.scope import HOME_SALES, Scope
from casalens.session import run_concurrently
from casalens.sources.scratch import materialize

_NULLIFIED_FLAGS = ("area_blanked", "bedrooms_blanked", "coordinates_blanked")


def build_cleaning_audit(
    listings: DataFrame, cleaning_result: CleaningResult, scope: Scope = HOME_SALES
) -> DataFrame:
    """Return one row per cleaning step with its rule and the remaining and removed row counts.

    Each listing is labelled with the first rule it fails, so a single scan covers all row-level rules.
    """
    step_counts = summarize(
        with_rule_results(listings, scope),
        ["failed"],
        ids="count(DISTINCT IF(failed IS NULL, id, NULL))",
        **{column: f"sum({column})" for column in ("size", *_NULLIFIED_FLAGS)},
    )
    return build_audit_table(
        summarize(step_counts, **rule_count_aggregates(), ids="coalesce(sum(ids), 0)"),
        cleaning_result,
    )


def with_rule_results(listings: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Add the first `failed` step and the input columns of `rule_count_aggregates` to the raw listings."""
    repaired = nullify_inconsistent_values(
        listings.selectExpr("*", "struct(*) AS raw"), scope
    )
    flag_exprs = (f"int({flag}) AS {flag}" for flag in _NULLIFIED_FLAGS)
    return repaired.selectExpr(
        "raw.*", f"{first_failed_step(scope)} AS failed", "1 AS size", *flag_exprs
    )


def rule_count_aggregates() -> dict[str, str]:
    """Return aggregates over `with_rule_results` that count nullified values and rows left after each row-level rule."""

    def remaining_count_expr(step: Step, column: str = "size") -> str:
        return f"coalesce(sum({column}) FILTER (WHERE failed IS NULL OR failed > {step:d}), 0)"

    remaining = ", ".join(
        remaining_count_expr(step) for step in Step if step < Step.UNIQUE_ID
    )
    return {
        "row_rules": f"array({remaining})",
        **{flag: remaining_count_expr(Step.REPAIR, flag) for flag in _NULLIFIED_FLAGS},
    }


def build_audit_table(totals: DataFrame, cleaning_result: CleaningResult) -> DataFrame:
    """Build the audit table from a single row of `rule_count_aggregates` results and the count of valid `ids`."""
    property_counts = cleaning_result.properties.selectExpr(
        f"array(count(*), count_if({cleaning_result.within_limits}))"
    )
    counts = totals.withColumn("tails", property_counts.scalar())
    return tabulate(
        counts.selectExpr(
            "concat(row_rules, array(ids), tails) AS remaining", *_NULLIFIED_FLAGS
        ),
        (
            {
                "step": f"{step:d}",
                "rule": literal(rule.name),
                "decision": literal(rule.decision),
                "reason": _reason_expr(step),
                "rows_left": f"remaining[{step:d}]",
                "removed": f"remaining[{max(step - 1, 0)}] - remaining[{step:d}]",
            }
            for step, rule in RULES.items()
        ),
    )


def _reason_expr(step: Step) -> str:
    if step is not Step.REPAIR:
        return literal(RULES[step].reason)
    template = f"{RULES[step].reason}: %d areas, %d bedroom counts and %d coordinates were blanked"
    return f"format_string({literal(template)}, {', '.join(_NULLIFIED_FLAGS)})"


def get_top_rejection_rules(audit: DataFrame, top_n: int = 6) -> DataFrame:
    """Return the `top_n` audit steps by rows removed, with their share of all removed rows."""
    shares = audit.filter("removed > 0").selectExpr(
        "step", "removed", f"{percent('removed', 'sum(removed) OVER ()')} AS share_pct"
    )
    top_steps = with_rank(shares, "removed DESC, step").filter(f"position <= {top_n}")
    return top_steps.select("position", "step", "removed", "share_pct")


def get_rejected_listings(listings: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Return each rejected listing with the step that removed it and, for duplicates, the retained row number."""
    id_columns = ("row_no", "id")
    valid_listings = materialize(
        filter_valid_listings(listings, scope).select(*id_columns, *PROPERTY_KEY)
    )
    deduplicated = materialize(first_per_key(valid_listings, ["id"], "row_no"))
    id_duplicates, property_duplicates, cleaning_result = run_concurrently(
        listings.sparkSession,
        [
            lambda: get_duplicate_rows(valid_listings, ["id"], "row_no"),
            lambda: get_duplicate_rows(deduplicated, PROPERTY_KEY, "row_no"),
            lambda: clean_advertisements(deduplicated, id_columns, scope),
        ],
    )
    outliers = cleaning_result.properties.filter(f"NOT {cleaning_result.within_limits}")
    null_kept_row_no = "bigint(NULL) AS kept_row_no"
    rejected_dfs = [
        nullify_inconsistent_values(listings, scope).selectExpr(
            *id_columns, f"{first_failed_step(scope)} AS step", null_kept_row_no
        ),
        id_duplicates.selectExpr(
            *id_columns, f"{Step.UNIQUE_ID:d} AS step", "kept_row_no"
        ),
        property_duplicates.selectExpr(
            *id_columns, f"{Step.UNIQUE_PROPERTY:d} AS step", "kept_row_no"
        ),
        outliers.selectExpr(*id_columns, f"{Step.TAILS:d} AS step", null_kept_row_no),
    ]
    return reduce(DataFrame.unionByName, rejected_dfs).filter("step IS NOT NULL")


def find_republished_properties(
    listings: DataFrame, scope: Scope = HOME_SALES
) -> DataFrame:
    """Return one row per property listed under multiple ids, with the id retained by deduplication."""
    with_dates = advertisements(listings, scope).selectExpr(
        "*", f"{parse_strict_date('start_date')} AS published"
    )
    groups = summarize(
        with_dates,
        PROPERTY_KEY,
        kept_id="min_by(id, row_no)",
        advertisements="count(*)",
        first_date="min(published)",
        last_date="max(published)",
    )
    output_columns = (
        "kept_id",
        *PROPERTY_KEY,
        "advertisements",
        "first_date",
        "last_date",
    )
    return groups.filter("advertisements > 1").select(*output_columns)


def build_outlier_report(cleaning_result: CleaningResult) -> DataFrame:
    """Return one row with the price per square metre bounds and the property counts below, above and within them."""
    lower_bound, upper_bound = (
        f"double({literal(limit)})" for limit in cleaning_result.limits
    )
    return summarize(
        cleaning_result.properties,
        n_before="count(*)",
        p1=lower_bound,
        p99=upper_bound,
        below=f"count_if(precio_m2 < {lower_bound})",
        above=f"count_if(precio_m2 > {upper_bound})",
        kept=f"count_if({cleaning_result.within_limits})",
    )
