"""Measure feature drift between the change feed and the export used to train the models."""

from pyspark.sql import DataFrame

from casalens.cleaning.homes import advertisements, derived_columns
from casalens.cleaning.rules import filter_valid_listings
from casalens.feed.merge import get_latest_updates
from casalens.functions.sql import literal, records
from casalens.operators.ordering import running_total
from casalens.operators.reports import constant_table, summarize
from casalens.scope import HOME_SALES, Scope
from casalens.sources.scratch import materialize

NUMERIC_FEATURES = ("area", "bedrooms", "bathrooms", "es_casa", "precio_m2")
CATEGORICAL_FEATURE = "ciudad"

_REPORT_SCHEMA = {
    "feature": "STRING",
    "n_export": "BIGINT",
    "n_feed": "BIGINT",
    "drift": "DOUBLE",
}


def drift_by_feature(
    listings: DataFrame, updates: DataFrame, scope: Scope = HOME_SALES
) -> DataFrame:
    """Compute an exact drift score from 0 to 1 per feature between valid listings in the export and the feed.

    Uses the Kolmogorov-Smirnov distance for numeric features and total variation distance for the city. Both are
    null if either dataset is empty. Cumulative sums use range buckets to avoid processing a feature in a single task.
    """
    counts = _value_counts(
        advertisements(listings, scope),
        filter_valid_listings(get_latest_updates(updates), scope),
        scope,
    )
    city_counts = counts.filter(f"feature = {literal(CATEGORICAL_FEATURE)}")
    n_export, n_feed = city_counts.selectExpr(
        "coalesce(sum(in_export), 0)", "coalesce(sum(in_feed), 0)"
    ).first()
    if not n_export or not n_feed:
        rows = (
            (feature, n_export, n_feed, None)
            for feature in (*NUMERIC_FEATURES, CATEGORICAL_FEATURE)
        )
        return constant_table(listings.sparkSession, rows, _REPORT_SCHEMA)

    # Represent proportions as integers over a common denominator to avoid accumulating rounding error.
    diff_expr = f"CAST(in_export AS DECIMAL(18)) * {n_feed} - CAST(in_feed AS DECIMAL(18)) * {n_export}"
    numeric_diffs = counts.filter(
        f"feature <> {literal(CATEGORICAL_FEATURE)}"
    ).selectExpr("feature", "number", f"{diff_expr} AS gap")
    cumulative_diffs = running_total(
        numeric_diffs, ["feature"], ["number"], "gap", "gap_so_far"
    )
    distances = summarize(
        cumulative_diffs, ["feature"], distance="double(max(abs(gap_so_far)))"
    ).union(
        summarize(
            city_counts, ["feature"], distance=f"double(sum(abs({diff_expr}))) / 2"
        )
    )
    drift_expr = f"distance / {literal(float(n_export * n_feed))} AS drift"
    return distances.selectExpr(
        "feature", f"{n_export}L AS n_export", f"{n_feed}L AS n_feed", drift_expr
    )


def _value_counts(export: DataFrame, feed: DataFrame, scope: Scope) -> DataFrame:
    """Materialize export and feed counts for each `feature` value (numeric `number` or categorical `label`)."""
    derived = derived_columns(scope)
    feature_exprs = [
        (name, f"double({derived.get(name, name)})", "string(NULL)")
        for name in NUMERIC_FEATURES
    ]
    feature_exprs.append(
        (CATEGORICAL_FEATURE, "double(NULL)", derived[CATEGORICAL_FEATURE])
    )
    feature_array = records(
        {"feature": literal(name), "number": number, "label": label}
        for name, number, label in feature_exprs
    )
    combined = export.selectExpr(
        f"inline_outer({feature_array})", "true AS exported"
    ).union(feed.selectExpr(f"inline_outer({feature_array})", "false AS exported"))
    aggregates = {
        "in_export": "count_if(exported)",
        "in_feed": "count_if(NOT exported)",
    }
    return materialize(
        summarize(combined, ["feature", "number", "label"], **aggregates)
    )
