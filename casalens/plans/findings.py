"""Generate findings from the summary metrics, each with a result, an interpretation and a recommended action.

Outcome-dependent wording is selected by the metric's value. Statements whose value is null are
omitted.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from casalens.cleaning.rules import Step
from casalens.functions.sql import literal, percent
from casalens.operators.reports import with_rank, tabulate
from casalens.plans.summary import entry
from casalens.pricing.features import CITY_COL
from casalens.pricing.flags import ABOVE, BELOW, NEAR
from casalens.segments.profiles import NUM_SEGMENTS


class Interpretation(NamedTuple):
    """A result's interpretation and recommended action, applicable if the SQL condition `when` is true."""

    interpretation: str
    decision: str
    when: str = "true"


class Statement(NamedTuple):
    """A finding or limitation. `value` is a SQL expression over `FIGURES`; the first match in `readings` is used.

    Text templates reference a metric as `{name}`, or as `{name:format}` with a printf format.
    """

    topic: str
    value: str
    result: str
    readings: list[Interpretation]


def _feature_name(position: int) -> str:
    feature_expr = f"{entry('importances', position=position)}.feature"
    return f"CASE {feature_expr} WHEN '{CITY_COL}' THEN 'city' WHEN 'es_casa' THEN 'property type' ELSE {feature_expr} END"


# Metrics referenced by the statements, mapped to SQL expressions over the summary document.
FIGURES = {
    "city": "replace(design.city, ' D.C')",
    "first_day": "string(dataset_card.first_date)",
    "last_day": "string(dataset_card.last_date)",
    "no_area_pct": entry("quality_report", section="area", metric="without_area_pct")
    + ".value",
    "recoverable": entry("quality_report", section="area", metric="recoverable")
    + ".value",
    "no_zone_pct": entry("quality_report", section="nulls", metric="l4") + ".value",
    "exported": entry("cleaning_audit", step=Step.RAW) + ".rows_left",
    "homes": entry("cleaning_audit", step=Step.TAILS) + ".rows_left",
    "dearest_city": f"replace({entry('city_prices', position=1)}.ciudad, ' D.C')",
    "highest_city_m2": "array_max(city_prices.m2)",
    "lowest_city_m2": "array_min(city_prices.m2)",
    "highest_zone_m2": "array_max(zone_prices.m2)",
    "lowest_zone_m2": "array_min(zone_prices.m2)",
    "active_pct": "listing_status.active_pct",
    "r2_without_city": entry("model_metrics", model="boosted") + ".r2",
    "r2": entry("model_metrics", model="boosted_city") + ".r2",
    "mae": entry("model_metrics", model="boosted_city") + ".mae",
    "mape": entry("model_metrics", model="boosted_city") + ".mape",
    "first_feature": _feature_name(1),
    "second_feature": _feature_name(2),
    "first_feature_pct": entry("importances", position=1) + ".share_pct",
    "segments": "array_join(segment_profiles.segmento, ', ')",
    "silhouette": entry("k_scan", k=NUM_SEGMENTS) + ".silhouette",
    "threshold": "design.threshold_pct",
    "underpriced": entry("flag_counts", estado_precio=BELOW) + ".avisos",
    "underpriced_pct": entry("flag_counts", estado_precio=BELOW) + ".pct",
    "days_above": entry("flag_rotation", estado_precio=ABOVE) + ".dias_mediana",
    "days_near": entry("flag_rotation", estado_precio=NEAR) + ".dias_mediana",
    "overpriced_slower": entry("flag_rotation", estado_precio=ABOVE)
    + ".overpriced_slower",
}

FINDINGS = [
    Statement(
        "main_features",
        "first_feature_pct",
        "The {first_feature} carries {first_feature_pct:.0f}% of the model's weight, and the {second_feature} is next",
        [
            Interpretation(
                "An estimate is only as good as the {first_feature} it is given",
                "Make {first_feature} and {second_feature} required fields of the listing form",
            )
        ],
    ),
    Statement(
        "dearest_city",
        "highest_city_m2",
        "{dearest_city} has the dearest square metre, at a median of {highest_city_m2:.1f} million",
        [
            Interpretation(
                "The cheapest ranked city asks {lowest_city_m2:.1f} million",
                "Judge a rate against its own city's",
            )
        ],
    ),
    Statement(
        "zone_gap",
        "try_divide(highest_zone_m2, lowest_zone_m2)",
        "Zones of {city} range from {lowest_zone_m2:.1f} to {highest_zone_m2:.1f} million per m²",
        [
            Interpretation(
                "One rate per city misprices whole zones",
                "Set price guidance per zone",
                when="highest_zone_m2 >= 1.25 * lowest_zone_m2",
            ),
            Interpretation(
                "The city's rate suits its zones", "Keep price guidance per city"
            ),
        ],
    ),
    Statement(
        "city_effect",
        "r2 - r2_without_city",
        "With the city, held-out R² goes from {r2_without_city:.2f} to {r2:.2f}",
        [
            Interpretation(
                "Location tells what size and rooms cannot",
                "Give no estimate without a location",
                when="r2 >= r2_without_city + 0.02",
            ),
            Interpretation(
                "Location adds little to size and rooms",
                "An estimate may do without the city",
            ),
        ],
    ),
    Statement(
        "model_error",
        "mape",
        "Estimates miss by {mae:.0f} million, or {mape:.0f}%, on average",
        [
            Interpretation(
                "That exceeds the {threshold:.0f}% threshold, so many flags are noise",
                "Show estimates as guidance, and let a person judge each flag",
                when="mape > threshold",
            ),
            Interpretation(
                "That is within the {threshold:.0f}% threshold, so most flags mean something",
                "Act on the flags",
            ),
        ],
    ),
    Statement(
        "underpriced",
        "underpriced_pct",
        "{underpriced:,d} homes ({underpriced_pct:.0f}%) ask over {threshold:.0f}% less than their estimate",
        [
            Interpretation(
                "Some are bargains, others have flaws that the model cannot see",
                "Visit them, widest gap first",
            )
        ],
    ),
    Statement(
        "segments",
        "silhouette",
        "The market falls into these segments: {segments}",
        [
            Interpretation(
                "A home can be expensive for its size or for its location",
                "Give each segment its own campaign",
            )
        ],
    ),
    Statement(
        "overpricing",
        "days_above - days_near",
        "Overpriced homes stay listed a median of {days_above:.0f} days, fairly priced ones {days_near:.0f}",
        [
            Interpretation(
                "Asking too much goes with a longer wait",
                "Warn sellers who ask well above the estimate",
                when="overpriced_slower",
            ),
            Interpretation(
                "The data shows no longer wait for asking too much",
                "Promise no faster sale for a price cut",
            ),
        ],
    ),
]

LIMITATIONS = [
    Statement(
        "missing_area",
        "no_area_pct",
        "{no_area_pct:.1f}% of home sales give no area",
        [
            Interpretation(
                "They are absent from every price figure",
                "Take it from the {recoverable:,.0f} texts that have it",
            )
        ],
    ),
    Statement(
        "coverage",
        percent("homes", "exported"),
        "{homes:,d} of {exported:,d} exported rows reach the analysis",
        [
            Interpretation(
                "The export may itself be a cut of the market",
                "Confirm with the portal that it is complete",
            )
        ],
    ),
    Statement(
        "asking_prices",
        "nullif(homes, 0)",
        "All {homes:,d} prices are asking prices, and a take-down need not be a sale",
        [
            Interpretation(
                "The study describes what is offered, not what is bought",
                "Obtain closing prices and sale dates",
            )
        ],
    ),
    Statement(
        "period",
        "datediff(date(last_day), date(first_day)) + 1",
        "The listings were published from {first_day} to {last_day}",
        [
            Interpretation(
                "Prices may have moved since", "Rerun the study on each new export"
            )
        ],
    ),
    Statement(
        "few_features",
        "no_zone_pct",
        "The zone is missing in {no_zone_pct:.0f}% of listings, and stratum and age are not exported",
        [
            Interpretation(
                "Homes of one size in one city look alike to the model",
                "Collect zone, stratum and age for it",
            )
        ],
    ),
    Statement(
        "still_listed",
        "active_pct",
        "{active_pct:.1f}% of homes are still listed and have no duration yet",
        [
            Interpretation(
                "Days counted on closed homes alone understate the wait",
                "Plan with the time-on-market curve",
            )
        ],
    ),
    Statement(
        "segment_overlap",
        "silhouette",
        "The segments have a silhouette of {silhouette:.2f}",
        [
            Interpretation(
                "They stand clearly apart",
                "Segments can drive automatic rules",
                when="silhouette >= 0.5",
            ),
            Interpretation(
                "They shade into each other, and their number is a choice",
                "Use them to describe, not to decide",
            ),
        ],
    ),
]

_FIGURE_PLACEHOLDER = re.compile(r"\{(\w+):?([^}]*)\}")


def build_findings_report(
    summary_df: DataFrame, statements: Sequence[Statement] = (*FINDINGS, *LIMITATIONS)
) -> DataFrame:
    """Evaluate `statements` against the summary, returning one row each: by default, findings then limitations."""
    metrics_df = summary_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in FIGURES.items())
    )
    rows = (
        {
            "place": str(index),
            "kind": literal("finding" if statement in FINDINGS else "limitation"),
            "topic": literal(statement.topic),
            "value": f"double({statement.value})",
            "result": _format_template_sql(statement.result),
            "reading": _first_match_sql(statement.readings),
        }
        for index, statement in enumerate(statements)
    )
    report_df = tabulate(metrics_df, rows).filter("value IS NOT NULL")
    return with_rank(report_df, "place").select(
        "position", "kind", "topic", "value", "result", "reading.*"
    )


def _format_template_sql(template: str) -> str:
    """Return SQL that substitutes metric values for the placeholders in `template`."""
    printf_format = _FIGURE_PLACEHOLDER.sub(
        lambda match: f"%{match[2] or 's'}", template.replace("%", "%%")
    )
    return f"format_string({', '.join([literal(printf_format), *(name for name, _ in _FIGURE_PLACEHOLDER.findall(template))])})"


def _first_match_sql(interpretations: list[Interpretation]) -> str:
    branches = (
        f"WHEN {condition} THEN struct({_format_template_sql(interpretation)} AS interpretation, {_format_template_sql(decision)} AS decision)"
        for interpretation, decision, condition in interpretations
    )
    return f"CASE {' '.join(branches)} END"
