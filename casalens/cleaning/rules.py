"""Ordered cleaning rule definitions and row-level validation."""

from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casalens.functions.listing import AREA, COVERED_OVER_TOTAL
from casalens.scope import HOME_SALES, Scope


class Step(IntEnum):
    """Audit step numbers. A rejected listing is attributed to the first step that removes it."""

    RAW = 0
    SALES = 1
    HOMES = 2
    COUNTRY = 3
    NOT_MONTHLY = 4
    CURRENCY = 5
    REPAIR = 6
    COMPLETE = 7
    PRICE = 8
    AREA = 9
    ROOMS = 10
    UNIQUE_ID = 11
    UNIQUE_PROPERTY = 12
    TAILS = 13


# Values of the audit table's `decision` column.
START = "—"
FILTER = "Filtrar"
BLANK = "Poner en nulo"
DISCARD = "Eliminar"
DEDUPLICATE = "Deduplicar"


class Rule(NamedTuple):
    """Audit metadata for a cleaning step."""

    name: str
    decision: str
    reason: str


RULES = {
    Step.RAW: Rule("Raw export", START, "Every exported row, before any rule"),
    Step.SALES: Rule(
        "Offered for sale", FILTER, "Rents and sale prices cannot be pooled"
    ),
    Step.HOMES: Rule(
        "House or flat", FILTER, "Land and business premises form other markets"
    ),
    Step.COUNTRY: Rule(
        "In the country", FILTER, "Prices abroad say nothing about this market"
    ),
    Step.NOT_MONTHLY: Rule(
        "Not priced per month", FILTER, "These are rentals filed under sales"
    ),
    Step.CURRENCY: Rule("In the local currency", FILTER, "Amounts must share one unit"),
    Step.REPAIR: Rule(
        "Contradictions blanked",
        BLANK,
        "The right value is unknown, so none is guessed",
    ),
    Step.COMPLETE: Rule(
        "Price and area given", DISCARD, "Every later figure needs both"
    ),
    Step.PRICE: Rule(
        "Plausible price",
        FILTER,
        "Placeholders and typing errors would swamp the means",
    ),
    Step.AREA: Rule("Plausible area", FILTER, "No home is that small or that large"),
    Step.ROOMS: Rule(
        "Plausible bedrooms and bathrooms", DISCARD, "The price model needs both counts"
    ),
    Step.UNIQUE_ID: Rule(
        "One row per advertisement", DEDUPLICATE, "The export repeats some ids"
    ),
    Step.UNIQUE_PROPERTY: Rule(
        "One row per property", DEDUPLICATE, "Sellers repost under new ids"
    ),
    Step.TAILS: Rule(
        "Price per m² inside its tails", FILTER, "Extreme rates are mostly entry errors"
    ),
}

_NULLIFIED_FLAG_BY_COLUMN = {
    "surface_total": "area_blanked",
    "surface_covered": "area_blanked",
    "bedrooms": "bedrooms_blanked",
    "lat": "coordinates_blanked",
    "lon": "coordinates_blanked",
}


def row_conditions(scope: Scope = HOME_SALES) -> dict[Step, str]:
    """Return the predicate a repaired listing must satisfy at each row-level step. Null counts as a failure."""
    return {
        Step.SALES: scope.is_sale,
        Step.HOMES: scope.is_home,
        Step.COUNTRY: scope.in_country,
        Step.NOT_MONTHLY: f"NOT {scope.priced_as_rental}",
        Step.CURRENCY: scope.in_currency,
        Step.COMPLETE: "price IS NOT NULL AND area IS NOT NULL",
        Step.PRICE: scope.price.holds("price"),
        Step.AREA: scope.area.holds("area"),
        Step.ROOMS: scope.has_plausible_rooms,
    }


def passes_rules(scope: Scope = HOME_SALES, through: Step = Step.ROOMS) -> str:
    """Return a predicate that checks a repaired listing against the row-level rules up to and including `through`."""
    return " AND ".join(
        f"({predicate})"
        for step, predicate in row_conditions(scope).items()
        if step <= through
    )


def first_failed_step(scope: Scope = HOME_SALES) -> str:
    """Return an expression for the first row-level step a repaired listing fails, or null if it is valid."""
    branches = (
        f"WHEN ({predicate}) IS NOT TRUE THEN {step:d}"
        for step, predicate in row_conditions(scope).items()
    )
    return f"CASE {' '.join(branches)} END"


def nullify_inconsistent_values(
    listings: DataFrame, scope: Scope = HOME_SALES
) -> DataFrame:
    """Set inconsistent values to null, flag them, and add the `area` column.

    If the covered area exceeds the total area, both are nullified because either could be wrong.
    The portal uses zero bedrooms as a sentinel for a missing value.
    """
    flagged = listings.selectExpr(
        "*",
        f"({COVERED_OVER_TOTAL}) IS TRUE AS area_blanked",
        "(bedrooms = 0 OR bedrooms > rooms) IS TRUE AS bedrooms_blanked",
        f"{scope.is_misplaced} AS coordinates_blanked",
    )
    nullified_columns = {
        column: F.expr(f"IF({flag}, NULL, {column})")
        for column, flag in _NULLIFIED_FLAG_BY_COLUMN.items()
    }
    return flagged.withColumns(nullified_columns).selectExpr("*", f"{AREA} AS area")


def filter_valid_listings(listings: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Return repaired listings that pass all row-level rules, without deduplicating. Supports streaming input."""
    return nullify_inconsistent_values(listings, scope).filter(passes_rules(scope))
