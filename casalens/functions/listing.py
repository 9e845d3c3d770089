"""SQL expressions for structured listing columns: areas, locations and dates."""

from casalens.functions.sql import literal

# Placeholder for a missing city, zone, region or month.
UNKNOWN = "Sin dato"

AREA = "coalesce(surface_total, surface_covered)"
HAS_AREA = f"({AREA} IS NOT NULL)"
COVERED_OVER_TOTAL = "surface_covered > surface_total"

# The portal marks active listings with a sentinel end date in the year 9999.
IS_ACTIVE = "coalesce(startswith(end_date, '9999'), false)"

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def coalesce_unknown(expr: str) -> str:
    """Replace nulls in `expr` with the `UNKNOWN` placeholder."""
    return f"coalesce({expr}, {literal(UNKNOWN)})"


def is_known(expr: str) -> str:
    """Return a predicate that checks `expr` is not the `UNKNOWN` placeholder."""
    return f"{expr} <> {literal(UNKNOWN)}"


def parse_strict_date(expr: str) -> str:
    """Parse `expr` as a date in exactly yyyy-MM-dd format, returning null otherwise.

    A plain cast would also accept a date with no day, surrounding whitespace or a trailing time.
    """
    return f"IF({expr} RLIKE {literal(_DATE_PATTERN)}, try_cast({expr} AS DATE), NULL)"


def month_of(date_expr: str) -> str:
    """Format a date as yyyy-MM."""
    return f"left(string({date_expr}), 7)"


def lifetime_columns() -> dict[str, str]:
    """Return expressions that derive parsed dates, the active flag and days on market from the date strings."""
    start_date = parse_strict_date("start_date")
    end_date = f"IF({IS_ACTIVE}, NULL, {parse_strict_date('end_date')})"
    return {
        "start_date": start_date,
        "end_date": end_date,
        "esta_activo": IS_ACTIVE,
        "dias_publicado": f"datediff({end_date}, {start_date})",
    }
