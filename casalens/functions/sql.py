"""Helpers for building Spark SQL literals and general-purpose expressions."""

import math
from collections.abc import Iterable, Mapping

# Also escape dollar signs to prevent Spark variable substitution of "${...}" in values.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | float | None) -> str:
    """Format a Python value as a SQL literal. Floats become full-precision doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Return a predicate that checks `value` is one of the strings in `choices`."""
    literals = ", ".join(map(literal, choices))
    return f"{value} IN ({literals})" if literals else "false"


def records(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an array of structs, with one struct per mapping of field names to expressions."""
    structs = (
        ", ".join(f"{expr} AS {name}" for name, expr in row.items()) for row in rows
    )
    return "array(" + ", ".join(f"struct({fields})" for fields in structs) + ")"


def percent(numerator: str, denominator: str = "count(*)") -> str:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def log_bucket(value: str, resolution: int) -> str:
    """Map `value` to a monotonic log-scale bucket with relative width about 1 / `resolution`. Requires no bounds."""
    return f"floor(signum({value}) * log1p(abs(double({value}))) * {resolution})"


def is_non_constant(value: str) -> str:
    """Return an aggregate predicate that checks `value` varies. A constant's computed variance may not be exactly 0."""
    return f"min({value}) < max({value})"


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation of two non-null columns, or null rather than an error if it is undefined."""
    ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({is_non_constant(x)} AND {is_non_constant(y)}, greatest(-1D, least(1D, {ratio})), NULL)"
