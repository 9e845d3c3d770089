"""Exact order statistics of a column, computed by iterative histogram refinement instead of a global sort.

Each pass is a scan with a map-side aggregate that returns a few thousand counts, and splits the
bin containing each target rank into `FAN_OUT` sub-bins. Two or three passes are enough for millions
of rows, and four for tens of billions.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from casalens.functions.sql import literal, log_bucket
from casalens.operators.reports import summarize
from casalens.sources.scratch import materialize

FAN_OUT = 4096


class HistogramBin(NamedTuple):
    """A histogram bin containing `size` values from `low` to `high`, inclusive."""

    low: float
    high: float
    size: int


class RankLocation(NamedTuple):
    """The bin (`cell`) that contains a rank, and the rank's zero-based `offset` within it."""

    cell: HistogramBin
    offset: int


def magnitude_bin(value_expr: str) -> str:
    """Return SQL for a value's log-scale bin, used in the first pass when no bounds are known yet."""
    return log_bucket(value_expr, 64)


def linear_bin(value_expr: str, low: str, high: str) -> str:
    """Return SQL for a value's equal-width bin, from 0 to `FAN_OUT`. `low` and `high` must differ."""
    return f"floor(({value_expr} - {low}) / ({high} - {low}) * {FAN_OUT})"


def _histogram(values_df: DataFrame, bin_expr: str) -> list[HistogramBin]:
    binned_df = values_df.selectExpr("value", f"{bin_expr} AS cell")
    histogram_df = summarize(
        binned_df, ["cell"], low="min(value)", high="max(value)", size="count(*)"
    )
    return sorted(
        HistogramBin(*row[1:]) for row in histogram_df.collect() if row.cell is not None
    )


def _locate_rank(bins: Sequence[HistogramBin], rank: int) -> RankLocation:
    for bin_ in bins:
        if rank < bin_.size:
            return RankLocation(bin_, rank)
        rank -= bin_.size
    raise RuntimeError("The table changed between two passes over it.")


def _select_ranks(
    df: DataFrame, value_expr: str, ranks_fn: Callable[[int], Sequence[int]]
) -> tuple[int, list[RankLocation]]:
    """Count the non-null values, and resolve each rank in `ranks_fn(count)` to a bin with one distinct value."""
    values_df = df.selectExpr(f"{value_expr} AS value")
    bins = _histogram(values_df, magnitude_bin("value"))
    count = sum(bin_.size for bin_ in bins)
    locations = [_locate_rank(bins, rank) for rank in ranks_fn(count)] if count else []
    while unresolved_bins := sorted(
        {bin_ for bin_, _ in locations if bin_.low < bin_.high}
    ):
        branches = " ".join(
            f"WHEN value BETWEEN {literal(low)} AND {literal(high)} "
            f"THEN {index * (FAN_OUT + 1)} + {linear_bin('value', literal(low), literal(high))}"
            for index, (low, high, _) in enumerate(unresolved_bins)
        )
        sub_bins = _histogram(values_df, f"CASE {branches} END")
        children_by_bin = {
            bin_: [child for child in sub_bins if bin_.low <= child.low <= bin_.high]
            for bin_ in unresolved_bins
        }
        locations = [
            _locate_rank(children_by_bin.get(bin_, [bin_]), offset)
            for bin_, offset in locations
        ]
    return count, locations


def values_at_ranks(
    df: DataFrame, value_expr: str, ranks_fn: Callable[[int], Sequence[int]]
) -> list[float]:
    """Return the values at zero-based ascending ranks `ranks_fn(n)` among the n non-null values, or [] if n is 0."""
    return [
        location.cell.low for location in _select_ranks(df, value_expr, ranks_fn)[1]
    ]


def quantiles(
    df: DataFrame, value_expr: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return exact quantiles, linearly interpolated at position p * (n - 1). Each is None if there are no values."""

    def get_positions(count: int) -> list[Fraction]:
        return [
            Fraction(str(probability)) * (count - 1) for probability in probabilities
        ]

    def get_bounding_ranks(count: int) -> list[int]:
        return [
            round_fn(position)
            for position in get_positions(count)
            for round_fn in (math.floor, math.ceil)
        ]

    count, locations = _select_ranks(df, value_expr, get_bounding_ranks)
    if not count:
        return [None] * len(probabilities)
    bounds = [location.cell.low for location in locations]
    return [
        lower + (upper - lower) * float(position % 1)
        for position, lower, upper in zip(
            get_positions(count), bounds[::2], bounds[1::2]
        )
    ]


def bottom_n_condition(
    df: DataFrame, order_by: Sequence[str], limit_fn: Callable[[int], int]
) -> str:
    """Return a SQL predicate matching exactly the first `limit_fn(n)` of n rows, or all rows if the limit exceeds n.

    `order_by` lists non-null numeric expressions that together form a unique sort key. Later expressions
    are evaluated only to break ties at the cutoff. Each is computed once and materialized, since
    hashing costs far more than scanning the resulting values.
    """
    sort_expr, *tie_breakers = order_by
    values_df = materialize(df.selectExpr(f"{sort_expr} AS value"))
    _, locations = _select_ranks(
        values_df,
        "value",
        lambda count: [min(limit_fn(count), count) - 1] if limit_fn(count) else [],
    )
    if not locations:
        return "false"
    [(cutoff_bin, offset)] = locations
    cutoff = literal(cutoff_bin.low)
    if offset + 1 == cutoff_bin.size:
        return f"({sort_expr} <= {cutoff})"
    tie_condition = bottom_n_condition(
        df.filter(f"{sort_expr} = {cutoff}"), tie_breakers, lambda _: offset + 1
    )
    return f"({sort_expr} < {cutoff} OR ({sort_expr} = {cutoff} AND {tie_condition}))"


def digest_order(text_expr: str) -> list[str]:
    """Return numeric sort keys for `bottom_n_condition` that order rows by the full MD5 hex digest of `text_expr`."""
    return [
        f"bigint(conv(substr(md5({text_expr}), {start}, 15), 16, 10))"
        for start in (1, 16, 31)
    ]
