"""Exact medians per group, for groups of any size.

Spark's `median` buffers every distinct value of a group in one task. Clamping values to an interval
around the median leaves the result unchanged but removes nearly all distinct values. For groups too
large for one task, that interval is first computed from histograms.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casalens.operators.joins import lookup_join
from casalens.operators.quantiles import FAN_OUT, linear_bin, magnitude_bin
from casalens.operators.reports import summarize
from casalens.sources.scratch import materialize

VALUES_PER_GROUP = 50_000

# Include the input partition ID in the salt so that a frequently repeated value is spread across tasks.
_REPARTITION_KEYS = "*, spark_partition_id()"


def summarize_with_medians(
    df: DataFrame, keys: Sequence[str], medians: Mapping[str, str], /, **aggregates: str
) -> DataFrame:
    """Return one row per key with the SQL `aggregates`, followed by the exact `medians` of finite, non-null values.

    `df` is scanned more than once, so it should be a table or a cheap projection of one.
    """
    df = df.selectExpr(
        "*", *(f"double({expr}) AS _{name}" for name, expr in medians.items())
    )
    if not df.groupBy(*keys).count().filter(f"count > {VALUES_PER_GROUP}").isEmpty():
        for name in medians:
            df = _clamp_to_median_interval(df, keys, f"_{name}")
    return summarize(
        df, keys, **aggregates, **{name: f"median(_{name})" for name in medians}
    )


def _clamp_to_median_interval(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Clamp `column` so each group has at most `VALUES_PER_GROUP` distinct values, preserving its median."""
    values = df.selectExpr(*keys, f"{column} AS value").filter("value IS NOT NULL")
    intervals = _find_median_intervals(values, keys, magnitude_bin("value"))
    refined_bin = (
        f"CASE WHEN value < _low THEN -1 WHEN value > _high THEN {FAN_OUT + 1} "
        f"WHEN _low = _high THEN 0 ELSE {linear_bin('value', '_low', '_high')} END"
    )
    while not intervals.filter("crowded").isEmpty():
        intervals = _find_median_intervals(
            lookup_join(values, intervals, keys, _REPARTITION_KEYS), keys, refined_bin
        )
    clamp_expr = f"CASE WHEN {column} < _low THEN _low WHEN {column} > _high THEN _high ELSE {column} END"
    with_bounds = lookup_join(
        df, intervals.drop("crowded"), keys, _REPARTITION_KEYS, how="left"
    )
    return with_bounds.withColumn(column, F.expr(clamp_expr)).drop("_low", "_high")


def _find_median_intervals(
    values: DataFrame, keys: Sequence[str], cell: str
) -> DataFrame:
    """Find each large group's tightest interval containing both middle values, from a histogram binned by `cell`."""
    binned = values.selectExpr(*keys, "value", f"{cell} AS cell")
    histogram = summarize(
        binned, [*keys, "cell"], low="min(value)", high="max(value)", size="count(*)"
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(size) OVER ({partition_clause}) AS total",
        f"sum(size) OVER ({partition_clause} ORDER BY cell) AS reached",
        f"lead(low) OVER ({partition_clause} ORDER BY cell) AS next_low",
    )
    median_bins = cumulative.filter(
        f"total > {VALUES_PER_GROUP} AND 2 * reached >= total AND 2 * (reached - size) < total"
    )
    # If a bin ends exactly at the midpoint, the two middle values are its maximum and the next bin's minimum.
    ends_at_midpoint = "2 * reached = total"
    return materialize(
        median_bins.selectExpr(
            *keys,
            f"IF({ends_at_midpoint}, high, low) AS _low",
            f"IF({ends_at_midpoint}, next_low, high) AS _high",
            f"NOT {ends_at_midpoint} AND low < high AND size > {VALUES_PER_GROUP} AS crowded",
        )
    )
