"""Feature scaling for segmentation."""

from pyspark.sql import DataFrame

from casalens.functions.sql import literal, is_non_constant
from casalens.operators.reports import summarize

FEATURES = ("area", "precio_m2", "bedrooms", "bathrooms")
SCALED_COLUMNS = tuple(f"z_{name}" for name in FEATURES)

# Maps each feature to its (mean, standard deviation).
Scales = dict[str, tuple[float | None, float]]


def fit_scales(df: DataFrame) -> Scales:
    """Compute the mean and population standard deviation of each feature.

    The standard deviation is 0 for a constant feature, and the mean is None for empty input.
    """
    stat_exprs = (
        f"struct(avg({x}), IF({is_non_constant(x)}, stddev_pop({x}), 0D))"
        for x in FEATURES
    )
    return dict(zip(FEATURES, map(tuple, df.selectExpr(*stat_exprs).first())))


def scaled_feature_exprs(scales: Scales) -> list[str]:
    """Build the select expressions for `SCALED_COLUMNS`. Constant features are scaled to 0."""
    return [
        (
            f"({feature} - {literal(mean)}) / {literal(stddev)} AS {column}"
            if stddev
            else f"0D AS {column}"
        )
        for feature, column, (mean, stddev) in zip(
            FEATURES, SCALED_COLUMNS, map(scales.get, FEATURES)
        )
    ]


def z_scores(df: DataFrame) -> list[str]:
    """Fit the scales on `df` and return the select expressions for `SCALED_COLUMNS`."""
    return scaled_feature_exprs(fit_scales(df))


def standardize(df: DataFrame) -> DataFrame:
    """Append the standardized features to `df` as `SCALED_COLUMNS`."""
    return df.selectExpr("*", *z_scores(df))


def aggregate_to_grid(
    points: DataFrame, num_bins: int, *keys: str, **aggregates: str
) -> DataFrame:
    """Aggregate points by `keys` and grid `cell` into a count (`homes`), feature means and any `aggregates`.

    The grid is sparse and has (num_bins + 2) ** 4 cells regardless of the input. Bins are narrowest
    near the mean, where the data is densest, and the outermost bins are unbounded.
    """
    bin_exprs = (
        f"width_bucket(asinh({column}), -3, 3, {num_bins})" for column in SCALED_COLUMNS
    )
    cell_expr = " + ".join(
        f"{bin_expr} * {(num_bins + 2) ** i}" for i, bin_expr in enumerate(bin_exprs)
    )
    mean_exprs = {column: f"avg({column})" for column in SCALED_COLUMNS}
    binned_df = points.selectExpr("*", f"{cell_expr} AS cell")
    return summarize(
        binned_df, [*keys, "cell"], homes="count(*)", **aggregates, **mean_exprs
    )
