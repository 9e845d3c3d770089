"""Model comparison, error analysis, prediction intervals and feature importance on held-out data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from casalens.functions.sql import literal, percent, records
from casalens.operators.quantiles import quantiles
from casalens.operators.reports import with_rank, summarize
from casalens.pricing import boosted, linear
from casalens.pricing.boosted import PREDICTION_COL, Boosting, PriceModel
from casalens.pricing.features import TARGET, Features
from casalens.pricing.metrics import regression_metric_exprs, evaluate_models
from casalens.scope import Range
from casalens.session import run_concurrently
from casalens.sources.scratch import materialize

# Lower bounds of the price bands, in millions.
PRICE_BANDS = (0, 200, 500, 1000)

HOMES_PER_DECK = 50_000


def median_price_sql(homes: DataFrame) -> str:
    """Return SQL for the baseline model, which always predicts the exact median price of `homes`."""
    [median] = quantiles(homes, TARGET, [0.5])
    return f"double({literal(median)})"


def compare_models(
    train: DataFrame,
    test: DataFrame,
    features: Features,
    boosting: Boosting = Boosting(),
) -> tuple[DataFrame, PriceModel]:
    """Return test metrics for four models of increasing complexity, and the last model, which uses all `features`."""
    baseline, coefficients, (numeric_model, full_model) = run_concurrently(
        train.sparkSession,
        [
            lambda: median_price_sql(train),
            lambda: linear.fit(train),
            lambda: boosted.fit_without_and_with_categories(train, features, boosting),
        ],
    )
    scored = test.selectExpr(
        "*", f"{baseline} AS baseline", f"{linear.prediction(coefficients)} AS linear"
    )
    scored = full_model.estimate(
        numeric_model.estimate(scored, "boosted"), "boosted_city"
    )
    return (
        evaluate_models(scored, ["baseline", "linear", "boosted", "boosted_city"]),
        full_model,
    )


def errors_by_band(scored: DataFrame, bands: Sequence[int] = PRICE_BANDS) -> DataFrame:
    """Compute bias, MAE and MAPE for each band of the actual price."""
    branches = " ".join(
        f"WHEN {TARGET} >= {bound} THEN {bound}"
        for bound in sorted(bands, reverse=True)
    )
    metrics = regression_metric_exprs(PREDICTION_COL)
    return summarize(
        scored.selectExpr("*", f"CASE {branches} END AS band_from"),
        ["band_from"],
        homes="count(*)",
        mean_actual=f"avg({TARGET})",
        bias=f"avg({PREDICTION_COL} - {TARGET})",
        mae=metrics["mae"],
        mape=metrics["mape"],
    )


def with_price_range(
    scored: DataFrame, calibration: DataFrame, levels: Range = Range(0.1, 0.9)
) -> DataFrame:
    """Add the prediction interval bounds `low` and `high`, using split conformal prediction.

    Each prediction is scaled by the quantiles, at `levels`, of the actual-to-predicted price ratio in
    `calibration`. The calibration set must not overlap the model's training data.
    """
    low, high = quantiles(
        materialize(calibration.selectExpr(f"{TARGET} / {PREDICTION_COL} AS ratio")),
        "ratio",
        levels,
    )
    return scored.selectExpr(
        "*",
        f"{PREDICTION_COL} * {literal(low)} AS low",
        f"{PREDICTION_COL} * {literal(high)} AS high",
    )


def with_permuted_columns(
    homes: DataFrame, columns: Sequence[str], repeats: int, seed: int
) -> DataFrame:
    """Return each home once per `repeat`, with the `columns` of another random home in the `donor` struct.

    Rows are hashed into task-sized buckets, and each takes its values from the next row in its bucket,
    wrapping around at the end. Every row is a donor exactly once, so this is a permutation without a global sort.
    """
    num_buckets = max(1, math.ceil(homes.count() / HOMES_PER_DECK))
    hashed = homes.selectExpr(
        "*", f"explode(sequence(1, {repeats})) AS repeat"
    ).selectExpr("*", f"xxhash64({seed}, repeat, id) AS draw")
    window = f"OVER (PARTITION BY pmod(draw, {num_buckets}), repeat ORDER BY draw, id)"
    struct_expr = f"struct({', '.join(columns)})"
    return hashed.selectExpr(
        "*",
        f"coalesce(lead({struct_expr}) {window}, first({struct_expr}) {window}) AS donor",
    )


def importances(
    model: PriceModel, test: DataFrame, repeats: int = 5, seed: int = 42
) -> DataFrame:
    """Compute permutation importance: the mean drop in R-squared on all of `test` when a single feature is permuted.

    Rows whose value is unchanged by the permutation reuse their prediction, so Spark only rescores the rest.
    """
    feature_names = model.features.names
    variants = records(
        {
            "feature": literal(permuted_col),
            "is_unchanged": f"donor.{permuted_col} <=> {permuted_col}",
            **{
                name: f"donor.{name}" if name == permuted_col else name
                for name in feature_names
            },
        }
        for permuted_col in feature_names
    )
    permuted = with_permuted_columns(
        model.estimate(test, "untouched"), feature_names, repeats, seed
    )
    scored = model.estimate(
        permuted.selectExpr(TARGET, "untouched", f"inline({variants})")
    )
    r2_drops = summarize(
        scored.selectExpr(
            TARGET,
            "feature",
            "untouched",
            f"IF(is_unchanged, untouched, {PREDICTION_COL}) AS shuffled",
        ),
        ["feature"],
        n_rows=f"count(*) DIV {repeats}",
        r2_drop=f"{regression_metric_exprs('untouched')['r2']} - {regression_metric_exprs('shuffled')['r2']}",
    )
    share_expr = percent("greatest(r2_drop, 0)", "sum(greatest(r2_drop, 0)) OVER ()")
    return with_rank(
        r2_drops.selectExpr("*", f"{share_expr} AS share_pct"), "r2_drop DESC, feature"
    )
