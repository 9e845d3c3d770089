"""Regression metrics for price predictions, as SQL aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casalens.functions.sql import literal, is_non_constant
from casalens.operators.reports import tabulate
from casalens.pricing.features import TARGET


def regression_metric_exprs(predicted: str, actual: str = TARGET) -> dict[str, str]:
    """Return SQL aggregate expressions for R-squared, RMSE, MAE and MAPE."""
    error = f"({predicted} - {actual})"
    mse = f"avg({error} * {error})"
    return {
        "r2": f"IF({is_non_constant(actual)}, 1 - try_divide({mse}, var_pop({actual})), NULL)",
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs({error}))",
        "mape": f"100 * avg(try_divide(abs({error}), {actual}))",
    }


def evaluate_models(scored: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Return one row of metrics per model. `scored` must have a prediction column named after each model."""
    return tabulate(
        scored,
        (
            {
                "model": literal(name),
                "n_test": "count(*)",
                **regression_metric_exprs(name),
                "negatives": f"count_if({name} < 0)",
            }
            for name in model_names
        ),
    )
