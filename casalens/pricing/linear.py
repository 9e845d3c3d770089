"""The linear price model.

Least squares only needs the sufficient statistics X'X and X'y, which Spark aggregates in one scan.
They are additive across folds, so all cross-validation models share that scan.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from casalens.functions.sql import literal
from casalens.operators.reports import summarize
from casalens.pricing.features import PHYSICAL_FEATURES, TARGET
from casalens.pricing.metrics import regression_metric_exprs

TERMS = {"intercept": "1D", **{name: name for name in PHYSICAL_FEATURES}}

Coefficients = dict[str, float | None]


def _compute_normal_equations(
    homes: DataFrame, keys: list[str]
) -> dict[tuple, np.ndarray]:
    """Return the augmented matrix [X'X | X'y] for each grouping key."""
    pairs = product(TERMS.values(), [*TERMS.values(), TARGET])
    sum_exprs = ", ".join(
        f"coalesce(sum(double({left}) * {right}), 0D)" for left, right in pairs
    )
    rows = summarize(homes, keys, sums=f"array({sum_exprs})").collect()
    return {row[:-1]: np.reshape(row.sums, (len(TERMS), -1)) for row in rows}


def _solve_normal_equations(matrices: list[np.ndarray]) -> Coefficients:
    """Solve the normal equations on unit-scaled columns, taking the minimum-norm solution if they are collinear."""
    augmented = np.sum(matrices, axis=0)
    if not augmented.any():
        return dict.fromkeys(TERMS)
    gram, moment = augmented[:, :-1], augmented[:, -1]
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    solution = np.linalg.lstsq(
        gram / np.outer(scale, scale), moment / scale, rcond=1e-11
    )[0]
    return dict(zip(TERMS, (solution / scale).tolist()))


def fit(homes: DataFrame) -> Coefficients:
    """Return each term's least-squares coefficient in millions per unit. All are None if `homes` is empty."""
    return _solve_normal_equations(list(_compute_normal_equations(homes, []).values()))


def prediction(coefficients: Coefficients) -> str:
    """Return the model's prediction as a SQL expression. Negative values are deliberately not clipped."""
    terms = (
        f"{literal(coefficients[term])} * {column}" for term, column in TERMS.items()
    )
    return f"double({' + '.join(terms)})"


def cross_validate(homes: DataFrame) -> DataFrame:
    """Compute regression metrics for each `fold` of `homes`, using a model fitted on the remaining folds."""
    fold_matrices = {
        fold: matrix
        for (fold,), matrix in _compute_normal_equations(homes, ["fold"]).items()
    }
    prediction_expr = "double(NULL)"
    for fold in fold_matrices:
        model = _solve_normal_equations(
            [
                matrix
                for other_fold, matrix in fold_matrices.items()
                if other_fold != fold
            ]
        )
        prediction_expr = f"IF(fold = {fold}, {prediction(model)}, {prediction_expr})"
    scored = homes.selectExpr("fold", TARGET, f"{prediction_expr} AS predicted")
    return summarize(
        scored, ["fold"], homes="count(*)", **regression_metric_exprs("predicted")
    )
