"""Boosted model training with patience-based early stopping and a per-round learning curve."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from casalens.operators.reports import constant_table
from casalens.pricing import boosted
from casalens.pricing.boosted import Boosting, PriceModel
from casalens.pricing.features import Features
from casalens.pricing.splits import split_train_test
from casalens.session import run_concurrently

_CURVE_SCHEMA = {
    "round": "INT",
    "n_fit": "BIGINT",
    "n_validation": "BIGINT",
    "fit_loss": "DOUBLE",
    "validation_loss": "DOUBLE",
}


@dataclass(frozen=True)
class EarlyStoppingConfig:
    """Settings for up to `rounds` boosting rounds with early stopping.

    Training stops once `patience` consecutive rounds fail to lower the validation loss by more than `least_gain`.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    depth: int = 5
    validate_one_in: int = 10
    patience: int = 10
    least_gain: float = 1e-7

    def last_round(self, losses: Sequence[float]) -> int:
        """Return the 1-based round after which training stops, given the validation loss for each round."""
        for round_num in range(self.patience + 1, len(losses) + 1):
            reference_loss, *recent_losses = losses[
                round_num - self.patience - 1 : round_num
            ]
            if min(recent_losses) >= reference_loss - self.least_gain:
                return round_num
        return len(losses)


def fit_with_curve(
    train: DataFrame,
    features: Features,
    config: EarlyStoppingConfig = EarlyStoppingConfig(),
) -> tuple[PriceModel, DataFrame]:
    """Return a fitted model and its per-round training and validation loss, half the MSE of ln(1 + price).

    Spark ML initializes with a tree that has no shrinkage, which is not counted as a round. Its built-in early
    stopping has no patience setting, so all rounds are trained and the model is truncated at the stopping round.
    With fewer than two homes, the model has no trees and the curve is empty.
    """
    spark = train.sparkSession
    splits = split_train_test(train, config.validate_one_in)
    boosting = Boosting(
        config.rounds + 1, config.depth, config.learning_rate / 2, validate_one_in=None
    )
    model = boosted.fit(splits[0], features, boosting)
    if model.trees is None:
        return model, constant_table(spark, [], _CURVE_SCHEMA)
    tasks = [
        *(split.count for split in splits),
        *(partial(model.losses, split) for split in splits),
    ]
    n_fit, n_validation, fit_losses, validation_losses = run_concurrently(spark, tasks)
    last_round = config.last_round(validation_losses[1:])
    rows = (
        (i, n_fit, n_validation, fit_losses[i], validation_losses[i])
        for i in range(1, last_round + 1)
    )
    return model.first_trees(last_round + 1), constant_table(spark, rows, _CURVE_SCHEMA)
