"""Tests for early stopping and for consistency between the learning curve and the saved model."""

import numpy as np
import pytest

from casalens.cleaning.homes import read_homes
from casalens.pricing.features import CITY_COL, MODEL_COLUMNS, prepare_features
from casalens.pricing.jobs import train_price_model
from casalens.pricing.learning_curve import EarlyStoppingConfig
from casalens.pricing.requests import load_model
from casalens.pricing.splits import split_train_test
from casalens.sources.store import Store
from tests import expected


@pytest.mark.parametrize(
    ("losses", "last"),
    [
        ([], 0),
        ([5, 4, 3, 2, 1], 5),
        ([5, 5, 5, 1], 3),
        ([5, 4, 6, 3, 4, 4, 1], 6),
        ([5, 4.5, 4.5, 1], 3),
    ],
)
def test_training_stops_when_patience_is_exhausted(losses, last):
    assert EarlyStoppingConfig(patience=2, least_gain=0.5).last_round(losses) == last


def test_final_round_losses_match_saved_model(spark, sample, tmp_path):
    curve = (
        train_price_model(spark, sample, str(tmp_path)).toPandas().sort_values("round")
    )
    store = Store(spark, str(tmp_path))
    last_round = curve.iloc[-1]
    assert (
        curve["round"].tolist() == list(range(1, len(curve) + 1))
        and curve.fit_loss.is_monotonic_decreasing
    )
    assert len(curve) == min(
        100, EarlyStoppingConfig().last_round([*curve.validation_loss, 0])
    )

    model = load_model(store)
    train_df, test_df = split_train_test(
        prepare_features(read_homes(spark, sample, *MODEL_COLUMNS))[0]
    )
    fit, validation, held_out = (
        model.estimate(df).toPandas()
        for df in (*split_train_test(train_df, 10), test_df)
    )
    assert (last_round.n_fit, last_round.n_validation) == (
        len(fit),
        -(-train_df.count() // 10),
    )
    for split, loss in (
        (fit, last_round.fit_loss),
        (validation, last_round.validation_loss),
    ):
        errors = np.log1p(split.precio_estimado) - np.log1p(split.precio_millones)
        assert loss == pytest.approx(np.square(errors).mean() / 2)
    baseline_errors = (
        np.log1p(validation.precio_millones) - np.log1p(fit.precio_millones).mean()
    )
    assert (
        last_round.validation_loss < 0.3 * np.square(baseline_errors).mean() / 2
        and len(model.features.categories[CITY_COL]) == 20
    )
    metrics = expected.regression_metrics(
        held_out.precio_millones, held_out.precio_estimado
    )
    assert store.read("test_metrics").select(
        *metrics
    ).first().asDict() == pytest.approx(metrics)
