"""Tests for the price models, checking agreement with NumPy least squares and held-out accuracy."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from casalens.cleaning.homes import read_homes
from casalens.pricing import (
    boosted,
    evaluation,
    extensions,
    flags,
    jobs,
    linear,
    requests,
)
from casalens.pricing.boosted import Boosting, PriceModel
from casalens.pricing.comparables import price_from_comparables
from casalens.pricing.features import (
    MODEL_COLUMNS,
    PHYSICAL_FEATURES,
    Features,
    prepare_features,
)
from casalens.pricing.splits import with_folds, with_holdout
from casalens.sources.store import Store
from tests import expected

FAST_BOOSTING = Boosting(trees=2, depth=3)


def design(homes: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(homes)), homes[list(PHYSICAL_FEATURES)]])


def least_squares(homes: pd.DataFrame) -> np.ndarray:
    return np.linalg.lstsq(design(homes), homes.precio_millones)[0]


@pytest.fixture(scope="module")
def train(homes):
    return homes[homes.subset == "train"]


@pytest.fixture(scope="module")
def held_out(homes):
    return homes[homes.subset == "test"]


@pytest.fixture(scope="module")
def baseline(train, held_out):
    return expected.regression_metrics(
        held_out.precio_millones, train.precio_millones.median()
    )


@pytest.fixture(scope="module")
def odd_prepared(spark, odd):
    return prepare_features(read_homes(spark, odd, *MODEL_COLUMNS), main_cities=100)


@pytest.fixture(scope="module")
def flagged(spark, sample, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("flags"))
    jobs.price_flags(spark, sample, output)
    return Store(spark, output).read("flagged_homes")


def test_linear_model_handles_collinear_and_constant_features(spark):
    homes = spark.range(1, 30).selectExpr(
        "id * 10D AS area",
        "id * 1D AS bedrooms",
        "2D AS bathrooms",
        "0 AS es_casa",
        "7 + id * 30D AS precio_millones",
    )
    assert (
        homes.selectExpr(
            f"max(abs({linear.prediction(linear.fit(homes))} - precio_millones))"
        ).first()[0]
        < 1e-8
    )


def test_permutation_importance_does_not_rescore_unchanged_rows(spark):
    def fake_estimate(df, name=boosted.PREDICTION_COL):
        is_unchanged = "feature = 'bedrooms'" if "feature" in df.columns else "false"
        return df.selectExpr(
            "*", f"IF({is_unchanged}, raise_error('estimated again'), area) AS {name}"
        )

    homes = spark.range(500).selectExpr(
        "id", "double(id) AS area", "2D AS bedrooms", "double(id) AS precio_millones"
    )
    model = SimpleNamespace(
        features=Features(["area", "bedrooms"]), estimate=fake_estimate
    )
    area, bedrooms = sorted(evaluation.importances(model, homes).collect())
    assert area == ("area", 500, pytest.approx(2, abs=0.2), pytest.approx(100), 1)
    assert bedrooms == ("bedrooms", 500, 0, 0, 2)


def test_shuffling_within_buckets_is_a_permutation(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "HOMES_PER_DECK", 100)
    permuted_df = evaluation.with_permuted_columns(
        spark.range(1000), ["id"], repeats=2, seed=1
    )
    donors = (
        permuted_df.selectExpr("repeat", "id", "donor.id AS donor")
        .toPandas()
        .pivot(index="id", columns="repeat")
        .donor
    )
    for repeat in (1, 2):
        assert sorted(donors[repeat]) == list(range(1000))
        assert abs(np.corrcoef(donors.index, donors[repeat])[0, 1]) < 0.1
    assert donors[1].eq(donors[2]).mean() < 0.01


def test_additional_features_improve_support_model(spark, sample):
    support = pd.read_parquet(f"{sample}/support_listings.parquet").drop_duplicates()
    prices = (
        support.price[support.area.between(20, 1000) & support.price.between(3e7, 5e9)]
        / 1e6
    )
    metrics = jobs.support_price_model(spark, sample).toPandas().set_index("model")
    assert set(metrics.n_rows) == {len(prices)}
    assert metrics.mape.baseline == pytest.approx(
        expected.regression_metrics(prices, prices.median())["mape"], rel=0.02
    )
    assert (
        metrics.mape.full < metrics.mape.area < metrics.mape.baseline
        and metrics.mape.full < 0.6 * metrics.mape.baseline
    )


def test_reports_match_flagged_homes(flagged):
    homes = flagged.toPandas()
    counts = flags.count_by_label(flagged).toPandas().set_index("estado_precio")
    assert counts.avisos.to_dict() == homes.estado_precio.value_counts().to_dict()
    assert (
        counts.pct.sum() == pytest.approx(100)
        and counts.pct.min() > 10
        and counts.pct[flags.NEAR] > 25
    )
    underpriced_ids = homes.nsmallest(5, ["diferencia_pct", "row_no"]).id.tolist()
    assert [
        row.id for row in sorted(flags.get_most_underpriced(flagged).collect())
    ] == underpriced_ids

    closed = homes[homes.dias_publicado >= 0]
    days_by_label = closed.groupby("estado_precio").dias_publicado
    is_overpriced_slower = (
        days_by_label.median()[flags.ABOVE] - days_by_label.median()[flags.NEAR] > 5
    )
    for row, (label, days) in zip(
        sorted(flags.time_on_market_by_label(flagged).collect()),
        days_by_label,
        strict=True,
    ):
        assert row == (
            label,
            len(days),
            len(closed),
            days.median(),
            pytest.approx(100 * days.gt(180).mean()),
            is_overpriced_slower,
        )


def test_out_of_fold_predictions_have_no_target_leakage(odd_prepared):
    prepared_df, features = odd_prepared
    original_df = with_folds(prepared_df)
    inflated_df = original_df.withColumn(
        "precio_millones", F.expr("precio_millones * IF(fold = 2, 10, 1)")
    )
    before, after = (
        boosted.estimate_out_of_fold(homes, features, FAST_BOOSTING)
        .orderBy("id")
        .toPandas()
        for homes in (original_df, inflated_df)
    )
    assert (
        np.isclose(before.precio_estimado, after.precio_estimado).tolist()
        == before.fold.eq(2).tolist()
    )


@pytest.mark.parametrize(
    "column",
    "precio_m2 segmento dias_publicado diferencia_pct estado_precio precio_estimado z_precio_m2 end_date".split(),
)
def test_features_that_leak_the_target_are_rejected(column):
    with pytest.raises(ValueError, match=column):
        Features(["area", column])


def test_near_price_threshold_is_inclusive(spark):
    prices_df = spark.sql(
        "SELECT explode(array(84.9D, 85, 115, 115.1, NULL)) AS precio_millones, 100D AS precio_estimado"
    )
    labels = [row.estado_precio for row in flags.with_flags(prices_df).collect()]
    assert labels == [flags.BELOW, flags.NEAR, flags.NEAR, flags.ABOVE, None]


def test_save_and_load_preserves_predictions(spark, odd_prepared, tmp_path):
    prepared_df, features = odd_prepared
    model = boosted.fit(prepared_df, features, FAST_BOOSTING)
    model.save(spark, f"{tmp_path}/model")
    predictions = (
        PriceModel.load(spark, f"{tmp_path}/model")
        .estimate(model.estimate(prepared_df, "before"), "after")
        .toPandas()
    )
    assert predictions.before.equals(
        predictions.after
    ) and predictions.ciudad_ml.equals(predictions.ciudad)


def test_suggested_prices_are_close_to_asking_prices(spark, sample, tmp_path):
    scored = (
        jobs.score_price_requests(spark, sample, str(tmp_path))
        .toPandas()
        .set_index("request_id")
    )
    submitted = (
        pd.read_parquet(f"{sample}/price_requests.parquet")
        .drop_duplicates()
        .set_index("request_id")
    )
    valid = submitted.loc[
        expected.result(sample, "valid_requests")["request_id"].to_pylist()
    ]
    assert sorted(scored.index) == sorted(submitted.index)
    assert (
        set(scored.index[scored.valid])
        == set(scored.precio_estimado.dropna().index)
        == set(valid.index)
    )
    asking_prices = valid.asking_price[valid.asking_price >= 3e7] / 1e6
    assert (
        (scored.precio_estimado[asking_prices.index] - asking_prices).abs()
        / asking_prices
    ).median() < 0.3
    model_cities = requests.load_model(Store(spark, str(tmp_path))).features.categories[
        "ciudad_ml"
    ]
    request_cities = submitted.l3.fillna("Sin dato")
    assert (
        scored.ciudad_ml.to_dict()
        == request_cities.where(request_cities.isin(model_cities), "Otras").to_dict()
        and len(model_cities) == 20
    )


def test_comparables_match_brute_force_with_tied_areas(spark, as_if_large):
    rng = np.random.default_rng(5)
    areas = np.repeat(np.arange(40.0, 160.0), rng.integers(0, 14, 120))
    market = {"l3": "Cali", "property_type": "Casa", "bedrooms": 2.0}
    homes = pd.DataFrame(
        {**market, "area": areas, "row_no": rng.permutation(len(areas))}
    )
    homes = homes.assign(
        id=homes.row_no.astype(str), precio_m2=rng.uniform(1e6, 9e6, len(homes))
    )
    price_requests = pd.DataFrame(
        {**market, "area": np.arange(30, 170, 0.25)}
    ).reset_index(names="request_id")
    actual = sorted(
        price_from_comparables(
            spark.createDataFrame(price_requests), spark.createDataFrame(homes)
        ).collect()
    )
    for row, area in zip(actual, price_requests.area, strict=True):
        nearest = (
            homes.assign(gap=(homes.area - area).abs())
            .sort_values(["gap", "row_no"])
            .head(10)
        )
        assert row[1:] == (
            10,
            nearest.id.iloc[0],
            pytest.approx(area * nearest.precio_m2.median() / 1e6),
        )


def test_held_out_prices_do_not_leak_into_training(spark, odd):
    homes = with_holdout(read_homes(spark, odd, *MODEL_COLUMNS, "zona"))
    inflated_df = homes.withColumn(
        "precio_millones", F.expr("precio_millones * IF(is_test, 10, 1)")
    )
    before, after = (
        extensions.run_zone_experiment(df.drop("is_test"), FAST_BOOSTING).select(
            "id", "predicted_city", "predicted_zone"
        )
        for df in (homes, inflated_df)
    )
    expected.assert_same_rows(after, before.toArrow())


def test_boosting_stops_early_when_validation_loss_plateaus(spark):
    price_expr = "area * (2 + pmod(xxhash64(id), 100) / 50) AS precio_millones"
    homes = spark.range(3000).selectExpr("20D + id % 200 AS area", price_expr)
    assert boosted.fit(homes, Features(["area"])).trees.getNumTrees < 5


def test_zone_model_handles_high_cardinality(spark):
    homes = spark.range(400 * 60).selectExpr(
        "id",
        "string(id % 400) AS zone",
        "50D + id % 7 AS area",
        "area * IF(id % 2 = 0, 2, 6) AS precio_millones",
    )
    train_df = homes.where("id >= 400")
    test_df = homes.where("id < 400")
    scored_df = extensions.estimate_with_zones(
        train_df, test_df, Features(["area"]), FAST_BOOSTING
    )
    assert (
        scored_df.where("abs(precio_estimado / precio_millones - 1) < 0.02").count()
        == 400
    )


def test_cities_are_unordered_categories_even_in_small_datasets(spark):
    homes = spark.range(3).selectExpr(
        "string(id) AS city", "50D AS area", "IF(id = 1, 900D, 100D) AS precio_millones"
    )
    features = Features(["area"], {"city": [str(i) for i in range(20)]})
    model = boosted.fit(
        homes, features, Boosting(trees=1, depth=1, homes_per_leaf=0, validate_one_in=1)
    )
    assert [
        row.precio_estimado for row in model.estimate(homes).collect()
    ] == pytest.approx([100, 900, 100])
