"""Pricing jobs. Each reads its input tables from the `source` directory and writes any artifacts to `output`."""

from pyspark.sql import DataFrame, SparkSession

from casalens.cleaning.homes import read_homes
from casalens.market.rotation import DURATION, survival_curve
from casalens.operators.reports import constant_table, summarize
from casalens.pricing import boosted, evaluation, extensions, flags, linear, requests
from casalens.pricing.boosted import PREDICTION_COL, Boosting, PriceModel
from casalens.pricing.comparables import COMPARABLE_COLUMNS, price_from_comparables
from casalens.pricing.features import (
    CITY_COL,
    MODEL_COLUMNS,
    PHYSICAL_FEATURES,
    TARGET,
    prepare_features,
)
from casalens.pricing.learning_curve import EarlyStoppingConfig, fit_with_curve
from casalens.pricing.metrics import regression_metric_exprs, evaluate_models
from casalens.pricing.splits import split_train_test, with_folds, with_holdout
from casalens.sources.scratch import materialize
from casalens.sources.store import Store
from casalens.sources.tables import read_table

_FLAG_COLUMNS = (TARGET, PREDICTION_COL, "diferencia_pct", "estado_precio")


def city_bucket(spark: SparkSession, source: str) -> DataFrame:
    """Return the price model's input, with cities too rare to learn from grouped into one category."""
    prepared, _ = prepare_features(read_homes(spark, source, *MODEL_COLUMNS))
    return prepared.select("id", CITY_COL, *PHYSICAL_FEATURES, TARGET)


def train_test_split(spark: SparkSession, source: str) -> DataFrame:
    """Deterministically assign exactly 20% of homes to the test set, regardless of the export's storage layout."""
    assignments = with_holdout(read_homes(spark, source, "id", "row_no"))
    return assignments.selectExpr("id", "IF(is_test, 'test', 'train') AS subset")


def baseline_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the baseline that always predicts the training median, which any useful model must beat."""
    train, test = split_train_test(read_homes(spark, source, "id", "row_no", TARGET))
    baseline_expr = evaluation.median_price_sql(train)
    metrics = summarize(
        test,
        n_test="count(*)",
        prediction=baseline_expr,
        **regression_metric_exprs(baseline_expr),
    )
    return metrics.select(train.groupBy().count().scalar().alias("n_train"), "*")


def linear_price_model(spark: SparkSession, source: str) -> DataFrame:
    """Fit the linear model and return its coefficients, in millions per square meter, bedroom, bathroom and house."""
    train, _ = split_train_test(read_homes(spark, source, *MODEL_COLUMNS))
    return constant_table(
        spark, linear.fit(train).items(), {"term": "STRING", "coefficient": "DOUBLE"}
    )


def linear_test_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Score the test set with the linear model and flag any negative predictions."""
    train, test = split_train_test(read_homes(spark, source, *MODEL_COLUMNS))
    scored = test.selectExpr(
        "id",
        f"{TARGET} AS actual",
        f"{linear.prediction(linear.fit(train))} AS predicted",
    )
    return scored.selectExpr("*", "(predicted < 0) IS TRUE AS negative")


def linear_cross_validation(spark: SparkSession, source: str) -> DataFrame:
    """Cross-validate the linear model on five contiguous folds to check whether its accuracy depends on the split."""
    return linear.cross_validate(
        with_folds(read_homes(spark, source, "row_no", *PHYSICAL_FEATURES, TARGET))
    )


def model_comparison(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write test metrics for the median baseline, the linear model, and boosted trees without and with the city."""
    prepared, features = prepare_features(read_homes(spark, source, *MODEL_COLUMNS))
    metrics, _ = evaluation.compare_models(
        *split_train_test(prepared), features, boosting
    )
    return Store(spark, output).write("model_metrics", metrics)


def train_price_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schedule: EarlyStoppingConfig = EarlyStoppingConfig(),
) -> DataFrame:
    """Train with early stopping, save the model, test metrics and learning curve, and return the curve."""
    prepared, features = prepare_features(read_homes(spark, source, *MODEL_COLUMNS))
    (train, test), store = split_train_test(prepared), Store(spark, output)
    model, curve = fit_with_curve(train, features, schedule)
    with store.publishing(requests.MODEL_NAME) as path:
        model.save(spark, path)
    store.write(
        "test_metrics",
        evaluate_models(model.estimate(test, "boosted_city"), ["boosted_city"]),
    )
    return store.write("learning_curve", curve)


def _fit_best_model_with_holdout(
    spark: SparkSession, source: str, boosting: Boosting
) -> tuple[PriceModel, DataFrame]:
    prepared, features = prepare_features(read_homes(spark, source, *MODEL_COLUMNS))
    train, test = split_train_test(prepared)
    return boosted.fit(train, features, boosting), test


def boosted_test_predictions(
    spark: SparkSession, source: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return the actual price and the best model's prediction for each home in the test set."""
    model, test = _fit_best_model_with_holdout(spark, source, boosting)
    return model.estimate(test, "predicted").selectExpr(
        "id", CITY_COL, f"{TARGET} AS actual", "predicted"
    )


def permutation_importance(
    spark: SparkSession, source: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Rank the best model's features by permutation importance on the test set."""
    return evaluation.importances(
        *_fit_best_model_with_holdout(spark, source, boosting)
    )


def error_by_price_band(
    spark: SparkSession, source: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Report the best model's test error by price band to show where predictions are least reliable."""
    model, test = _fit_best_model_with_holdout(spark, source, boosting)
    return evaluation.errors_by_band(model.estimate(test))


def price_ranges(
    spark: SparkSession, source: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Compute 80% prediction intervals for the test set, since point estimates overstate the model's precision."""
    prepared, features = prepare_features(read_homes(spark, source, *MODEL_COLUMNS))
    full_train, test = split_train_test(prepared)
    train, calibration = split_train_test(full_train)
    model = boosted.fit(train, features, boosting)
    intervals = evaluation.with_price_range(
        model.estimate(test), model.estimate(calibration)
    )
    return intervals.selectExpr(
        "id",
        TARGET,
        PREDICTION_COL,
        "low",
        "high",
        f"{TARGET} BETWEEN low AND high AS inside",
    )


def zone_price_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Score the test set with and without the zone feature, and write both models' predictions and metrics."""
    scored = extensions.run_zone_experiment(
        read_homes(spark, source, *MODEL_COLUMNS, "zona"), boosting
    )
    prediction_cols = ["predicted_city", "predicted_zone"]
    store = Store(spark, output)
    predictions = store.write(
        "zone_predictions", scored.select("id", TARGET, *prediction_cols)
    )
    store.write("zone_model_metrics", evaluate_models(predictions, prediction_cols))
    return predictions.withColumnRenamed(TARGET, "actual")


def support_price_model(
    spark: SparkSession, source: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Use the second source to measure whether zone, stratum and age would be worth collecting."""
    return extensions.run_second_source_experiment(
        read_table(spark, source, "support_listings"), boosting
    )


def _store_flagged_homes(
    spark: SparkSession, source: str, output: str | None, boosting: Boosting
) -> DataFrame:
    homes = read_homes(spark, source, *MODEL_COLUMNS, "zona", *DURATION)
    return Store(spark, output).write(
        "flagged_homes", flags.flag_by_model(homes, boosting)
    )


def price_flags(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write every home with its out-of-fold prediction, flagging prices that deviate by more than 15%."""
    return _store_flagged_homes(spark, source, output, boosting).select(
        "id", "fold", *_FLAG_COLUMNS
    )


def flag_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write the flagged homes and count them by label to estimate the review workload."""
    return flags.count_by_label(_store_flagged_homes(spark, source, output, boosting))


def most_underpriced(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write the flagged homes and return the five most underpriced, which may be bargains or data errors."""
    return flags.get_most_underpriced(
        _store_flagged_homes(spark, source, output, boosting)
    )


def rotation_by_flag(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write the flagged homes and check whether those priced above the model's prediction stay listed longer."""
    return flags.time_on_market_by_label(
        _store_flagged_homes(spark, source, output, boosting)
    )


def _flag_by_own_city(spark: SparkSession, source: str, *extra_cols: str) -> DataFrame:
    homes = read_homes(spark, source, "id", "ciudad", "area", TARGET, *extra_cols)
    return flags.flag_by_city_rate(homes, materialize(flags.city_rates(homes)))


def median_price_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag homes against their area times the city's median rate, an estimate a seller can check by hand."""
    return _flag_by_own_city(spark, source).select("id", "ciudad", *_FLAG_COLUMNS)


def median_flag_rotation(spark: SparkSession, source: str) -> DataFrame:
    """Check whether homes priced above the city's median rate stay listed longer, independently of any model."""
    return flags.time_on_market_by_label(
        _flag_by_own_city(spark, source, *DURATION)
    ).drop("total_closed")


def time_on_market_by_flag(spark: SparkSession, source: str) -> DataFrame:
    """Estimate a listing survival curve for each city-rate flag, so unsold (censored) overpriced homes are included."""
    return survival_curve(
        _flag_by_own_city(spark, source, "start_date", "end_date", *DURATION),
        "estado_precio",
    )


def score_price_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train the model on all homes, publish and reload it, then write a suggested price for each request."""
    raw_requests = read_table(spark, source, "price_requests")
    store = Store(spark, output)
    requests.publish_model(
        store, read_homes(spark, source, "ciudad", *PHYSICAL_FEATURES, TARGET), boosting
    )
    suggestions = requests.suggest_prices(
        requests.deduplicate_requests(raw_requests), requests.load_model(store)
    )
    return store.write(
        "price_suggestions",
        suggestions.select("request_id", "valid", CITY_COL, PREDICTION_COL),
    )


def comparable_price(spark: SparkSession, source: str) -> DataFrame:
    """Price each valid request from the ten most comparable homes in its city."""
    valid_requests = requests.deduplicate_requests(
        read_table(spark, source, "price_requests").filter(requests.is_valid())
    )
    return price_from_comparables(
        valid_requests, read_homes(spark, source, *COMPARABLE_COLUMNS)
    )
