"""Experiments with additional features: zone in the main export; zone, stratum and age in the second source."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from casalens.functions.sql import literal
from casalens.market.correlations import filter_valid_support
from casalens.operators.joins import lookup_join
from casalens.operators.medians import summarize_with_medians
from casalens.operators.reports import summarize
from casalens.pricing import boosted
from casalens.pricing.boosted import PREDICTION_COL, Boosting
from casalens.pricing.features import CITY_COL, TARGET, Features, prepare_features
from casalens.pricing.metrics import regression_metric_exprs
from casalens.pricing.splits import NUM_FOLDS, split_train_test
from casalens.session import run_concurrently
from casalens.sources.scratch import materialize
from casalens.sources.tables import require_columns


def compute_zone_premiums(
    train: DataFrame, within: Sequence[str], min_rows: int
) -> DataFrame:
    """Materialize `zone_premium`: each zone's mean log price per square meter minus that of its `within` group.

    This target encoding lets a model use any number of zones as one numeric feature. Zones with fewer than
    `min_rows` rows are dropped, and the rest are shrunk towards 0 as if they had `min_rows` extra rows at
    the group mean.
    """
    zones = materialize(
        summarize(
            train, [*within, "zone"], size="count(*)", total=f"sum(ln({TARGET} / area))"
        )
    )
    window = f"OVER (PARTITION BY {', '.join(within)})" if within else "OVER ()"
    premium = f"(total - size * sum(total) {window} / sum(size) {window}) / (size + {min_rows}) AS zone_premium"
    return materialize(
        zones.selectExpr(*within, "zone", "size", premium)
        .filter(f"size >= {min_rows}")
        .drop("size")
    )


def estimate_with_zones(
    train: DataFrame,
    test: DataFrame,
    features: Features,
    boosting: Boosting,
    within: Sequence[str] = (),
) -> DataFrame:
    """Score `test` using `features` plus the zone premium. The model and premiums are fitted on `train` only."""
    premiums = compute_zone_premiums(train, within, boosting.homes_per_leaf)

    def encode_zones(rows: DataFrame) -> DataFrame:
        return lookup_join(
            rows, premiums, [*within, "zone"], f"area, {TARGET}", "left"
        ).fillna(0.0, "zone_premium")

    model = boosted.fit(
        encode_zones(train),
        Features([*features.numeric, "zone_premium"], features.categories),
        boosting,
    )
    return model.estimate(encode_zones(test))


def run_zone_experiment(homes: DataFrame, boosting: Boosting = Boosting()) -> DataFrame:
    """Score the test set without the zone feature (`predicted_city`) and with it (`predicted_zone`)."""
    prepared, features = prepare_features(
        homes.selectExpr("*", "concat(length(ciudad), ':', ciudad, zona) AS zone")
    )
    train, test = split_train_test(prepared)
    city_model, zone_predictions = run_concurrently(
        homes.sparkSession,
        [
            partial(boosted.fit, train, features, boosting),
            partial(estimate_with_zones, train, test, features, boosting, [CITY_COL]),
        ],
    )
    return city_model.estimate(
        zone_predictions.withColumnRenamed(PREDICTION_COL, "predicted_zone"),
        "predicted_city",
    )


def run_second_source_experiment(
    listings: DataFrame, boosting: Boosting = Boosting()
) -> DataFrame:
    """Cross-validate a median baseline, an area-only model, and a model that adds zone, stratum and age."""
    require_columns(listings, ["zone", "age_years"], "The second source")
    deduplicated = filter_valid_support(listings).distinct()
    rows = materialize(
        deduplicated.selectExpr(
            "*",
            f"price / 1e6 AS {TARGET}",
            f"int(pmod(xxhash64(*), {NUM_FOLDS})) AS fold",
        )
    )
    tasks = {
        "baseline": partial(_with_training_median, rows),
        "area": partial(
            boosted.estimate_out_of_fold, rows, Features(["area"]), boosting
        ),
        "full": partial(
            _predict_out_of_fold_with_zones,
            rows,
            Features(["area", "stratum", "age_years"]),
            boosting,
        ),
    }
    metrics = regression_metric_exprs(PREDICTION_COL)
    scores = (
        summarize(
            scored,
            model=literal(name),
            n_rows="count(*)",
            mae=metrics["mae"],
            mape=metrics["mape"],
        )
        for name, scored in zip(
            tasks, run_concurrently(listings.sparkSession, tasks.values())
        )
    )
    return reduce(DataFrame.unionByName, scores)


def _predict_out_of_fold_with_zones(
    rows: DataFrame, features: Features, boosting: Boosting
) -> DataFrame:
    splits = (
        (rows.filter(f"fold <> {fold}"), rows.filter(f"fold = {fold}"))
        for fold in range(NUM_FOLDS)
    )
    tasks = [
        partial(estimate_with_zones, train, test, features, boosting)
        for train, test in splits
    ]
    return reduce(DataFrame.unionByName, run_concurrently(rows.sparkSession, tasks))


def _with_training_median(rows: DataFrame) -> DataFrame:
    """Add a baseline prediction to each row: the median price of the other folds."""
    scored_fold_expr = (
        f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold)) AS scored_fold"
    )
    medians = summarize_with_medians(
        rows.selectExpr(scored_fold_expr, TARGET), ["scored_fold"], {"guess": TARGET}
    )
    median_by_fold = dict(medians.collect())
    median_literals = ", ".join(
        f"double({literal(median_by_fold.get(fold))})" for fold in range(NUM_FOLDS)
    )
    return rows.selectExpr("*", f"array({median_literals})[fold] AS {PREDICTION_COL}")
