"""Serve sellers' price requests using the published model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casalens.functions.listing import coalesce_unknown
from casalens.pricing import boosted
from casalens.pricing.boosted import PREDICTION_COL, Boosting, PriceModel
from casalens.pricing.features import CITY_COL, prepare_features, with_city_category
from casalens.scope import HOME_SALES, Scope
from casalens.sources.store import Store

MODEL_NAME = "price_model"

PROPERTY_COLUMNS = ("l3", "property_type", "area", "bedrooms", "bathrooms")


def is_valid(scope: Scope = HOME_SALES) -> str:
    """Return a SQL condition that is true for requests describing a home within the training ranges."""
    return f"({scope.is_home} AND {scope.area.holds('area')} AND {scope.has_plausible_rooms}) IS TRUE"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Select the request id and property columns and drop duplicates. Retries are exact duplicates."""
    return requests.select("request_id", *PROPERTY_COLUMNS).distinct()


def publish_model(
    store: Store, homes: DataFrame, config: Boosting = Boosting()
) -> None:
    """Train the model on all homes and publish it with its city categories."""
    with store.publishing(MODEL_NAME) as path:
        boosted.fit(*prepare_features(homes), config).save(store.spark, path)


def load_model(store: Store) -> PriceModel:
    """Load the latest published model from `store`."""
    return PriceModel.load(store.spark, store.require(MODEL_NAME))


def suggest_prices(
    requests: DataFrame, model: PriceModel, scope: Scope = HOME_SALES
) -> DataFrame:
    """Add `valid`, the city category and the predicted price (null if invalid) to batch or streaming requests."""
    features_df = requests.selectExpr(
        "*",
        f"{is_valid(scope)} AS valid",
        f"{coalesce_unknown('l3')} AS ciudad",
        f"int({scope.is_house}) AS es_casa",
    )
    predictions_df = model.estimate(
        with_city_category(features_df, model.features.categories[CITY_COL])
    )
    return predictions_df.withColumn(
        PREDICTION_COL, F.expr(f"IF(valid, {PREDICTION_COL}, NULL)")
    )
