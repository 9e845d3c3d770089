"""Build the data for the three scatter charts without running the full study."""

from functools import partial

from pyspark.sql import DataFrame

from casalens.market.correlations import is_plotted, scatter_points
from casalens.pricing import boosted
from casalens.pricing.boosted import PREDICTION_COL, Boosting
from casalens.pricing.features import TARGET, prepare_features
from casalens.pricing.splits import with_holdout
from casalens.segments.profiles import NUM_SEGMENTS, build_segmentation
from casalens.segments.scaling import z_scores
from casalens.segments.starts import learn_centres
from casalens.session import run_concurrently
from casalens.sources.scratch import materialize
from casalens.sources.store import Store

SEGMENT_CHART_COLUMNS = ("segmento", "area", TARGET, "precio_m2")


def build_chart_points(homes: DataFrame, boosting: Boosting = Boosting()) -> DataFrame:
    """Materialize all homes with `segmento`, `is_test`, `plotted` and, for the test set, the `predicted` price."""
    prepared_df, features = prepare_features(homes)
    split_df = with_holdout(prepared_df)
    scaling_exprs = z_scores(homes)
    model, [centroids], plotted_condition = run_concurrently(
        homes.sparkSession,
        [
            partial(boosted.fit, split_df.filter("NOT is_test"), features, boosting),
            partial(learn_centres, homes.selectExpr(*scaling_exprs), [NUM_SEGMENTS]),
            partial(is_plotted, homes),
        ],
    )
    predictions_df = model.estimate(
        build_segmentation(homes, scaling_exprs, centroids).label(split_df)
    )
    chart_exprs = (
        "segmento",
        "is_test",
        f"IF(is_test, {PREDICTION_COL}, NULL) AS predicted",
        f"{plotted_condition} AS plotted",
    )
    return materialize(predictions_df.selectExpr(*homes.columns, *chart_exprs))


def write_chart_tables(store: Store, points_df: DataFrame) -> None:
    """Overwrite the three chart tables, using the same names and schemas as the full study."""
    plotted_df = points_df.filter("plotted")
    store.write_all(
        area_sample=lambda: scatter_points(plotted_df),
        test_predictions=lambda: points_df.filter("is_test").selectExpr(
            "id", f"{TARGET} AS actual", "predicted"
        ),
        segment_sample=lambda: scatter_points(
            plotted_df, columns=SEGMENT_CHART_COLUMNS
        ),
    )
