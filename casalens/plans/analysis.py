"""Analysis of the main export. Independent stages run concurrently on a shared cleaned table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casalens.cleaning.homes import clean
from casalens.market.correlations import scatter_points
from casalens.market.exploration import store_market_tables
from casalens.market.prices import CAPITAL
from casalens.operators.reports import constant_table, summarize
from casalens.plans.charts import SEGMENT_CHART_COLUMNS
from casalens.plans.export_tables import store_export_tables
from casalens.pricing import evaluation, flags
from casalens.pricing.boosted import Boosting
from casalens.pricing.features import MODEL_COLUMNS, TARGET, prepare_features
from casalens.pricing.splits import split_train_test
from casalens.scope import HOME_SALES, Scope
from casalens.segments.kmeans import assign
from casalens.segments.profiles import NUM_SEGMENTS, Segmentation, build_segmentation
from casalens.segments.scaling import z_scores
from casalens.segments.silhouette import compare_cluster_counts
from casalens.segments.starts import CLUSTER_COUNTS, learn_centres
from casalens.session import run_concurrently
from casalens.sources.store import Store

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Design:
    """Study settings: market scope, city for the zone ranking, boosting hyperparameters and cluster counts."""

    scope: Scope = HOME_SALES
    city: str = CAPITAL
    boosting: Boosting = Boosting()
    group_counts: Sequence[int] = CLUSTER_COUNTS

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a single row with the settings needed to interpret the results."""
        schema = {
            "city": "STRING",
            "threshold_pct": "DOUBLE",
            "most_trees": "INT",
            "tree_depth": "INT",
        }
        settings = (
            self.city,
            flags.THRESHOLD_PCT,
            self.boosting.trees,
            self.boosting.depth,
        )
        return constant_table(spark, [settings], schema)


@dataclass(frozen=True)
class AnalysisResult:
    """The persisted result `tables` by name, and the `homes` with their price estimate, flag and segment."""

    tables: Tables
    homes: DataFrame


def analyse(
    store: Store, listings: DataFrame, megabytes: float, design: Design = Design()
) -> AnalysisResult:
    """Profile, clean, explore, model, segment and flag an export of size `megabytes`, writing every result table."""
    cleaning_result = clean(listings, scope=design.scope)
    homes = cleaning_result.homes
    (segmentation, segment_tables), *stage_results = run_concurrently(
        store.spark,
        [
            partial(_run_segmentation, store, homes, design.group_counts),
            partial(_run_flagging, store, homes, design.boosting),
            partial(_evaluate_models, store, homes, design.boosting),
            partial(store_market_tables, store, homes, design.city),
            partial(
                store_export_tables,
                store,
                listings,
                cleaning_result,
                megabytes,
                design.scope,
            ),
            partial(store.write_all, area_sample=lambda: scatter_points(homes)),
            partial(store.write_all, design=lambda: design.as_table(store.spark)),
        ],
    )
    tables = {
        name: df
        for stage_tables in (segment_tables, *stage_results)
        for name, df in stage_tables.items()
    }
    return AnalysisResult(tables, segmentation.label(tables["flagged_homes"]))


def _evaluate_models(store: Store, homes: DataFrame, boosting: Boosting) -> Tables:
    prepared_df, features = prepare_features(homes.select(*MODEL_COLUMNS))
    train_df, test_df = split_train_test(prepared_df)
    metrics_df, best_model = evaluation.compare_models(
        train_df, test_df, features, boosting
    )
    n_train = train_df.groupBy().count().scalar().alias("n_train")
    return store.write_all(
        split_sizes=lambda: summarize(test_df, n_test="count(*)").select(
            n_train, "n_test"
        ),
        model_metrics=lambda: metrics_df,
        importances=lambda: evaluation.importances(best_model, test_df),
        test_predictions=lambda: best_model.estimate(test_df, "predicted").selectExpr(
            "id", f"{TARGET} AS actual", "predicted"
        ),
    )


def _run_flagging(store: Store, homes: DataFrame, boosting: Boosting) -> Tables:
    flagged_df = store.write("flagged_homes", flags.flag_by_model(homes, boosting))
    report_tables = store.write_all(
        flag_counts=lambda: flags.count_by_label(flagged_df),
        most_underpriced=lambda: flags.get_most_underpriced(flagged_df),
        flag_rotation=lambda: flags.time_on_market_by_label(flagged_df),
    )
    return {"flagged_homes": flagged_df, **report_tables}


def _run_segmentation(
    store: Store, homes: DataFrame, group_counts: Sequence[int]
) -> tuple[Segmentation, Tables]:
    scaling_exprs = z_scores(homes)
    k_values = sorted({NUM_SEGMENTS, *group_counts})
    scaled_df = homes.selectExpr(*scaling_exprs)
    clusterings = learn_centres(scaled_df, k_values)
    segmentation = build_segmentation(
        homes, scaling_exprs, clusterings[k_values.index(NUM_SEGMENTS)]
    )
    return segmentation, store.write_all(
        k_scan=lambda: compare_cluster_counts(assign(scaled_df, clusterings)),
        segment_profiles=lambda: segmentation.profile,
        segment_sample=lambda: scatter_points(
            segmentation.label(homes), columns=SEGMENT_CHART_COLUMNS
        ),
    )
