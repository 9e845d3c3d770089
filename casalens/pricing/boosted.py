"""The boosted price model: Spark ML gradient-boosted trees that learn ln(1 + price in millions).

Trees only see binned features, and under squared loss, rows with identical bins are equivalent to a
single row with their mean label, weighted by their count. One scan pre-aggregates the homes into
these weighted rows ("cells"), and boosting, which makes one pass per tree level, runs on the cells.
Every home contributes, but the number of cells levels off as the data grows.
"""

import json
import math
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casalens.functions.sql import literal, log_bucket
from casalens.operators.reports import summarize
from casalens.pricing.features import TARGET, Features
from casalens.pricing.splits import NUM_FOLDS
from casalens.session import run_concurrently
from casalens.sources import files
from casalens.sources.scratch import materialize

PREDICTION_COL = "precio_estimado"

MAX_BINS = 256
CELLS_PER_TASK = 20_000

# Start from a price proportional to the area, so the trees don't have to approximate that trend with splits.
_BASE_SCORE = "log1p(area)"
_LABEL = f"log1p({TARGET}) - {_BASE_SCORE}"

# Log bins of width 1/64 cover plausible areas in just under MAX_BINS bins. Saved models depend on both values.
_BIN_STEPS = 64
_MISSING_BIN = -1_000_000

# Lower bound, in millions, that keeps predictions positive for out-of-distribution features.
_MIN_PREDICTION = 1.0


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for boosting up to `trees` trees.

    With Spark's squared loss, the effective learning rate is twice `step_size`.

    One in `validate_one_in` training rows is held out for validation, and boosting stops early once a
    tree's relative improvement in validation error falls below `tolerance`. Set `validate_one_in` to
    None to train on all rows without early stopping.
    """

    trees: int = 100
    depth: int = 5
    step_size: float = 0.1
    homes_per_leaf: int = 20
    validate_one_in: int | None = 10
    tolerance: float = 0.001
    seed: int = 42


@dataclass(frozen=True)
class PriceModel:
    """A fitted ensemble and its input features. A model fitted on empty data has no trees and predicts null."""

    features: Features
    trees: GBTRegressionModel | None

    def estimate(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        """Add the predicted price in millions to a batch or streaming DataFrame, without a shuffle."""
        if self.trees is None:
            return df.selectExpr("*", f"double(NULL) AS {output_col}")
        scored = self.trees.transform(
            df.withColumn("features", _build_feature_vector(self.features))
        )
        price_expr = (
            f"greatest(expm1(prediction + {_BASE_SCORE}), {literal(_MIN_PREDICTION)})"
        )
        return scored.selectExpr("*", f"{price_expr} AS {output_col}").drop(
            "features", "prediction"
        )

    def losses(self, homes: DataFrame) -> list[float]:
        """Return half the MSE of ln(1 + price) on `homes` after each boosting iteration, in one scan."""
        columns = {
            "features": _build_feature_vector(self.features),
            "label": F.expr(_LABEL),
            "weight": F.lit(1.0),
        }
        return [
            mse / 2
            for mse in self.trees.evaluateEachIteration(
                homes.withColumns(columns), "squared"
            )
        ]

    def first_trees(self, num_trees: int) -> "PriceModel":
        """Return the model truncated to `num_trees` trees. Only the JVM class has a constructor that takes trees."""
        java_model = self.trees._java_obj
        jvm = SparkSession.active()._jvm
        ensemble = java_model.trees()[:num_trees], java_model.treeWeights()[:num_trees]
        truncated = jvm.org.apache.spark.ml.regression.GBTRegressionModel(
            java_model.uid(), *ensemble, java_model.numFeatures()
        )
        return PriceModel(self.features, GBTRegressionModel(truncated))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees and feature definitions, including category values, to the new directory `path`."""
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
        files.write_text(
            spark,
            f"{path}/features.json",
            json.dumps(asdict(self.features), ensure_ascii=False),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load the model that `save` wrote to `path`."""
        features = Features(
            **json.loads(files.read_text(spark, f"{path}/features.json"))
        )
        trees_path = f"{path}/trees"
        return cls(
            features,
            (
                GBTRegressionModel.load(trees_path)
                if files.exists(spark, trees_path)
                else None
            ),
        )


def fit(
    homes: DataFrame, features: Features, boosting: Boosting = Boosting()
) -> PriceModel:
    """Train a model on all of `homes`, scanning the input once."""
    return _fit_cells(_cells(homes, features, boosting), features, boosting)


def fit_without_and_with_categories(
    homes: DataFrame, features: Features, boosting: Boosting = Boosting()
) -> list[PriceModel]:
    """Train one model on the numeric features only and one on all features, sharing a single scan."""
    cells = _cells(homes, features, boosting)
    tasks = [
        partial(_fit_cells, cells, feature_set, boosting)
        for feature_set in (Features(features.numeric), features)
    ]
    return run_concurrently(homes.sparkSession, tasks)


def fit_per_fold(
    homes: DataFrame,
    features: Features,
    boosting: Boosting = Boosting(),
    folds: int = NUM_FOLDS,
) -> list[PriceModel]:
    """For each `fold` of `homes`, train a model on the remaining folds. All models share a single scan."""
    cells = _cells(homes, features, boosting, "fold")
    tasks = [
        partial(_fit_cells, cells.filter(f"fold <> {fold}"), features, boosting)
        for fold in range(folds)
    ]
    return run_concurrently(homes.sparkSession, tasks)


def estimate_out_of_fold(
    homes: DataFrame,
    features: Features,
    boosting: Boosting = Boosting(),
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add out-of-fold predictions, scoring each home with the model trained without its `fold`.

    Spark inlines each model into its CASE branch, so scoring takes one scan and evaluates one model per row.
    """
    scored = homes
    for fold, model in enumerate(fit_per_fold(homes, features, boosting, folds)):
        scored = model.estimate(scored, f"_without_{fold}")
    branches = " ".join(f"WHEN {fold} THEN _without_{fold}" for fold in range(folds))
    return scored.selectExpr(
        "*", f"CASE fold {branches} END AS {PREDICTION_COL}"
    ).select(*homes.columns, PREDICTION_COL)


def _bin_expressions(features: Features) -> dict[str, str]:
    """Return the SQL that bins each feature: buckets about 1.6% wide if numeric, an index if categorical."""
    bin_exprs = {
        name: f"coalesce({log_bucket(name, _BIN_STEPS)}, {_MISSING_BIN})"
        for name in features.numeric
    }
    for name, values in features.categories.items():
        values_expr = f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"
        bin_exprs[name] = f"coalesce(array_position({values_expr}, {name}), 0)"
    return {name: f"double({expr})" for name, expr in bin_exprs.items()}


def _build_feature_vector(features: Features) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(_bin_expressions(features).values())})")
    )


def _cells(
    homes: DataFrame, features: Features, boosting: Boosting, *keys: str
) -> DataFrame:
    modulus = boosting.validate_one_in
    is_validation = (
        f"pmod(xxhash64({boosting.seed}, area, {TARGET}), {modulus}) = 0"
        if modulus
        else "false"
    )
    binned = homes.selectExpr(
        *keys,
        *(f"{expr} AS {name}" for name, expr in _bin_expressions(features).items()),
        f"{_LABEL} AS label",
        f"{is_validation} AS validates",
    )
    return materialize(
        summarize(
            binned,
            [*keys, *features.names, "validates"],
            total="sum(label)",
            homes="count(*)",
        )
    )


def _fit_cells(cells: DataFrame, features: Features, boosting: Boosting) -> PriceModel:
    weighted = summarize(
        cells,
        [*features.names, "validates"],
        label="sum(total) / sum(homes)",
        weight="sum(homes)",
    )
    split_stats = summarize(
        weighted, ["validates"], size="count(*)", homes="sum(weight)"
    ).collect()
    if not split_stats:
        return PriceModel(features, None)
    if boosting.validate_one_in and len(split_stats) == 1:
        # A tiny dataset may fall entirely into one split, so use it for both training and validation.
        weighted = weighted.withColumn("validates", F.explode(F.lit([False, True])))
    _, num_cells, num_homes = min(split_stats)
    # Spark rejects a feature with more categories than there are rows. Replicas sharing a cell's weight fit the same trees.
    num_replicas = math.ceil(
        max([2, *(len(values) + 1 for values in features.categories.values())])
        / num_cells
    )
    vector = array_to_vector(F.array(*features.names)).alias(
        "features", metadata=_build_feature_metadata(features)
    )
    regressor = GBTRegressor(
        weightCol="weight",
        validationIndicatorCol="validates" if boosting.validate_one_in else "",
        validationTol=boosting.tolerance,
        maxIter=boosting.trees,
        maxDepth=boosting.depth,
        stepSize=boosting.step_size,
        maxBins=MAX_BINS,
        minWeightFractionPerNode=min(boosting.homes_per_leaf / num_homes, 0.49),
        seed=boosting.seed,
    )
    train = weighted.repartition(
        math.ceil(num_cells / CELLS_PER_TASK), *features.names
    ).select(
        vector,
        "label",
        "validates",
        F.expr(
            f"explode(array_repeat(weight / {num_replicas}, {num_replicas})) AS weight"
        ),
    )
    return PriceModel(features, regressor.fit(train))


def _build_feature_metadata(features: Features) -> dict:
    """Build the Spark ML vector metadata that marks categorical features as nominal (unordered)."""
    nominal = [
        {
            "idx": features.names.index(name),
            "name": name,
            "num_vals": max(len(values) + 1, 2),
        }
        for name, values in features.categories.items()
    ]
    return {
        "ml_attr": {
            "attrs": {"nominal": nominal} if nominal else {},
            "num_attrs": len(features.names),
        }
    }
