"""Train/test splits and cross-validation folds with exact sizes, without sorting or shuffling the homes."""

from pyspark.sql import DataFrame

from casalens.operators.quantiles import (
    bottom_n_condition,
    digest_order,
    values_at_ranks,
)
from casalens.sources.scratch import materialize

NUM_FOLDS = 5


def with_holdout(homes: DataFrame, test_divisor: int = 5) -> DataFrame:
    """Add `is_test`, true for the ceil(n / `test_divisor`) homes whose ids have the smallest MD5 digests."""
    test_condition = bottom_n_condition(
        homes, [*digest_order("id"), "row_no"], lambda count: -(-count // test_divisor)
    )
    return homes.selectExpr("*", f"{test_condition} AS is_test")


def split_train_test(
    homes: DataFrame, test_divisor: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets from `with_holdout`, materialized so that later scans do not rehash ids."""
    flagged_df = materialize(with_holdout(homes, test_divisor))
    return flagged_df.filter("NOT is_test").drop("is_test"), flagged_df.filter(
        "is_test"
    ).drop("is_test")


def with_folds(homes: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add `fold`, assigning contiguous folds in export order, as evenly as possible and with larger folds first."""

    def get_fold_end_ranks(count: int) -> list[int]:
        fold_size, remainder = divmod(count, num_folds)
        return [
            fold * fold_size + min(fold, remainder) - 1 for fold in range(1, num_folds)
        ]

    boundary_exprs = [
        f"int(row_no > {boundary})"
        for boundary in values_at_ranks(homes, "row_no", get_fold_end_ranks)
    ]
    return homes.selectExpr("*", f"{' + '.join(boundary_exprs) or 0} AS fold")
