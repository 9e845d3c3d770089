"""Deduplication by key. Null keys compare as equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casalens.operators.joins import lookup_join
from casalens.operators.reports import summarize
from casalens.sources.scratch import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows per key, with all columns, ranked by the SQL sort expression `order_by`.

    Spark applies a small rank limit both before and after the shuffle, so each input partition
    shuffles at most `limit` rows per key, however many it holds.
    """
    partition_by = ", ".join(keys)
    if len(keys) > 1:
        # Spark's fast prefix sort only compares the leading column, so lead with a hash that is nearly unique per key.
        partition_by = f"xxhash64({partition_by}), {partition_by}"
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return (
        df.selectExpr("*", f"{rank_expr} AS _rank")
        .filter(f"_rank <= {limit}")
        .drop("_rank")
    )


def get_duplicate_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return all rows except the first per key, as ordered by the unique column `order_col`.

    The added `kept_<order_col>` column identifies that first row.
    """
    kept_col = f"kept_{order_col}"
    duplicate_keys = summarize(
        df, keys, **{kept_col: f"min({order_col})"}, copies="count(*)"
    ).filter("copies > 1")
    first_occurrences = materialize(duplicate_keys.drop("copies"))
    return lookup_join(df, first_occurrences, keys, spread_by=order_col).filter(
        f"{order_col} <> {kept_col}"
    )
