"""Skew-tolerant window operations for keys that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casalens.operators.joins import null_safe_join
from casalens.operators.reports import summarize
from casalens.sources.scratch import materialize


def with_range_buckets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows by `order_by` into similarly sized buckets, adding the bucket ID as `slab`.

    A hot key spans several buckets, so a window partitioned by key and `slab` stays small. Range boundaries
    are sampled, so the result is materialized to ensure that every later pass sees the same buckets.
    """
    return materialize(
        df.repartitionByRange(*order_by).selectExpr("*", "spark_partition_id() AS slab")
    )


def add_bucket_offsets(
    df: DataFrame, offsets_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add `carry`, the offset from a key's earlier buckets, to `column`, which is cumulative per key and bucket."""
    # Safe to broadcast: only a bucket's first key can span the previous bucket, so there is at most one row per bucket.
    nonzero_offsets_df = F.broadcast(
        offsets_df.filter("carry <> 0").select(*keys, "slab", "carry")
    )
    joined_df = null_safe_join(df, nonzero_offsets_df, [*keys, "slab"], "left")
    return joined_df.withColumn(column, F.expr(f"{column} + coalesce(carry, 0)")).drop(
        "carry"
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `value_expr` per key, including the current row."""
    bucketed_df = with_range_buckets(df, [*keys, *order_by])
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    offsets_df = summarize(
        bucketed_df, [*keys, "slab"], subtotal=f"sum({value_expr})"
    ).selectExpr(
        "*",
        f"sum(subtotal) OVER ({partition_clause} ORDER BY slab) - subtotal AS carry",
    )
    bucket_sum_expr = f"sum({value_expr}) OVER ({partition_clause}, slab ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    return add_bucket_offsets(
        bucketed_df.selectExpr("*", f"{bucket_sum_expr} AS {output_col}"),
        offsets_df,
        keys,
        output_col,
    )
