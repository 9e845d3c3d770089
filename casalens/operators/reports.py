"""Helpers for building small report tables from aggregates."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casalens.functions.sql import records
from casalens.schema import to_ddl

SKETCH_GROUPS = 256


def summarize(
    df: DataFrame, keys: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Group by `keys` and compute one column per named SQL aggregate."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def with_sketch_group(df: DataFrame) -> DataFrame:
    """Add `sketch_group`, which assigns each input partition to one of `SKETCH_GROUPS` groups.

    Every task emits a sketch of many kilobytes. Merging per group first stops a single task from receiving
    the sketches of a million file splits, without reducing scan parallelism.
    """
    return df.selectExpr("*", f"spark_partition_id() % {SKETCH_GROUPS} AS sketch_group")


def tabulate(df: DataFrame, rows: Iterable[Mapping[str, str]]) -> DataFrame:
    """Build a table from `rows`, whose cells are SQL aggregates computed in a single pass over `df`.

    All rows are returned even if `df` is empty. For a single-row `df`, cells may be non-aggregate expressions.
    """
    # A plain inline would add a filter on the whole array, whose inferred constraints double with each column used.
    return df.selectExpr(f"{records(rows)} AS cells").selectExpr("inline_outer(cells)")


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: dict[str, str]
) -> DataFrame:
    """Create a small DataFrame from Python values. Unlike `createDataFrame`, this needs no Python workers."""
    rows_json = json.dumps([dict(zip(schema, row)) for row in rows])
    return spark.sql(
        f"SELECT inline(from_json(:rows, 'ARRAY<STRUCT<{to_ddl(schema)}>>'))",
        {"rows": rows_json},
    )


def with_rank(report_df: DataFrame, order_by: str) -> DataFrame:
    """Add a one-based row number as `position`.

    The sort runs in a single task, so use this only for aggregated reports; use `ordering.running_total` at scale.
    """
    return report_df.selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_by}) AS position"
    )
