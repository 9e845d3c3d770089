"""Helpers for computing expected results without Spark and comparing them with actual results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from casalens.schema import TABLE_SCHEMAS
from casalens.statements import load_statement


def query(source: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in the `source` directory."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.register(table, pq.read_table(Path(source) / f"{table}.parquet"))
        return connection.sql(sql).to_arrow_table()


def result(source: str, name: str) -> pa.Table:
    """Return the result of the library's reference SQL statement `name`."""
    return query(source, load_statement(name))


def homes(source: str) -> pd.DataFrame:
    """Return the homes with their `subset`, in export order and indexed by id."""
    return (
        result(source, "split_homes").to_pandas().sort_values("row_no").set_index("id")
    )


def regression_metrics(
    actual: pd.Series, predicted: pd.Series | float
) -> dict[str, float]:
    error = predicted - actual
    return {
        "r2": 1 - np.square(error).sum() / np.square(actual - actual.mean()).sum(),
        "rmse": np.sqrt(np.square(error).mean()),
        "mae": error.abs().mean(),
        "mape": 100 * (error.abs() / actual).mean(),
    }


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""

    def sort_rows(table: pa.Table) -> list[dict]:
        non_float_columns = [
            field.name
            for field in expected.schema
            if not pa.types.is_floating(field.type)
        ]
        return sorted(
            table.to_pylist(),
            key=lambda row: [str(row[name]) for name in non_float_columns],
        )

    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual_table.column_names == expected.column_names
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sort_rows(actual_table), sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == {
                name: (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for name, value in expected_row.items()
            }
