"""Locate, validate and read input tables in batch or streaming mode."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from casalens.functions.sql import quote_identifier
from casalens.schema import TABLE_SCHEMAS, to_ddl
from casalens.sources import files
from casalens.sources.store import Store


class SourceError(ValueError):
    """Raised when an input is missing or doesn't match the expected schema or format."""


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise a `SourceError` listing any required columns that are missing from `df`."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise SourceError(f"{label} lacks the column(s) {', '.join(missing_columns)}.")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, because Spark treats NaN as the largest value."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quote_identifier(name)}, NULL) AS {quote_identifier(name)}"
                if dtype in ("double", "float")
                else quote_identifier(name)
            )
            for name, dtype in df.dtypes
        )
    )


def resolve_table_path(spark: SparkSession, source: str, table: str) -> str:
    """Return the path of the published version of `table` in `source`, falling back to `<table>.parquet`."""
    return (
        Store(spark, source).current(table) or f"{source.rstrip('/')}/{table}.parquet"
    )


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet from `path`, check that it has the columns required for `table`, and replace NaN with null."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise SourceError(f"There is no {table} table at {path}.") from None
    require_columns(df, TABLE_SCHEMAS[table], f"The {table} table at {path}")
    return nan_to_null(df)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read `table` from the `source` folder, check its required columns, and replace NaN with null."""
    return read_path(spark, resolve_table_path(spark, source, table), table)


def read_listings(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw listings export from the `source` folder."""
    return read_table(spark, source, "listings")


def stream_table(
    spark: SparkSession, source: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read `table` as a file stream with a fixed schema. Files added later are picked up as new rows."""
    path = resolve_table_path(spark, source, table)
    read_path(spark, path, table)
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so express a single file as a glob.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    # Raise maxFileAge: by default, Spark skips files over a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return nan_to_null(reader.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(path))
