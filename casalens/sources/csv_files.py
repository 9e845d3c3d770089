"""Read and write CSV files in the portal's dialect: UTF-8, a header row, and quotes escaped by doubling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casalens.functions.sql import literal, is_in, quote_identifier
from casalens.operators.joins import lookup_join
from casalens.operators.reports import with_rank
from casalens.schema import EXPORT_SCHEMA, SUPPORT_SCHEMA, TABLE_SCHEMAS, to_ddl
from casalens.sources import files
from casalens.sources.scratch import materialize
from casalens.sources.tables import SourceError, nan_to_null, require_columns

BYTE_ORDER_MARK = "\ufeff"

# Matches the .csv extension, case-insensitively, with an optional compression suffix supported by Spark.
CSV_NAME_PATTERN = r"(?i)\.csv(\.(gz|bz2|deflate|lz4|snappy|zst))?$"

# Strings that represent a missing value in an export.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?\z"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With enforceSchema disabled, Spark validates each file's header against the schema.
_STRICT_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Fields may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 100_000

# The low bits of monotonically_increasing_id() hold the row index within a partition.
_POSITION_BITS = 33


def present(text: str) -> str:
    """Build a SQL expression that returns `text`, or null if it is one of the `MISSING_TOKENS`."""
    return f"IF({is_in(text, MISSING_TOKENS)}, NULL, {text})"


def decimal_number(text: str) -> str:
    """Build a SQL expression that parses `text` as a decimal number, or returns null if it is invalid.

    A plain cast would also accept 1d, 0x1p3 and Infinity.
    """
    return f"IF({text} RLIKE {literal(_DECIMAL_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = False) -> None:
    """Write `df` as a folder of CSV files, each with a header and at most `ROWS_PER_FILE` rows.

    Spreadsheet tools need a byte-order mark (BOM) to recognise UTF-8. Spark has no BOM option, so it
    is prepended to the first column name, which places it at the start of every file.
    """
    if byte_order_mark:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    df.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read all files under `path`, failing on a malformed record or a header that doesn't match `schema`."""
    return spark.read.options(**_STRICT_READ_OPTIONS, recursiveFileLookup=True).csv(
        path, schema=schema
    )


def find_export(
    spark: SparkSession, candidate_paths: Sequence[str]
) -> tuple[str, float]:
    """Return the first file or folder in `candidate_paths` that contains CSV data, and its size in MB.

    Raises `SourceError` if other data files are mixed in with the CSV files: skipping them could lose
    rows, and reading a backup would duplicate rows. Names that start with `_` or `.` are ignored.
    """
    is_csv = f"path RLIKE {literal(CSV_NAME_PATTERN)}"
    for path in candidate_paths:
        if files.exists(spark, path):
            csv_bytes, non_csv_count, example_path = (
                files.inventory(spark, path)
                .selectExpr(
                    f"sum(IF({is_csv}, bytes, 0))",
                    f"count_if(NOT {is_csv})",
                    f"min(IF({is_csv}, NULL, path))",
                )
                .first()
            )
            if csv_bytes and non_csv_count:
                raise SourceError(
                    f"The export at {path} holds {non_csv_count} file(s) that are not CSV, such as {example_path}."
                )
            if csv_bytes:
                return path, csv_bytes / 1e6
    raise SourceError(f"There is no CSV export at {', '.join(candidate_paths)}.")


def _cast_columns(text: DataFrame, column_types: dict[str, str]) -> DataFrame:
    cast_exprs = (
        f"try_cast({present(quote_identifier(name))} AS {column_types.get(name, 'STRING')}) AS {quote_identifier(name)}"
        for name in text.columns
    )
    return nan_to_null(text.selectExpr(*cast_exprs))


def read_export(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read a CSV export as typed listings. Unparseable numbers become null, and dates remain strings.

    If `numbered` is true, the files must start with a `row_no` column. Otherwise it is generated in
    order of file name, then position within the file. Multiline CSV is not splittable, so each file is
    read by a single task: deliver a large export as many files, and convert it once.
    """
    schema = TABLE_SCHEMAS["listings"] if numbered else EXPORT_SCHEMA
    raw_df = read_csv(spark, path, to_ddl(dict.fromkeys(schema, "STRING")))
    if not numbered:
        indexed_df = raw_df.selectExpr(
            "*",
            "_metadata.file_path AS path",
            f"monotonically_increasing_id() & {2**_POSITION_BITS - 1} AS place",
        )
        file_order_df = materialize(with_rank(files.inventory(spark, path), "path"))
        raw_df = lookup_join(
            indexed_df, file_order_df, ["path"], spread_by="place"
        ).selectExpr(
            f"string(shiftleft(bigint(position), {_POSITION_BITS}) + place) AS row_no",
            *EXPORT_SCHEMA,
        )
    return _cast_columns(raw_df, TABLE_SCHEMAS["listings"])


def read_support_export(
    spark: SparkSession, path: str, declared: bool = True
) -> DataFrame:
    """Read the secondary source from CSV and cast its columns.

    Invalid or non-finite numbers become null, as do fractional values in integer columns.

    If `declared` is true, the files must have exactly the 12 known columns. Otherwise column names come
    from the header, only those used by the jobs are required, and unknown columns remain strings.
    """
    raw_df = read_csv(
        spark,
        find_export(spark, [path])[0],
        to_ddl(dict.fromkeys(SUPPORT_SCHEMA, "STRING")) if declared else None,
    )
    require_columns(
        raw_df, TABLE_SCHEMAS["support_listings"], f"The second source at {path}"
    )
    parsers = {"STRING": present, "DOUBLE": _parse_finite_number, "INT": _parse_integer}
    column_parsers = (
        (quote_identifier(name), parsers[SUPPORT_SCHEMA.get(name, "STRING")])
        for name in raw_df.columns
    )
    return raw_df.selectExpr(
        *(f"{parse(column)} AS {column}" for column, parse in column_parsers)
    )


def _parse_finite_number(text: str) -> str:
    number_expr = decimal_number(text)
    return f"IF(abs({number_expr}) < {literal(math.inf)}, {number_expr}, NULL)"


def _parse_integer(text: str) -> str:
    """Build a SQL expression that parses `text` as an integer, accepting values such as 3.0.

    Some tools write integers that way when a column has nulls, and a direct cast to INT would lose them.
    """
    number_expr = _parse_finite_number(text)
    return f"IF({number_expr} % 1 = 0, try_cast({number_expr} AS INT), NULL)"
