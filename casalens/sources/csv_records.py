"""Validate and parse raw CSV records stored one per row.

Spark's `from_csv` silently repairs unbalanced quotes, so it cannot detect truncated records.
Records are therefore validated against the dialect first, and only valid ones are parsed.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from casalens.functions.sql import literal, is_in
from casalens.schema import EXPORT_SCHEMA, to_ddl
from casalens.sources.csv_files import (
    BYTE_ORDER_MARK,
    MISSING_TOKENS,
    decimal_number,
    present,
)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
HEADER = "header"

_HEADER_LINE = ",".join(EXPORT_SCHEMA)
_DIALECT = r"""map('escape', '"', 'lineSep', '\n')"""

# Possessive quantifiers never backtrack, so matching runs in linear time and cannot overflow the stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_MISSING_VALUE_PATTERN = "|".join(map(re.escape, MISSING_TOKENS))

_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_COMPLETE_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EXPORT_SCHEMA) - 1}}}+\z"
)
_MISSING_ID_PATTERN = rf'\A("?)(?:{_MISSING_VALUE_PATTERN})\1,'

IS_HEADER = (
    f"({is_in('record', [_HEADER_LINE, BYTE_ORDER_MARK + _HEADER_LINE])}) IS TRUE"
)


def classify(records_df: DataFrame) -> DataFrame:
    """Add a `status` to each record, and a `reason` to quarantined records."""
    is_complete = f"record RLIKE {literal(_COMPLETE_RECORD_PATTERN)}"
    status_expr = f"""CASE
        WHEN {IS_HEADER} THEN '{HEADER}'
        WHEN {is_complete} AND NOT record RLIKE {literal(_MISSING_ID_PATTERN)} THEN '{ACCEPTED}'
        ELSE '{QUARANTINED}' END"""
    reason_expr = f"""CASE
        WHEN status <> '{QUARANTINED}' THEN NULL
        WHEN record IS NULL THEN 'null_record'
        WHEN NOT record RLIKE {literal(_VALID_QUOTING_PATTERN)} THEN 'broken_quoting'
        WHEN NOT {is_complete} THEN 'wrong_field_count'
        ELSE 'missing_id' END"""
    return records_df.selectExpr("*", f"{status_expr} AS status").selectExpr(
        "*", f"{reason_expr} AS reason"
    )


def parse_records(
    records_df: DataFrame, passthrough_columns: Sequence[str], record: str = "record"
) -> DataFrame:
    """Return `passthrough_columns` followed by the typed export columns parsed from `record`.

    Each `record` value must be an accepted record or null.
    """
    string_schema = to_ddl(dict.fromkeys(EXPORT_SCHEMA, "STRING"))
    parsed_df = records_df.selectExpr(
        *passthrough_columns,
        f"from_csv({record}, '{string_schema}', {_DIALECT}) AS fields",
    )
    parsers = {"STRING": present, "DOUBLE": decimal_number}
    typed_exprs = (
        parsers[dtype](f"fields.{name}") + f" AS {name}"
        for name, dtype in EXPORT_SCHEMA.items()
    )
    return parsed_df.selectExpr("*", *typed_exprs).drop("fields")


def parse_accepted_listings(classified_df: DataFrame) -> DataFrame:
    """Parse the accepted records into typed listings."""
    return parse_records(classified_df.filter(f"status = '{ACCEPTED}'"), ["record_no"])


def quarantine(classified_df: DataFrame) -> DataFrame:
    """Return the raw quarantined records with their source file and rejection reason."""
    return classified_df.filter(f"status = '{QUARANTINED}'").select(
        "record_no", "file_name", "reason", "record"
    )
