"""Upsert updates into the listings table, with the same result regardless of arrival order."""

from pyspark.sql import DataFrame

from casalens.operators.dedup import first_per_key
from casalens.schema import EXPORT_SCHEMA
from casalens.sources.incremental import IncrementalTable

NEWEST_FIRST = "changed_at DESC, update_id DESC"

VERSION = "struct(changed_at, update_id)"

STORED_LISTING_SCHEMA = {
    **EXPORT_SCHEMA,
    "update_id": "BIGINT",
    "origin": "STRING",
    "changed_at": "TIMESTAMP",
}


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each id by event time, which may differ from arrival order."""
    return first_per_key(updates, ["id"], NEWEST_FIRST)


def build_initial_state(listings: DataFrame) -> DataFrame:
    """Build the initial merge target from each id's first exported row, versioned as older than any update."""
    return first_per_key(listings, ["id"], "row_no").selectExpr(
        *EXPORT_SCHEMA,
        "bigint(NULL) AS update_id",
        "'kept' AS origin",
        "timestamp(NULL) AS changed_at",
    )


def merge(table: IncrementalTable, updates: DataFrame) -> None:
    """Upsert `updates` into `table`, reading only the buckets that contain their ids.

    Each stored row tracks its update version, so duplicate and stale updates are ignored.
    """
    existing = table.beside(updates).selectExpr(
        "id", f"{VERSION} AS held_version", "origin"
    )
    upserts = (
        get_latest_updates(updates)
        .join(existing, "id", "left")
        .filter(f"origin IS NULL OR {VERSION} > held_version")
    )
    origin_expr = "IF(origin IN ('kept', 'updated'), 'updated', 'inserted') AS origin"
    table.commit(
        upserts.selectExpr(*EXPORT_SCHEMA, "update_id", origin_expr, "changed_at")
    )
