"""Apply the change feed to the export, rerun cleaning, and detect changes in the cleaned homes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from casalens.cleaning.homes import HOME_COLUMNS, advertisements, clean_advertisements
from casalens.cleaning.rules import filter_valid_listings
from casalens.feed.merge import get_latest_updates
from casalens.operators.joins import lookup_join
from casalens.operators.reports import summarize
from casalens.schema import EXPORT_SCHEMA, FREE_TEXT_COLUMNS
from casalens.scope import HOME_SALES, Scope
from casalens.sources.scratch import materialize

TRACKED_COLUMNS = ("ciudad", "zona", "area", "price", "esta_activo")


def refresh_homes(
    listings: DataFrame, updates: DataFrame, scope: Scope = HOME_SALES
) -> DataFrame:
    """Return the cleaned homes after applying the latest update for each id.

    Updated ids keep their first `row_no` from the export, and new ids are appended in `update_id`
    order. All join inputs are deduplicated by id first.
    """
    latest_updates = materialize(get_latest_updates(updates).drop(*FREE_TEXT_COLUMNS))
    numbered_updates = latest_updates.withColumn(
        "appended", _appended_row_no(listings, latest_updates)
    ).join(summarize(listings, ["id"], exported="min(row_no)"), "id", "left")
    structured_columns = [
        column for column in EXPORT_SCHEMA if column not in FREE_TEXT_COLUMNS
    ]
    changed = filter_valid_listings(
        numbered_updates.selectExpr(
            "coalesce(exported, appended) AS row_no", *structured_columns
        ),
        scope,
    )
    unchanged = advertisements(
        listings.select("row_no", *structured_columns), scope
    ).join(latest_updates, "id", "left_anti")
    return clean_advertisements(
        unchanged.unionByName(changed), HOME_COLUMNS, scope
    ).homes


def refreshed_export(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the raw counterpart of `refresh_homes`: apply each id's latest update to all its rows and append new ids."""
    latest_updates = materialize(
        get_latest_updates(updates).select("update_id", *EXPORT_SCHEMA)
    )
    updated_ids = materialize(latest_updates.select("id"))
    unchanged = lookup_join(
        listings.select("row_no", *EXPORT_SCHEMA),
        updated_ids,
        ["id"],
        "row_no",
        "left_anti",
    )
    updated = lookup_join(
        listings.select("row_no", "id"), latest_updates, ["id"], "row_no"
    )
    inserted = latest_updates.withColumn(
        "row_no", _appended_row_no(listings, latest_updates)
    ).join(listings.select("id").distinct(), "id", "left_anti")
    return unchanged.unionByName(updated.unionByName(inserted).drop("update_id"))


def _appended_row_no(listings: DataFrame, latest_updates: DataFrame) -> Column:
    """Return a `row_no` column that places `latest_updates` after the last export row, in `update_id` order."""
    max_row_no = listings.selectExpr("coalesce(max(row_no), 0)").scalar()
    return (
        max_row_no
        + 1
        + (
            latest_updates["update_id"]
            - latest_updates.selectExpr("min(update_id)").scalar()
        )
    )


def detect_changes(
    old_homes: DataFrame,
    new_homes: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Return the ids that were added, removed or changed in any of `tracked_columns`, with old and new prices."""
    state_expr = f"struct({', '.join(tracked_columns)})"
    before = old_homes.selectExpr("id", f"{state_expr} AS old", "price AS old_price")
    after = new_homes.selectExpr("id", f"{state_expr} AS new", "price AS new_price")
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    changes = before.join(after, "id", "full").filter("NOT old <=> new")
    return changes.selectExpr(
        "id", f"{change_type} AS change", "old_price", "new_price"
    )
