"""Detect republications by matching each update to the original listing of its property.

A property's original is its first row in the export or, failing that, its update with the lowest id. That
update may arrive late, so each micro-batch also corrects earlier matches for the properties it contains.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from casalens.cleaning.homes import PROPERTY_KEY
from casalens.cleaning.rules import filter_valid_listings
from casalens.operators.dedup import first_per_key
from casalens.operators.joins import null_safe_join, lookup_join
from casalens.schema import EXPORT_SCHEMA
from casalens.scope import HOME_SALES, Scope
from casalens.sources.incremental import IncrementalTable
from casalens.sources.scratch import materialize
from casalens.sources.store import Store
from casalens.streaming.sinks import for_each_batch

_OBSERVATION_SCHEMA = {
    "update_id": "BIGINT",
    "id": "STRING",
    **{column: EXPORT_SCHEMA.get(column, "DOUBLE") for column in PROPERTY_KEY},
}
_ORIGINAL_SCHEMA = {
    "found_in": "STRING",
    "original_no": "BIGINT",
    "original_id": "STRING",
}


def get_original_listings(
    listings_df: DataFrame, scope: Scope = HOME_SALES
) -> DataFrame:
    """Return the first valid listing for each property in the export."""
    first_df = first_per_key(
        filter_valid_listings(listings_df, scope), PROPERTY_KEY, "row_no"
    )
    return first_df.selectExpr(
        *PROPERTY_KEY,
        "'export' AS found_in",
        "row_no AS original_no",
        "id AS original_id",
    )


def track_republications(
    updates_df: DataFrame,
    read_export: Callable[[], DataFrame],
    store: Store,
    scope: Scope = HOME_SALES,
) -> DataFrame:
    """Maintain one original per property in `original_log`, and updates with a different id in `republications`.

    Only the first run reads the export. Both tables are bucketed by property. `republications` also stores
    the valid updates that a late-arriving original could turn into republications, but filters them out on read.
    """
    key_schema = {column: _OBSERVATION_SCHEMA[column] for column in PROPERTY_KEY}
    originals = IncrementalTable(
        store,
        "original_log",
        key_schema | _ORIGINAL_SCHEMA,
        PROPERTY_KEY,
        keys=PROPERTY_KEY,
    )
    if not originals.manifest.commits:
        originals.commit(get_original_listings(read_export(), scope))
    observations = IncrementalTable(
        store,
        "republications",
        _OBSERVATION_SCHEMA | _ORIGINAL_SCHEMA,
        PROPERTY_KEY,
        keys=["update_id"],
        shown="id <> original_id",
    )
    valid_df = filter_valid_listings(updates_df, scope).select(*_OBSERVATION_SCHEMA)
    for_each_batch(
        valid_df,
        store,
        observations.name,
        partial(_record_observations, originals, observations),
    )
    return observations.read().select("update_id", "id", "original_id", "found_in")


def _record_observations(
    originals: IncrementalTable, sightings: IncrementalTable, batch: DataFrame
) -> None:
    """Upsert the batch's observations. Existing ones are read only where the batch replaces an original."""
    incoming_df = materialize(batch.distinct())
    earliest_df = first_per_key(incoming_df, PROPERTY_KEY, "update_id")
    candidates_df = null_safe_join(
        earliest_df, originals.beside(incoming_df), PROPERTY_KEY, "left"
    ).selectExpr(
        "*",
        "(found_in = 'feed' AND update_id < original_no) IS TRUE AS displaces",
        "displaces OR found_in IS NULL AS wins",
    )
    resolved_df = materialize(
        candidates_df.selectExpr(
            *PROPERTY_KEY,
            "displaces",
            "wins",
            "IF(wins, 'feed', found_in) AS found_in",
            "IF(wins, update_id, original_no) AS original_no",
            "IF(wins, id, original_id) AS original_id",
        )
    )
    existing_df = sightings.beside(resolved_df.filter("displaces")).selectExpr(
        *_OBSERVATION_SCHEMA, "false AS is_new"
    )
    matched_df = lookup_join(
        incoming_df.selectExpr("*", "true AS is_new").union(existing_df),
        resolved_df,
        PROPERTY_KEY,
        "update_id",
    )
    # Commit originals last, so that a batch retried after failing between the commits detects the same replacements.
    sightings.commit(matched_df.filter("is_new OR displaces").drop("is_new").distinct())
    originals.commit(resolved_df.filter("wins"))
