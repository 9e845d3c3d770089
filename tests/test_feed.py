"""Tests for applying the change feed incrementally, idempotently and out of order."""

import pyarrow.parquet as pq
import pytest

from casalens.feed import jobs
from casalens.sources import incremental
from casalens.sources.store import Store
from tests.rows import NAN, make_listing, make_dirty_tables, update, write_source


def test_update_can_change_deduplication_of_other_ids(spark, tmp_path):
    listings = [
        make_listing(i, l4=zone, price=2e8)
        for i, zone in enumerate(["A", "A", "B", "C"])
    ]
    updates = [
        update(7, id="ad-0", l4="B", price=2e8),
        update(8, id="new", l4="D", price=2e8),
        update(9, hour=-5, id="newer", l4="D", price=2e8),
    ]
    source = write_source(tmp_path, listings=listings, listing_updates=updates)
    for _ in range(2):
        changes_df = jobs.refresh_clean_listings(spark, source, f"{tmp_path}/out")
        actual = {row.id: row.change for row in changes_df.collect()}
        assert actual == {
            "ad-0": "changed",
            "ad-1": "added",
            "ad-2": "removed",
            "new": "added",
        }
        stored_df = Store(spark, f"{tmp_path}/out").read("clean_listings")
        assert [row.id for row in stored_df.orderBy("row_no").collect()] == [
            "ad-0",
            "ad-1",
            "ad-3",
            "new",
        ]


def test_price_history_handles_hot_key_spanning_all_partitions(
    spark, tmp_path, as_if_large
):
    prices = [1e8] * 150 + [None, NAN, 2e8] + [1e8] * 47
    updates = [
        update(500 - hour, hour, id="hot", price=price)
        for hour, price in enumerate(prices)
    ]
    history = sorted(
        jobs.price_history(
            spark, write_source(tmp_path, listing_updates=updates * 2)
        ).collect()
    )
    assert [(row.version, row.price, row.updates) for row in history] == [
        (1, 1e8, 150),
        (2, None, 2),
        (3, 2e8, 1),
        (4, 1e8, 47),
    ]
    assert [row.valid_to for row in history] == [
        row.valid_from for row in history[1:]
    ] + [None]


def test_update_batches_are_compacted_without_rewriting_the_export(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MOST_SEGMENTS", 2)
    output = tmp_path / "out"
    listings = [make_listing(i) for i in range(200)]
    for i, hour in enumerate([1, 2, 3, -500]):
        source = write_source(
            tmp_path / str(i),
            listings=listings,
            listing_updates=[update(i, hour, id="ad-7")],
        )
        merged_df = jobs.upsert_listings(spark, source, str(output))
    assert (
        merged_df.count() == 200
        and merged_df.filter("origin = 'updated'").first().update_id == 2
    )
    # Rows written: the initial export, three applied updates and two single-row compactions.
    assert (
        sum(pq.read_metadata(path).num_rows for path in output.rglob("*.parquet"))
        == 200 + 3 + 2
    )
    table = incremental.IncrementalTable(
        Store(spark, str(output)), "current_listings", {}, ["id"]
    )
    assert (
        max(map(len, table.manifest.segments.values())) == 2
        and len(table.unreferenced()) == 4
    )
