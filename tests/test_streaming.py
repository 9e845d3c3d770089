"""Streaming results match batch results regardless of input batching, ordering, restarts and replays."""

import os
from pathlib import Path

import pytest

from casalens.pricing import flags
from casalens.pricing.jobs import score_price_requests
from casalens.schema import EXPORT_SCHEMA
from casalens.sources.incremental import IncrementalTable
from casalens.sources.scratch import get_shared_folder
from casalens.sources.store import Store
from casalens.streaming import jobs, sinks
from tests import expected
from tests.rows import append_source_file, make_dirty_tables, update, write_source

# Source table and sink table of each streaming job.
STREAMS = {
    "stream_ingest_csv": ("export_records", "file_accounts"),
    "stream_quality_daily": ("listing_updates", "daily_quality"),
    "stream_current_supply": ("listing_updates", "current_supply"),
    "stream_republications": ("listing_updates", "republications"),
    "stream_price_alerts": ("listing_updates", "price_alerts"),
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    [commits_dir] = output_dir.glob("progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_incrementally_with_crash(spark, job, table: str, folder: Path):
    """Append the shuffled dirty rows in three batches, running the job after each and crashing after the second."""
    tables = make_dirty_tables()
    rows = tables.pop(table)
    source = write_source(folder, **tables)
    for batch_index in range(3):
        append_source_file(folder, table, rows[batch_index::3])
        result_df = job(spark, source, f"{folder}/out")
        if batch_index == 1:
            delete_last_commit(folder / "out")
    return result_df


def test_streaming_ingestion_matches_batch(spark, odd, tmp_path):
    jobs.stream_ingest_csv(spark, odd, str(tmp_path))
    landed_df = Store(spark, str(tmp_path)).read("landed_records")
    accepted_df = landed_df.filter("status = 'accepted'").select(
        "record_no", *EXPORT_SCHEMA
    )
    expected.assert_same_rows(accepted_df, expected.result(odd, "ingest_listing_csv"))
    assert landed_df.filter(
        "(status = 'quarantined') <> (reason IS NOT NULL)"
    ).isEmpty()


def test_daily_quality_uses_utc_regardless_of_session_time_zone(spark, odd, configure):
    configure("spark.sql.session.timeZone", "America/Bogota")
    expected.assert_same_rows(
        jobs.stream_quality_daily(spark, odd),
        expected.result(odd, "stream_quality_daily"),
    )


def test_reads_file_with_old_modification_time(spark, tmp_path):
    folder = tmp_path / "with a space"
    source = write_source(folder, listing_updates=[update(1)])
    jobs.stream_current_supply(spark, source, f"{folder}/out")
    append_source_file(folder, "listing_updates", [update(2)])
    os.utime(folder / "listing_updates.parquet" / "part-1.parquet", (1e9, 1e9))
    assert (
        jobs.stream_current_supply(spark, source, f"{folder}/out").first().on_offer == 2
    )


def test_replaying_partially_committed_batch_does_not_duplicate_keys(spark, tmp_path):
    table = IncrementalTable(
        Store(spark, str(tmp_path)), "numbers", {"id": "BIGINT"}, bucket="id DIV 30"
    )
    sinks.append_deduplicated(table, spark.range(0, 100, 2), "id")
    for _ in range(2):
        sinks.append_deduplicated(
            table, spark.range(300).selectExpr("id % 100 AS id"), "id"
        )
    sinks.append_deduplicated(table, spark.range(0), "id")
    assert sorted(row.id for row in table.read().collect()) == list(range(100))


def test_late_record_reads_and_writes_only_its_date_partition(spark, tmp_path):
    source = write_source(tmp_path)
    output_dir = tmp_path / "out"
    for days in ([0, 1], [2, 3], [4, 5]):
        append_source_file(
            tmp_path,
            "listing_updates",
            [update(10 * day + i, 24 * day) for day in days for i in range(3)],
        )
        jobs.stream_quality_daily(spark, source, str(output_dir))
    # Corrupt the intermediate date partitions so that any read fails and any rewrite is detectable.
    corrupted_paths = list(
        output_dir.glob("update_log/segments/*/bucket=2024-03-0[2-5]/*.parquet")
    )
    for path in corrupted_paths:
        path.write_bytes(b"unreadable")
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    scratch_before = set(scratch_dir.iterdir())

    append_source_file(
        tmp_path,
        "listing_updates",
        [update(0), update(99, days_late=6), update(100, 24 * 5)],
    )
    daily_rows = sorted(
        jobs.stream_quality_daily(spark, source, str(output_dir)).collect()
    )
    assert [(row.updates, row.late) for row in daily_rows] == [
        (4, 1),
        (3, 0),
        (3, 0),
        (3, 0),
        (3, 0),
        (4, 0),
    ]
    assert [path.read_bytes() for path in corrupted_paths] == [b"unreadable"] * 4
    assert set(scratch_dir.iterdir()) == scratch_before


def test_history_is_not_read_unless_original_listing_is_superseded(spark, tmp_path):
    source = write_source(tmp_path, listing_updates=[update(5, id="a", price=2e8)])
    jobs.stream_republications(spark, source, f"{tmp_path}/out")
    [segment_path] = tmp_path.glob("out/republications/segments/*/*/*.parquet")
    # Temporarily corrupt the stored record so that the second run fails if it reads it.
    original_bytes = segment_path.read_bytes()
    segment_path.write_bytes(b"unreadable")
    append_source_file(tmp_path, "listing_updates", [update(6, id="b", price=2e8)])
    jobs.stream_republications(spark, source, f"{tmp_path}/out")
    segment_path.write_bytes(original_bytes)
    assert Store(spark, f"{tmp_path}/out").read("republications").select(
        "id", "original_id"
    ).collect() == [("b", "a")]


def test_late_arriving_original_reclassifies_republications(spark, tmp_path):
    def detect_republications() -> dict[int, str]:
        rows = jobs.stream_republications(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
        return {row.update_id: row.original_id for row in rows}

    write_source(
        tmp_path,
        listing_updates=[update(5, id="b", price=2e8), update(6, id="a", price=2e8)],
    )
    assert detect_republications() == {6: "b"}
    append_source_file(tmp_path, "listing_updates", [update(1, id="a", price=2e8)])
    assert detect_republications() == {5: "a"}


def test_streaming_predictions_match_batch_scoring_with_saved_model(
    spark, odd, tmp_path
):
    batch_rows = score_price_requests(spark, odd, f"{tmp_path}/out").collect()
    stream_rows = run_incrementally_with_crash(
        spark, jobs.stream_score_requests, "price_requests", tmp_path
    ).collect()
    assert sorted(
        (row.request_id, row.precio_estimado) for row in stream_rows
    ) == sorted(
        (row.request_id, row.precio_estimado) for row in batch_rows if row.valid
    )
    for row in stream_rows:
        if row.asking_millions is None:
            assert row.estado_precio is None
        else:
            ratio = row.asking_millions / row.precio_estimado
            assert row.estado_precio == (
                flags.BELOW
                if ratio < 0.85
                else flags.ABOVE if ratio > 1.15 else flags.NEAR
            )
    invalid_rows = Store(spark, f"{tmp_path}/out").read("invalid_requests").collect()
    assert sorted(row.request_id for row in invalid_rows) == sorted(
        row.request_id for row in batch_rows if not row.valid
    )
