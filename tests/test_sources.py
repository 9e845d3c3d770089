"""Tests for reading, ingesting and storing data. The malformed CSV records are synthetic."""

import csv
import gzip
import logging
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from casalens.pricing.boosted import Boosting
from casalens.pricing.jobs import support_price_model
from casalens.schema import EXPORT_SCHEMA, SUPPORT_SCHEMA
from casalens.sources import csv_files
from casalens.sources.jobs import ingest_listing_csv, load_export, load_support
from casalens.sources.scratch import materialize, scratch_scope, get_shared_folder
from casalens.sources.store import Store
from casalens.sources.tables import SourceError, read_listings
from tests.rows import (
    HEADER,
    make_advertisement,
    to_csv_line,
    make_export_records,
    make_listing,
    write_source,
)


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "🏠",
        "\xa0",
        "\ufeff",
        "x",
        "'",
    ]
    return ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(count)] + [
        '"y", ' * 8000
    ]


def write_export(
    path: Path, rows: list[dict], start: str = "", line_end: str = "\n"
) -> None:
    path.parent.mkdir(exist_ok=True)
    lines = [",".join(rows[0]), *(to_csv_line(row.values()) for row in rows)]
    path.write_bytes((start + line_end.join(lines) + line_end).encode())


def test_errors_identify_missing_table_and_columns(spark, tmp_path):
    with pytest.raises(SourceError, match="no listings table"):
        read_listings(spark, str(tmp_path))
    spark.range(1).selectExpr("id AS row_no").write.parquet(
        f"{tmp_path}/listings.parquet"
    )
    with pytest.raises(SourceError, match="lacks the column.*price, currency"):
        read_listings(spark, str(tmp_path))


def test_table_overwrite_is_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write("numbers", spark.range(5))
    original_path = store.require("numbers")
    with pytest.raises(InterruptedError), store.publishing("numbers") as aborted_path:
        spark.range(99).write.parquet(aborted_path)
        raise InterruptedError
    assert (store.read("numbers").count(), store.superseded("numbers")) == (5, [])
    store.write("numbers", store.read("numbers").filter("id < 2"))
    assert (store.read("numbers").count(), store.superseded("numbers")) == (
        2,
        [original_path, aborted_path],
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_malformed_records_are_quarantined_with_reason(spark, tmp_path):
    valid_line = to_csv_line(make_advertisement(1).values())
    reasons = {
        None: "null_record",
        "": "wrong_field_count",
        valid_line + ",": "wrong_field_count",
        valid_line.rpartition(",")[0]: "wrong_field_count",
        valid_line.replace("Centro", '"Centro'): "broken_quoting",
        valid_line.replace("Centro", 'Cen"tro'): "broken_quoting",
        valid_line.replace("Centro", '"Cen"tro'): "broken_quoting",
        valid_line.replace("Centro", "Cen\ntro"): "broken_quoting",
        valid_line.replace("ad-1", ""): "missing_id",
        valid_line.replace("ad-1", '"N/A"'): "missing_id",
    }
    source = write_source(
        tmp_path,
        export_records=make_export_records(
            [HEADER, "\ufeff" + HEADER, valid_line, valid_line, *reasons]
        ),
    )
    for _ in range(2):
        assert ingest_listing_csv(spark, source, f"{tmp_path}/out").count() == 2
    quarantine = Store(spark, f"{tmp_path}/out").read("quarantine").collect()
    assert {row.record: row.reason for row in quarantine} == reasons
    assert len(quarantine) == len(reasons) and all(row.file_name for row in quarantine)


def test_ingestion_preserves_field_values(spark, tmp_path):
    rows = [
        make_advertisement(i, id=text, title=text, operation_type=text)
        for i, text in enumerate(make_edge_case_texts(1500))
    ]
    lines = [
        to_csv_line(row.values(), [csv.QUOTE_MINIMAL, csv.QUOTE_ALL][i % 2])
        for i, row in enumerate(rows)
    ]
    parsed_df = ingest_listing_csv(
        spark, write_source(tmp_path, export_records=make_export_records(lines))
    )
    assert (
        parsed_df.orderBy("record_no").drop("record_no").toArrow().to_pylist() == rows
    )


def test_only_plain_decimals_are_parsed_as_numbers(spark, tmp_path):
    cases = {"12": 12, "-1.5": -1.5, "+.5": 0.5, "7.": 7, "2E3": 2000}
    cases |= dict.fromkeys(
        ["consultar", "1.250.000", "85,5", " 12", "12d", "0x10", "Infinity", "NaN", "."]
    )
    lines = [
        to_csv_line(make_advertisement(0, id=f"<{text}>", price=text).values())
        for text in cases
    ]
    parsed_df = ingest_listing_csv(
        spark, write_source(tmp_path, export_records=make_export_records(lines))
    )
    assert {row.id[1:-1]: row.price for row in parsed_df.collect()} == cases


def test_large_partition_is_split_by_max_records_per_file(spark, tmp_path):
    df = spark.range(250_000, numPartitions=1).selectExpr(
        "id", "concat('two', char(10), 'lines') AS text"
    )
    csv_files.write_csv(df, f"{tmp_path}/csv", byte_order_mark=True)
    texts = [
        path.read_text(encoding="utf-8") for path in (tmp_path / "csv").glob("*.csv")
    ]
    assert sorted(text.count("two\nlines") for text in texts) == [
        50_000,
        100_000,
        100_000,
    ]
    assert all(text.startswith("\ufeffid,text\n") for text in texts)
    assert (
        csv_files.read_csv(spark, f"{tmp_path}/csv", df.schema).intersectAll(df).count()
        == 250_000
    )


def test_csv_folder_round_trip_preserves_rows(spark, tmp_path, caplog):
    rows = [
        make_listing(i, title=text, operation_type=text)
        for i, text in enumerate(make_edge_case_texts(1500))
    ]
    csv_files.write_csv(
        read_listings(spark, write_source(tmp_path, listings=rows)).repartition(3),
        f"{tmp_path}/csv",
    )
    (tmp_path / "bare").mkdir()
    with caplog.at_level(logging.INFO, "casalens"):
        for _ in range(2):
            load_export(
                spark,
                [f"{tmp_path}/{name}" for name in ("absent", "bare", "csv")],
                f"{tmp_path}/out",
            )
    assert (
        read_listings(spark, f"{tmp_path}/out").orderBy("row_no").toArrow().to_pylist()
        == rows
    )
    assert f"Read {len(rows)} rows" in caplog.text


def test_unnumbered_export_is_numbered_in_file_order(spark, tmp_path):
    rows = [make_advertisement(i) for i in range(40)]
    rows[0] |= {"l4": "NULL", "rooms": "nan", "lat": "consultar"}
    write_export(tmp_path / "csv" / "a b.csv", rows[:5], start="\ufeff")
    write_export(tmp_path / "csv" / "c.csv", rows[5:], line_end="\r\n")
    loaded_df = load_export(spark, [f"{tmp_path}/csv"], numbered=False)
    assert loaded_df.columns == ["row_no", *EXPORT_SCHEMA]
    rows[0] |= dict.fromkeys(["l4", "rooms", "lat"])
    assert loaded_df.orderBy("row_no").drop("row_no").toArrow().to_pylist() == rows


def test_load_fails_on_header_mismatch(spark, tmp_path):
    write_export(tmp_path / "csv" / "a.csv", [make_listing(1)])
    write_export(tmp_path / "csv" / "b.csv", [dict(reversed(make_listing(2).items()))])
    with pytest.raises(Exception, match="(?i)header|b.csv"):
        load_export(spark, [f"{tmp_path}/csv"], f"{tmp_path}/out")
    assert Store(spark, f"{tmp_path}/out").current("listings") is None


def test_missing_export_error_lists_searched_paths(spark, tmp_path):
    with pytest.raises(SourceError, match="absent"):
        load_export(spark, [f"{tmp_path}/absent"])


def test_loads_uppercase_compressed_and_nested_csv_files(spark, tmp_path):
    names = ["a.csv", "B.CSV", "c.csv.gz", "D.CSV.GZ", "march/e.csv"]
    for i, name in enumerate(names):
        write_export(path := tmp_path / "csv" / name, [make_listing(i)])
        if name.lower().endswith(".gz"):
            path.write_bytes(gzip.compress(path.read_bytes()))
    assert sorted(
        row.row_no for row in load_export(spark, [f"{tmp_path}/csv"]).collect()
    ) == [0, 1, 2, 3, 4]


def test_load_fails_on_backup_file_in_export_folder(spark, tmp_path):
    for name in ("a.csv", "a.csv.bak"):
        write_export(tmp_path / "csv" / name, [make_listing(1)])
    with pytest.raises(SourceError, match="not CSV.*a.csv.bak"):
        load_export(spark, [f"{tmp_path}/csv"])


def test_support_model_tolerates_unparseable_numbers(spark, tmp_path):
    home = dict.fromkeys(SUPPORT_SCHEMA, "2") | {"price": "2e8", "age_years": "nuevo"}
    write_export(tmp_path / "second.csv", [home | {"area": 50 + i} for i in range(9)])
    parsed_df = csv_files.read_support_export(spark, f"{tmp_path}/second.csv")
    Store(spark, str(tmp_path)).write("support_listings", parsed_df)
    assert [name for name, dtype in parsed_df.dtypes if dtype == "string"] == [
        "zone",
        "property_type",
    ]
    assert {
        row.n_rows
        for row in support_price_model(
            spark, str(tmp_path), Boosting(trees=1)
        ).collect()
    } == {9}


def test_support_load_casts_strictly_and_is_idempotent(spark, tmp_path):
    cases = {
        "2.0": (2.0, 2),
        "-1e2": (-100.0, -100),
        "2.5": (2.5, None),
        "3e10": (3e10, None),
    }
    cases |= dict.fromkeys(["nuevo", "1d", "1e999", "Infinity", " 7"], (None, None))
    homes = [
        dict.fromkeys(SUPPORT_SCHEMA) | dict.fromkeys(["zone", "area", "garages"], text)
        for text in cases
    ]
    write_export(tmp_path / "second.csv", homes)
    for _ in range(2):
        parsed_df = load_support(spark, f"{tmp_path}/second.csv", f"{tmp_path}/out")
    assert {row.zone: (row.area, row.garages) for row in parsed_df.collect()} == cases
    assert Store(spark, f"{tmp_path}/out").read("support_card").first()[:3] == (
        9,
        12,
        pytest.approx(500 / 9),
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert outer_df.count() == 3 and not any(
        Path(path.removeprefix("file:")).exists() for path in scoped_files
    )
