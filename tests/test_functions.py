"""Tests for row-level expressions against hand-written expected values. The phone numbers are fictitious."""

from datetime import date

import pyarrow as pa

from casalens.functions.listing import lifetime_columns
from casalens.functions.sql import correlation, literal
from casalens.functions.text import HAS_PHONE, MENTIONS_AREA, TEXT_AREA


def evaluate_on_descriptions(spark, expression: str, texts) -> dict:
    df = spark.createDataFrame(pa.table({"description": list(texts)})).selectExpr(
        "*", "string(NULL) AS title"
    )
    return dict(df.selectExpr("description", expression).collect())


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "línea\nnueva 🏠",
        "",
        0.1 + 0.2,
        1e-300,
        -3,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_detects_phone_numbers(spark):
    cases = {
        "3005550100": True,
        "tel. 300-555.0100.": True,
        "300\xa0555\n0100": True,
        "3٠٠5550100": True,
        "93005550100": False,
        "\U0001d7d73005550100": False,
        "30055501001": False,
        "300  555 0100": False,
        "2005550100": False,
        None: False,
    }
    assert evaluate_on_descriptions(spark, HAS_PHONE, cases) == cases


def test_area_mentions_are_matched_leniently(spark):
    cases = {
        "1.200 m2": True,
        "85\xa0M²": True,
        "15000METROS CUADRADOS": True,
        "9 m2": False,
        "80 mts": False,
    }
    assert evaluate_on_descriptions(spark, MENTIONS_AREA, cases) == cases


def test_areas_are_extracted_strictly(spark):
    cases = {
        "1.200 m2": None,
        "85,50 m2": None,
        "15000 m2": None,
        "٨٥ m2": None,
        "1.200 m2 de lote, 95 Mts2 construidos": 95,
        "10 m2 de patio y 80 m2": 10,
        "x" * 100_000 + " 0120\n m²": 120,
    }
    assert evaluate_on_descriptions(spark, TEXT_AREA, cases) == cases


def test_lifetime_columns(spark):
    leap_day = date(2024, 2, 29)
    cases = {
        ("2024-02-29", "2024-03-01"): (leap_day, date(2024, 3, 1), False, 1),
        ("2024-02-29", "2024-02-28"): (leap_day, date(2024, 2, 28), False, -1),
        ("2024-02-29", "9999-12-31"): (leap_day, None, True, None),
        ("2023-02-29", None): (None, None, False, None),
        ("2024-02", "2024-02-29 "): (None, None, False, None),
        ("2024-2-29", "2024-02-29T00"): (None, None, False, None),
    }
    df = spark.createDataFrame(
        pa.table(dict(zip(["start_date", "end_date"], zip(*cases))))
    )
    assert {
        row[:2]: row[2:]
        for row in df.selectExpr("*", *lifetime_columns().values()).collect()
    } == cases


def test_correlation_with_a_constant_is_null(spark):
    df = spark.range(0, 999, 1, 7).selectExpr("id / 7 AS x", "0.1D AS constant")
    assert tuple(
        df.selectExpr(
            correlation("x", "constant"), f"round({correlation('x', '-x')}, 9)"
        ).first()
    ) == (
        None,
        -1,
    )
