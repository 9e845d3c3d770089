"""Tests for the cleaning rules and cleaning job outputs, using hand-written listings."""

import pytest

from casalens.cleaning import jobs
from casalens.cleaning.homes import advertisements, clean
from casalens.cleaning.rules import Step
from casalens.scope import Range, Scope
from casalens.sources.tables import read_listings
from tests.rows import NAN, make_listing, write_source


def test_rejections_are_attributed_to_first_failed_rule(spark, tmp_path):
    cases = [
        ({"operation_type": "venta", "price": 0.0}, Step.SALES),
        ({"property_type": None}, Step.HOMES),
        ({"l1": None}, Step.COUNTRY),
        ({"price_period": "Mensual"}, Step.NOT_MONTHLY),
        ({"currency": None}, Step.CURRENCY),
        ({"price": NAN}, Step.COMPLETE),
        ({"surface_covered": 81.0}, Step.COMPLETE),
        ({"price": 3e7 - 1}, Step.PRICE),
        ({"surface_total": 1000.1}, Step.AREA),
        ({"bedrooms": 0.0, "id": "reused"}, Step.ROOMS),
        ({"rooms": 1.0}, Step.ROOMS),
        ({"id": "reused", "l4": None, "price": 3e8}, None),
        ({"id": "reused"}, Step.UNIQUE_ID),
        (
            {"l4": None, "price": 3e8, "surface_total": NAN, "surface_covered": 80.0},
            Step.UNIQUE_PROPERTY,
        ),
        ({"l4": "Sin dato", "price": 3e8}, None),
        ({"price": 3e7, "surface_total": 1000.0}, Step.TAILS),
        ({"price": 5e9, "surface_total": 20.0}, Step.TAILS),
        ({"lon": None, "rooms": NAN, "price_period": "mensual"}, None),
    ]
    source = write_source(
        tmp_path,
        listings=[
            make_listing(i, **overrides) for i, (overrides, _) in enumerate(cases)
        ][::-1],
    )
    rejected = jobs.rejected_listings(spark, source).collect()
    assert {row.row_no: row.step for row in rejected} == {
        i: step for i, (_, step) in enumerate(cases) if step
    }
    assert {row.row_no: row.kept_row_no for row in rejected if row.kept_row_no} == {
        12: 11,
        13: 11,
    }
    assert {
        row.row_no: row.lat for row in jobs.clean_listings(spark, source).collect()
    } == {11: 4.6, 14: 4.6, 17: None}
    repair = (
        jobs.cleaning_audit(spark, source).filter(f"step = {Step.REPAIR:d}").first()
    )
    assert "1 areas, 2 bedroom counts and 1 coordinates" in repair.reason


def test_custom_scope_cleans_rental_listings(spark, tmp_path):
    rental_scope = Scope(
        operation="Arriendo", price=Range(3e5, 2e7), kept_quantiles=Range(0, 1)
    )
    rows = [
        make_listing(1),
        *(
            make_listing(i, operation_type="Arriendo", price=i * 1e6)
            for i in (2, 3, 21)
        ),
    ]
    cleaned = clean(
        read_listings(spark, write_source(tmp_path, listings=rows)),
        ["row_no"],
        rental_scope,
    ).homes
    assert sorted(row.row_no for row in cleaned.collect()) == [2, 3]


def test_scan_prunes_free_text_columns_and_pushes_down_filters(
    spark, sample, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    advertisements(read_listings(spark, sample)).select("l3").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(operation_type,Venta)" in plan and "description" not in plan
