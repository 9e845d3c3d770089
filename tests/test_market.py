"""Tests for market metrics on hand-written data, and for the error bounds of approximate metrics."""

import pytest

from casalens.market import jobs, prices, rotation
from tests import expected


def assert_rank_within(
    values, estimate: float, probability: float, relative_error: float
) -> None:
    tolerance = relative_error + 1 / len(values)
    assert (values < estimate).mean() <= probability + tolerance and (
        values <= estimate
    ).mean() >= probability - tolerance


@pytest.fixture(params=["sample", "odd"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def usable(source):
    return expected.result(source, "export_fates").to_pandas().query("failed.isna()")


def test_approximate_metrics_handle_empty_input(spark, empty):
    assert jobs.approx_tail_bounds(spark, empty).collect() == [
        (1, 0, None),
        (50, 0, None),
        (99, 0, None),
    ]
    assert jobs.approx_city_price_m2(spark, empty).isEmpty()


def test_zone_spread_breaks_min_and_max_ties_by_name(spark):
    homes = spark.sql(
        "SELECT 'Cali' AS ciudad, explode(array('Sur', 'Norte', 'Sin dato')) AS zona, 2e6 AS precio_m2"
    )
    assert prices.zone_spread(homes, floor=1).collect() == [
        ("Cali", 2, "Norte", 2, "Norte", 2, 1)
    ]


def test_city_ranking_breaks_median_ties_by_name(spark):
    homes = spark.sql(
        """SELECT *, 100D AS precio_millones
        FROM VALUES ('A', 1.2e6), ('B', 1.1e6), ('B', 1.3e6), ('C', 1.2e6) AS t(ciudad, precio_m2)"""
    )
    assert {
        row.ciudad: row.position
        for row in prices.city_ranking(homes, floor=1).collect()
    } == dict(A=1, B=2, C=3)


def test_price_index_is_null_without_previous_month(spark):
    homes = spark.sql(
        """SELECT 'Cali' AS ciudad, * FROM VALUES
        (DATE '2023-12-31', 2e6), (DATE '2024-01-01', 3e6), (DATE '2024-03-01', 4e6) AS t(start_date, precio_m2)"""
    )
    indices = {
        row.month: row.price_index for row in prices.monthly_trend(homes).collect()
    }
    assert indices == {"2023-12": None, "2024-01": 150, "2024-03": None}


def test_survival_curve_censors_active_homes_at_cutoff(spark):
    homes = spark.sql(
        """SELECT 'Cali' AS ciudad, *, end_date IS NULL AS esta_activo, datediff(end_date, start_date) AS dias_publicado
        FROM VALUES (DATE '2024-01-01', DATE '2024-01-03'), (DATE '2024-01-01', DATE '2024-01-11'),
            (DATE '2024-01-06', NULL), (DATE '2024-01-01', NULL), (NULL, NULL), (DATE '2024-01-05', DATE '2024-01-04')
        AS t(start_date, end_date)"""
    )
    assert sorted(rotation.survival_curve(homes).collect()) == [
        ("Cali", 2, 4, 1, 0.75),
        ("Cali", 10, 2, 1, 0.375),
    ]
