"""Test jobs on small synthetic datasets against hand-calculated results."""

import pytest

from casalens.cleaning import jobs as cleaning
from casalens.feed import jobs as feed
from casalens.market import jobs as market
from casalens.plans import jobs as plans
from casalens.pricing import flags
from casalens.pricing import jobs as pricing
from casalens.quality import jobs as quality
from casalens.segments import jobs as segments
from tests.rows import NAN, make_listing, update, write_source

STILL_LISTED = "9999-12-31"


def export(tmp_path, overrides: list[dict], tails: int = 0, **tables) -> str:
    """Write a source with one listing per override, plus `tails` price outliers at each end for cleaning to trim."""
    outliers = [{"price": price + i} for i in range(tails) for price in (3e7, 4e9)]
    return write_source(
        tmp_path,
        listings=[make_listing(i, **row) for i, row in enumerate(overrides + outliers)],
        **tables
    )


@pytest.fixture(scope="module")
def funnel(tmp_path_factory) -> str:
    """Write a source with 25 listings, 4 of which remain after cleaning."""
    overrides = (
        [{"operation_type": "Arriendo"}] * 6
        + [{"property_type": "Lote"}]
        + [{"price_period": "Mensual"}] * 4
        + [{"surface_total": None}] * 3
        + [{"price": 1e6}, {"surface_total": 5.0}, {"currency": "USD"}]
        + [{"price": 2.5e8}] * 3
        + [{}] * 3
    )
    return export(tmp_path_factory.mktemp("funnel"), overrides, tails=1)


def test_summary_headlines(spark, funnel):
    assert dict(plans.summary_headlines(spark, funnel).collect()) == {
        "initial": 25,
        "final": 4,
        "kept_pct": 16,
        "rules": 13,
        # l5, l6, rooms, both surface columns, price_period and description.
        "columns_with_gaps": 7,
        "removed_not_home_sale": 7,
        "removed_monthly": 4,
        "removed_no_area": 3,
        "removed_republished": 2,
        "removed_extremes": 4,
    }


def test_top_rules(spark, funnel):
    removals = [(1, 6), (4, 4), (7, 3), (12, 2), (13, 2), (2, 1)]
    expected = [
        (rank, step, count, pytest.approx(100 * count / 21))
        for rank, (step, count) in enumerate(removals, 1)
    ]
    assert sorted(cleaning.top_rules(spark, funnel).collect()) == expected


def test_quality_checks(spark, tmp_path):
    overrides = [
        {"id": "twice", "price": 0.0},
        {"id": "twice", "price": 0.0},
        {
            "id": "twice",
            "price": 5e9,
            "surface_total": 1000.0,
            "bathrooms": 10.0,
            "rooms": 2.0,
        },
        {
            "price": 6e9,
            "price_period": "Mensual",
            "surface_covered": 81.0,
            "bedrooms": 0.0,
        },
        {
            "operation_type": "Arriendo",
            "price_period": "Mensual",
            "surface_total": 1001.0,
            "rooms": 1.0,
        },
        {"bathrooms": 11.0, "lon": None, "currency": "USD", "l1": None},
        {"lat": None, "currency": None, "l1": "Perú", "end_date": STILL_LISTED},
        {"lat": 40.0, "price": NAN, "surface_total": NAN, "bathrooms": NAN},
    ]
    flagged_once = """duplicate_row huge_price monthly_sale covered_over_total huge_area zero_bedrooms bedrooms_over_rooms
        many_bathrooms other_currency active""".split()
    flagged_twice = ["repeated_id", "zero_price", "outside_country", "other_country"]
    rows = quality.quality_checks(spark, export(tmp_path, overrides)).collect()
    expected = dict.fromkeys(flagged_once, (1, 12.5)) | dict.fromkeys(
        flagged_twice, (2, 25)
    )
    assert {row.check_name: (row.affected, row.pct) for row in rows} == expected


def test_null_profile(spark, tmp_path):
    overrides = [
        {"lat": None, "rooms": 3.0, "l5": ""},
        {"lat": NAN, "l5": "NA"},
        {"l4": None},
    ] + [{}] * 7
    rows = (
        quality.null_profile(spark, export(tmp_path, overrides))
        .orderBy("position")
        .collect()
    )
    assert [row[:4] for row in rows[3:9]] == [
        ("surface_covered", 10, 100, "high"),
        ("rooms", 9, 90, "high"),
        ("l5", 8, 80, "medium"),
        ("lat", 2, 20, "medium"),
        ("l4", 1, 10, "low"),
        ("ad_type", 0, 0, "low"),
    ]


def test_dashboard_rollup(spark, tmp_path):
    overrides = [
        {"l3": "Cali", "price": 1.6e8},
        {
            "l3": "Cali",
            "price": 3.2e8,
            "start_date": "2023-13-01",
            "end_date": STILL_LISTED,
        },
        {"l3": None, "price": 7.2e8, "property_type": "Casa"},
    ]
    assert sorted(
        market.dashboard_rollup(spark, export(tmp_path, overrides, tails=1)).collect()
    ) == [
        (0, "*", "*", "*", 3, 1, 400, 4),
        (1, "Cali", "*", "*", 2, 1, 240, 3),
        (1, "Sin dato", "*", "*", 1, 0, 720, 9),
        (2, "Cali", "Apartamento", "*", 2, 1, 240, 3),
        (2, "Sin dato", "Casa", "*", 1, 0, 720, 9),
        (3, "Cali", "Apartamento", "2023-05", 1, 0, 160, 2),
        (3, "Cali", "Apartamento", "Sin dato", 1, 1, 320, 4),
        (3, "Sin dato", "Casa", "2023-05", 1, 0, 720, 9),
    ]


def test_market_findings(spark, tmp_path):
    def make_homes(count: int, price_m2: float, **fields) -> list[dict]:
        """Build homes alternating between 50 and 100 square metres, with unique bedroom/bathroom combinations."""
        sizes = [
            (50.0 * (1 + i % 2), 1.0 + i // 2 % 10, 1.0 + i // 20) for i in range(count)
        ]
        return [
            {
                "surface_total": m2,
                "price": m2 * price_m2,
                "bedrooms": beds,
                "bathrooms": baths,
            }
            | fields
            for m2, beds, baths in sizes
        ]

    overrides = (
        make_homes(60, 6e6, l4="Norte")
        + make_homes(40, 3e6, l4="Sur")
        + make_homes(100, 2e6, l3="Cali", end_date="2023-06-30")
        + make_homes(50, 8e6, l3="Small", end_date=STILL_LISTED)
    )
    support = [
        {"area": area, "price": price}
        for area, price in [(50, 1e8), (100, 3e8), (150, 2e8), (5, 4e9)]
    ]
    rows = market.market_findings(
        spark, export(tmp_path, overrides, tails=3, support_listings=support)
    ).collect()
    # Area (mean 75, stddev 25) and price per square metre (mean 4.32, mean square 24.48) are independent.
    correlation = 25 * 4.32 / (6250 * 24.48 - (75 * 4.32) ** 2) ** 0.5
    assert {row.finding: (row.subject, row.value) for row in rows} == {
        "dearest_city": ("Bogotá D.C", 6),
        "dearest_zone": ("Norte", 6),
        "cheapest_zone": ("Sur", 3),
        "slowest_city": ("Cali", 60),
        "active_pct": (None, 20),
        "area_correlation": (None, pytest.approx(correlation)),
        "support_correlation": (None, pytest.approx(0.5)),
    }


def test_homes_with_recovered_area(spark, tmp_path):
    overrides = [
        {"title": "Casa de 120 m2"},
        {
            "surface_total": None,
            "title": "Casa de 95",
            "description": "M² y patio de 30 m2",
        },
        {"surface_total": NAN, "description": "Lote de 1.200 m2"},
        {"surface_covered": 90.0, "title": "Casa de 70 m2"},
    ]
    df = cleaning.homes_with_recovered_area(spark, export(tmp_path, overrides, tails=1))
    assert sorted(df.select("id", "area", "area_source").collect()) == [
        ("ad-0", 80, "column"),
        ("ad-1", 95, "text"),
    ]


def test_price_cuts_by_city(spark, tmp_path):
    price_histories = {
        "a": [2e8, 1e8, 1.8e8],
        "b": [4e8, 2.8e8, 0.0],
        "c": [2e8, 3e8],
        "d": [2e8],
    }
    updates = [
        update(100 * ord(listing_id) - hour, hour, id=listing_id, price=price)
        for listing_id, history in price_histories.items()
        for hour, price in enumerate(history)
    ]
    [row] = feed.price_cuts_by_city(
        spark, write_source(tmp_path, listing_updates=updates * 2)
    ).collect()
    assert (row.advertisements, row.lowered, row.raised, row.median_cut_pct) == (
        4,
        2,
        1,
        20,
    )


def test_segment_mix_by_city(spark, tmp_path):
    def make_home(
        city: str,
        zone: int,
        area: float,
        price_m2: float,
        bedrooms: float,
        bathrooms: float,
    ) -> dict:
        rooms = {"bedrooms": bedrooms, "bathrooms": bathrooms}
        return {
            "l3": city,
            "l4": str(zone),
            "surface_total": area,
            "price": area * price_m2,
        } | rooms

    overrides = [make_home("Cali", zone, 60, 2e6, 3, 2) for zone in range(3)] + [
        make_home("Cali", 0, 500, 2e6, 6, 5),
        make_home("Chía", 0, 40, 9e6, 1, 1),
        make_home("Chía", 0, 200, 5e6, 4, 4),
    ]
    rows = segments.segment_mix_by_city(
        spark, export(tmp_path, overrides, tails=1)
    ).collect()
    assert {
        (row.ciudad, row.segmento): (row.avisos, row.pct, row.precio) for row in rows
    } == {
        ("Cali", "Económicos estándar"): (3, 75, 120),
        ("Cali", "Grandes propiedades"): (1, 25, 1000),
        ("Chía", "Compactos en zona cara"): (1, 50, 360),
        ("Chía", "Amplios de precio alto"): (1, 50, 1000),
    }


def test_time_on_market_by_flag(spark, tmp_path):
    fair = [{"end_date": "2023-05-11"}] * 3 + [{"end_date": "2023-05-21"}]
    overpriced = [
        {"price": 4e8 + i, "end_date": end}
        for i, end in enumerate(["2023-05-11", "2023-05-31", STILL_LISTED])
    ]
    assert sorted(
        pricing.time_on_market_by_flag(
            spark, export(tmp_path, fair + overpriced, tails=1)
        ).collect()
    ) == [
        (flags.NEAR, 10, 4, 3, 0.25),
        (flags.NEAR, 20, 1, 1, 0),
        (flags.ABOVE, 10, 3, 1, pytest.approx(2 / 3)),
        (flags.ABOVE, 30, 2, 1, pytest.approx(1 / 3)),
    ]
