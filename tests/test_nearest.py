"""Tests for the nearest-site search against brute force, and for zone inference from coordinates."""

import math

import numpy as np
import pandas as pd

from casalens.cleaning.jobs import zone_from_coordinates
from casalens.operators.nearest import EARTH_RADIUS_M, find_nearest_sites
from tests.rows import NAN, make_listing, write_source


def make_random_positions(rng: np.random.Generator, count: int) -> pd.DataFrame:
    """Generate positions centimetres to kilometres from a point on the equator where four grid cells meet."""
    lat, lon = rng.normal(size=(2, count)) * 10.0 ** rng.integers(-7, 0, count)
    return pd.DataFrame(
        {"town": rng.choice(["A", "B"], count), "lat": lat, "lon": lon - 74}
    )


def test_search_matches_brute_force_at_any_density(spark):
    rng = np.random.default_rng(3)
    positions = make_random_positions(rng, 400)
    sites = make_random_positions(rng, 3000).assign(site=rng.permutation(3000))
    expected_rows = []
    for town, lat, lon in positions.itertuples(index=False):
        town_sites = sites[sites.town == town]
        hav_lat, hav_lon = (
            np.sin(np.radians(delta) / 2) ** 2
            for delta in (town_sites.lat - lat, town_sites.lon - lon)
        )
        angle = 2 * np.arcsin(
            np.sqrt(
                hav_lat
                + np.cos(np.radians(lat)) * np.cos(np.radians(town_sites.lat)) * hav_lon
            )
        )
        distance_m, site = min(
            zip(np.floor(EARTH_RADIUS_M * angle + 0.5), town_sites.site)
        )
        if distance_m <= 1000:
            expected_rows.append((town, lat, lon, distance_m, site))
    result_df = find_nearest_sites(
        spark.createDataFrame(positions), spark.createDataFrame(sites), ["town"], 1000
    )
    assert (
        sorted(result_df.collect()) == sorted(expected_rows)
        and 200 < len(expected_rows) < 400
    )


def test_search_radius_is_inclusive_and_ties_resolve_to_first_listing(spark, tmp_path):
    def make_listing_at(
        row_no: int, city: str | None, zone: str | None, offset_m: float
    ) -> dict:
        return make_listing(
            row_no, l3=city, l4=zone, lat=4.6 + math.degrees(offset_m / EARTH_RADIUS_M)
        )

    listings = [
        *(make_listing_at(1, "A", None, 0), make_listing_at(2, "A", "Norte", 1000.4)),
        *(
            make_listing_at(3, "B", "Sin dato", 0),
            make_listing_at(4, "B", "Norte", 1000.6),
        ),
        *(
            make_listing_at(5, "C", None, 0),
            make_listing_at(6, "C", "Norte", 50.4),
            make_listing_at(7, "C", "Sur", -49.6),
        ),
        *(
            make_listing_at(8, None, None, 0),
            make_listing_at(9, "Sin dato", None, 0),
            make_listing_at(10, "A", None, NAN),
        ),
    ]
    assert sorted(
        zone_from_coordinates(
            spark, write_source(tmp_path, listings=listings)
        ).collect()
    ) == [
        (1, "ad-1", "A", "Norte", 2, 1000),
        (3, "ad-3", "B", None, None, None),
        (5, "ad-5", "C", "Norte", 6, 50),
    ]
