"""Nearest-neighbour zone suggestions for listings that have coordinates but no zone."""

from pyspark.sql import DataFrame

from casalens.functions.listing import is_known
from casalens.operators.joins import lookup_join
from casalens.operators.nearest import find_nearest_sites
from casalens.scope import HOME_SALES, Scope

MAX_DISTANCE_M = 1000


def suggest_zones(
    listings: DataFrame, max_distance_m: int = MAX_DISTANCE_M, scope: Scope = HOME_SALES
) -> DataFrame:
    """Suggest the nearest neighbour's zone for each listing with a city and valid coordinates but no zone.

    Candidates are listings in the same city with a known zone. Ties on distance in whole metres are
    broken by export order. The suggestion is null if no candidate is within `max_distance_m`.
    """
    geolocated = listings.filter(
        f"{is_known('l3')} AND {scope.latitude.holds('lat')} AND {scope.longitude.holds('lon')}"
    )
    with_zone = geolocated.filter(is_known("l4")).selectExpr(
        "l3", "lat", "lon", "struct(row_no, l4) AS site"
    )
    missing_zone = geolocated.filter(f"({is_known('l4')}) IS NOT TRUE").select(
        "row_no", "id", "l3", "lat", "lon"
    )
    neighbours = find_nearest_sites(missing_zone, with_zone, ["l3"], max_distance_m)
    return lookup_join(
        missing_zone, neighbours, ["l3", "lat", "lon"], "row_no", "left"
    ).selectExpr(
        "row_no",
        "id",
        "l3",
        "site.l4 AS suggested_zone",
        "site.row_no AS neighbour_row_no",
        "distance_m",
    )
