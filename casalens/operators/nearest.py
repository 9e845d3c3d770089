"""Exact geospatial nearest-neighbour search, using branch and bound over progressively finer grids.

Cross-joining the positions and sites in a grid cell would be quadratic in dense areas. Instead, each position is
compared with one site per cell, and a cell is expanded into at most 16 subcells only if it may contain a better match.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from casalens.functions.sql import literal
from casalens.operators.joins import lookup_join
from casalens.operators.reports import summarize
from casalens.sources.scratch import materialize

EARTH_RADIUS_M = 6_371_000

# Cells per degree at each grid level, from 1.7 km cells down to coordinate precision.
GRID_RESOLUTIONS = [2**bits for bits in range(6, 55, 2)]


def haversine_distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build a SQL expression for the haversine distance in metres between two positions given in degrees."""
    hav_lat, hav_lon = (
        f"pow(sin(radians({end} - {start}) / 2), 2)"
        for start, end in ((lat1, lat2), (lon1, lon2))
    )
    return f"{2 * EARTH_RADIUS_M} * asin(sqrt({hav_lat} + cos(radians({lat1})) * cos(radians({lat2})) * {hav_lon}))"


def find_nearest_sites(
    positions: DataFrame, sites: DataFrame, keys: Sequence[str], radius_m: int
) -> DataFrame:
    """Return a materialized table of each distinct position's nearest `site` with matching `keys` and its `distance_m`.

    Both inputs must have `lat` and `lon`, away from the poles and the antimeridian. Distances are rounded to whole
    metres before comparison, and ties go to the lowest `site`. Positions with no site within `radius_m` are dropped.
    """
    location_cols = [*keys, "lat", "lon"]
    distinct_sites = materialize(summarize(sites, location_cols, site="min(site)"))
    null_best = f"CAST(NULL AS STRUCT<distance_m: INT, site: {sites.schema['site'].dataType.simpleString()}>) AS best"
    frontier = _cells_within(
        positions.select(*location_cols).distinct(), radius_m
    ).selectExpr("*", null_best)
    results = []
    for coarse_res, fine_res in zip(GRID_RESOLUTIONS, GRID_RESOLUTIONS[1:]):
        candidates = lookup_join(
            frontier,
            _subdivisions(distinct_sites, keys, coarse_res, fine_res),
            [*keys, "y", "x"],
            "lat, lon",
        )
        pruned = materialize(_prune_candidates(candidates, location_cols, radius_m))
        is_resolved = (
            "true" if fine_res == GRID_RESOLUTIONS[-1] else "size(promising) = 0"
        )
        results.append(pruned.filter(is_resolved).select(*location_cols, "best.*"))
        frontier = pruned.selectExpr(*location_cols, "best", "inline(promising)").drop(
            "at_best"
        )
        if frontier.isEmpty():
            break
    return materialize(
        reduce(DataFrame.union, results).filter(f"distance_m <= {radius_m}")
    )


def _cells_within(positions: DataFrame, radius_m: int) -> DataFrame:
    """Explode each position into the coarsest-grid cells (`y`, `x`) that may contain a site within `radius_m`."""
    dlat = literal(math.degrees((radius_m + 1) / EARTH_RADIUS_M))
    dlon = f"{dlat} / cos(radians(abs(lat) + {dlat}))"

    def explode_cells(centre: str, delta: str) -> str:
        first, last = (
            f"floor(({centre} {sign} {delta}) * {GRID_RESOLUTIONS[0]})" for sign in "-+"
        )
        return f"explode(sequence({first}, {last}))"

    return positions.selectExpr("*", f"{explode_cells('lat', dlat)} AS y").selectExpr(
        "*", f"{explode_cells('lon', dlon)} AS x"
    )


def _subdivisions(
    sites: DataFrame, keys: Sequence[str], coarse_res: int, fine_res: int
) -> DataFrame:
    """Collect each coarse cell's non-empty subcells as `parts`, each with its lowest `site` and its sites' extent."""
    subcells = summarize(
        sites.selectExpr(
            "*", f"floor(lat * {fine_res}) AS y", f"floor(lon * {fine_res}) AS x"
        ),
        [*keys, "y", "x"],
        lowest="min(struct(site, lat, lon))",
        extent_m=f"{EARTH_RADIUS_M} * radians(hypot(max(lat) - min(lat), max(lon) - min(lon)))",
    )
    parent_cell = (
        f"floor(lowest.lat * {coarse_res}) AS y",
        f"floor(lowest.lon * {coarse_res}) AS x",
    )
    with_parent = subcells.selectExpr(
        *keys, "struct(y, x, lowest, extent_m) AS part", *parent_cell
    )
    return materialize(
        summarize(with_parent, [*keys, "y", "x"], parts="collect_list(part)")
    )


def _prune_candidates(
    candidates: DataFrame, location_cols: Sequence[str], radius_m: int
) -> DataFrame:
    """Return each position's current `best` site and the subcells that may contain a better one (`promising`)."""
    distance_expr = haversine_distance("lat", "lon", "lowest.lat", "lowest.lon")
    distances = candidates.selectExpr(
        *location_cols, "best", "inline(parts)"
    ).selectExpr("*", f"{distance_expr} AS metres")
    with_bounds = distances.selectExpr(
        "*",
        "struct(int(round(metres)) AS distance_m, lowest.site AS site) AS found",
        "struct(int(round(greatest(metres - extent_m, 0))) AS distance_m, lowest.site AS site) AS at_best",
    )
    aggregated = summarize(
        with_bounds,
        location_cols,
        best="min(least(best, found))",
        parts=f"collect_list(struct(y, x, at_best)) FILTER (WHERE at_best < found AND at_best.distance_m <= {radius_m})",
    )
    return aggregated.selectExpr(
        *location_cols,
        "best",
        "filter(parts, part -> part.at_best < best) AS promising",
    )
