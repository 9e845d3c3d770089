"""Pricing from comparables: the nearest homes by area in the same market (city, property type and bedrooms).

This is an exact k-nearest-neighbors search that avoids joining each request to its whole market.
Homes are ranked by area within each market and each requested area is located in that ranking, so
only a small range of ranks around it needs to be searched.
"""

from pyspark.sql import DataFrame

from casalens.operators.dedup import first_per_key
from casalens.operators.joins import lookup_join
from casalens.operators.ordering import running_total
from casalens.operators.reports import summarize
from casalens.pricing.boosted import PREDICTION_COL
from casalens.sources.scratch import materialize

MARKET_KEYS = ("l3", "property_type", "bedrooms")
COMPARABLE_COLUMNS = (*MARKET_KEYS, "area", "row_no", "id", "precio_m2")

_POINT_KEYS = ("area", *MARKET_KEYS)
_POSITIONS_PER_BLOCK = 16


def price_from_comparables(
    requests: DataFrame, homes: DataFrame, k: int = 10
) -> DataFrame:
    """Price each request as its area times the median price per square meter of its `k` nearest homes.

    Ties in distance are broken by row order in the export.
    """
    ranked = _rank_homes_and_requests(requests, homes, k)
    query_points = ranked.filter("row_no IS NULL").selectExpr(
        *_POINT_KEYS, f"{_block_id_sql('place')} AS block"
    )
    blocks = materialize(
        _build_candidate_blocks(ranked.filter("row_no IS NOT NULL"), k)
    )
    prices = materialize(
        _price_points(
            lookup_join(
                query_points, blocks, [*MARKET_KEYS, "block"], spread_by="area"
            ),
            k,
        )
    )
    joined = lookup_join(
        requests.select("request_id", *_POINT_KEYS),
        prices,
        _POINT_KEYS,
        spread_by="request_id",
        how="left",
    )
    return joined.selectExpr(
        "request_id", "coalesce(found, 0) AS comparables", "nearest_id", PREDICTION_COL
    )


def _rank_homes_and_requests(
    requests: DataFrame, homes: DataFrame, k: int
) -> DataFrame:
    """Union homes with distinct query points (null `row_no`) and add `place`, a running count of homes per market."""
    # Among homes with the same market and area, only the first `k` can ever be selected.
    candidates = first_per_key(
        homes.filter("l3 IS NOT NULL").select(*COMPARABLE_COLUMNS),
        _POINT_KEYS,
        "row_no",
        k,
    )
    combined = candidates.unionByName(
        requests.select(*_POINT_KEYS).distinct(), allowMissingColumns=True
    )
    return materialize(
        running_total(
            combined,
            MARKET_KEYS,
            ["area", "row_no"],
            "int(row_no IS NOT NULL)",
            "place",
        )
    )


def _block_id_sql(rank_expr: str) -> str:
    return f"floor(({rank_expr}) / {_POSITIONS_PER_BLOCK})"


def _build_candidate_blocks(candidates: DataFrame, k: int) -> DataFrame:
    """For each block of ranks, collect every possible neighbor of a request in it (fewer than 3 * k + 16 homes).

    A request needs the `k` homes ranked above it. Below it, an extra `k - 1` may be needed, because
    ties on area are broken in favor of the lowest `row_no`.
    """
    first_block = _block_id_sql(f"greatest(place - {k}, 0)")
    last_block = _block_id_sql(f"place + {2 * (k - 1)}")
    exploded = candidates.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    return summarize(
        exploded,
        ["block", *MARKET_KEYS],
        homes="collect_list(struct(area, row_no, id, precio_m2))",
    )


def _price_points(query_points: DataFrame, k: int) -> DataFrame:
    """Price each query point from the `k` nearest candidates in its block's `homes` array."""
    distances_expr = "transform(homes, home -> struct(abs(home.area - area) AS gap, home.row_no, home.id, home.precio_m2))"
    nearest = query_points.selectExpr(
        *_POINT_KEYS, f"slice(sort_array({distances_expr}), 1, {k}) AS nearest"
    )
    rates = nearest.selectExpr(
        *_POINT_KEYS,
        "nearest[0].id AS nearest_id",
        "sort_array(nearest.precio_m2) AS rates",
    )
    median = "(rates[int((size(rates) - 1) / 2)] + rates[int(size(rates) / 2)]) / 2"
    return rates.selectExpr(
        *_POINT_KEYS,
        "size(rates) AS found",
        "nearest_id",
        f"area * ({median}) / 1e6 AS {PREDICTION_COL}",
    )
