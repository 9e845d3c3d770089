"""Correlations between size and price, for the homes and for the secondary (support) source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casalens.functions.sql import correlation, literal
from casalens.operators.quantiles import bottom_n_condition, digest_order
from casalens.operators.reports import with_rank, summarize, tabulate
from casalens.scope import HOME_SALES, Scope

SIZE_FEATURES = ("area", "bedrooms", "bathrooms")

PLOT_SAMPLE_SIZE = 4000
PLOT_SEED = 42


def correlate_with_price(
    homes: DataFrame, features: Sequence[str] = SIZE_FEATURES
) -> DataFrame:
    """Return one row per feature with its Pearson correlation with price."""
    rows = (
        {
            "feature": literal(name),
            "homes": "count(*)",
            "correlation": correlation(name, "precio_millones"),
        }
        for name in features
    )
    return tabulate(homes, rows)


def filter_valid_support(support: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Keep the support listings whose area and price are within the bounds of `scope`."""
    return support.filter(
        f"{scope.area.holds('area')} AND {scope.price.holds('price')}"
    )


def correlate_support_area_price(
    support: DataFrame, scope: Scope = HOME_SALES
) -> DataFrame:
    """Return one row with the correlation between area and price over the valid support listings."""
    valid_support = filter_valid_support(support, scope)
    return summarize(
        valid_support, n_rows="count(*)", correlation=correlation("area", "price")
    )


def is_plotted(
    homes: DataFrame, size: int = PLOT_SAMPLE_SIZE, seed: int = PLOT_SEED
) -> str:
    """Build a SQL predicate that selects the `size` homes with the smallest seeded MD5 digest of their id."""
    return bottom_n_condition(
        homes, [*digest_order(_seeded_id(seed)), "row_no"], lambda _: size
    )


def scatter_points(
    homes: DataFrame,
    size: int = PLOT_SAMPLE_SIZE,
    seed: int = PLOT_SEED,
    columns: Sequence[str] = ("ciudad", "area", "precio_millones"),
) -> DataFrame:
    """Return the homes selected by `is_plotted`, numbered in digest order."""
    sample = homes.filter(is_plotted(homes, size, seed))
    return with_rank(sample, f"md5({_seeded_id(seed)}), row_no").select(
        "id", "position", *columns
    )


def _seeded_id(seed: int) -> str:
    return f"concat(id, '{seed:d}')"
