"""Build the cleaned homes table: valid listings, deduplicated by id and property, with price outliers removed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casalens.cleaning.rules import filter_valid_listings
from casalens.functions.listing import lifetime_columns, coalesce_unknown
from casalens.operators.dedup import first_per_key
from casalens.operators.quantiles import quantiles
from casalens.schema import EXPORT_SCHEMA, FREE_TEXT_COLUMNS
from casalens.scope import HOME_SALES, Range, Scope
from casalens.sources.scratch import materialize
from casalens.sources.tables import read_listings

# Deduplication key: listings that match on these columns are treated as the same property.
PROPERTY_KEY = ("l3", "l4", "area", "bedrooms", "bathrooms", "price")

# ad_type is constant, created_on duplicates start_date, and the l5 and l6 locations are mostly missing.
UNUSED_COLUMNS = ("ad_type", "created_on", "l5", "l6")

HOME_COLUMNS = (
    "row_no",
    *(
        column
        for column in EXPORT_SCHEMA
        if column not in UNUSED_COLUMNS + FREE_TEXT_COLUMNS
    ),
    "esta_activo",
    "dias_publicado",
    "area",
    "precio_millones",
    "precio_m2",
    "es_casa",
    "ciudad",
    "zona",
)


@dataclass(frozen=True)
class CleaningResult:
    """Materialized, deduplicated `properties` and the outlier `limits` for their price per square metre."""

    properties: DataFrame
    limits: Range

    @property
    def within_limits(self) -> str:
        return self.limits.holds("precio_m2")

    @property
    def homes(self) -> DataFrame:
        """The cleaned rows, excluding outliers. Repeated reads do not rerun the cleaning pipeline."""
        return self.properties.filter(self.within_limits)


def derived_columns(scope: Scope = HOME_SALES) -> dict[str, str]:
    """Return the SQL expression for each derived column of the homes table."""
    return {
        **lifetime_columns(),
        "precio_millones": "price / 1e6",
        "precio_m2": "try_divide(price, area)",
        "es_casa": f"int({scope.is_house})",
        "ciudad": coalesce_unknown("l3"),
        "zona": coalesce_unknown("l4"),
    }


def advertisements(listings: DataFrame, scope: Scope = HOME_SALES) -> DataFrame:
    """Return the first valid row for each listing id."""
    return first_per_key(filter_valid_listings(listings, scope), ["id"], "row_no")


def clean_advertisements(
    unique_listings: DataFrame,
    columns: Sequence[str] = HOME_COLUMNS,
    scope: Scope = HOME_SALES,
) -> CleaningResult:
    """Deduplicate by property and compute the outlier bounds. Expects valid listings with unique ids."""
    derived = derived_columns(scope)
    select_exprs = (
        f"{derived.get(name, name)} AS {name}"
        for name in dict.fromkeys([*columns, "precio_m2"])
    )
    properties = materialize(
        first_per_key(unique_listings, PROPERTY_KEY, "row_no").selectExpr(*select_exprs)
    )
    return CleaningResult(
        properties, Range(*quantiles(properties, "precio_m2", scope.kept_quantiles))
    )


def clean(
    listings: DataFrame,
    columns: Sequence[str] = HOME_COLUMNS,
    scope: Scope = HOME_SALES,
) -> CleaningResult:
    """Apply all cleaning rules in one scan and two shuffles.

    The result contains `columns` and `precio_m2`. Selecting fewer columns prunes the scan, the
    shuffles and the materialized table.
    """
    return clean_advertisements(advertisements(listings, scope), columns, scope)


def read_homes(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read and clean the raw export in the `source` directory, returning `columns` and `precio_m2`."""
    return clean(read_listings(spark, source), columns).homes
