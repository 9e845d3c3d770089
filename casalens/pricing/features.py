"""Feature definitions and preparation for the price models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from casalens.functions.sql import is_in

TARGET = "precio_millones"
PHYSICAL_FEATURES = ("area", "bedrooms", "bathrooms", "es_casa")

CITY_COL = "ciudad_ml"
OTHER_CITIES = "Otras"
NUM_TOP_CITIES = 20

# Columns required to train and evaluate a price model.
MODEL_COLUMNS = ("id", "row_no", "ciudad", *PHYSICAL_FEATURES, TARGET)

# Columns that leak the target: derived from the price, or only known after the listing has closed.
LEAKAGE_COLUMNS = frozenset(
    {
        TARGET,
        "price",
        "asking_price",
        "asking_millions",
        "precio_m2",
        "z_precio_m2",
        "grupo",
        "segmento",
    }
    | {
        "precio_estimado",
        "diferencia_pct",
        "estado_precio",
        "end_date",
        "dias_publicado",
        "esta_activo",
    }
)


@dataclass(frozen=True)
class Features:
    """A model's numeric columns, and its categorical columns with their known values."""

    numeric: Sequence[str] = PHYSICAL_FEATURES
    categories: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self):
        if leakage_cols := sorted(LEAKAGE_COLUMNS.intersection(self.names)):
            raise ValueError(
                f"A price model must not see {', '.join(leakage_cols)}: it would give the price away."
            )

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categories]

    def with_category(self, column: str, values: Sequence[str]) -> "Features":
        """Return a copy with an extra categorical column. Anything not in `values` maps to one shared category."""
        return Features(self.numeric, {**self.categories, column: values})


def get_most_frequent_values(df: DataFrame, column: str, limit: int) -> list[str]:
    """Return the `limit` most frequent non-null values of `column`, breaking ties by ascending value."""
    counts = df.filter(f"{column} IS NOT NULL").groupBy(column).count()
    return [
        row[0]
        for row in counts.orderBy(["count", column], ascending=[False, True])
        .limit(limit)
        .collect()
    ]


def with_city_category(df: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Add `ciudad_ml`: the row's `ciudad` if it is in `cities`, otherwise `OTHER_CITIES`."""
    return df.selectExpr(
        "*", f"IF({is_in('ciudad', cities)}, ciudad, '{OTHER_CITIES}') AS {CITY_COL}"
    )


def prepare_features(
    homes: DataFrame, main_cities: int = NUM_TOP_CITIES
) -> tuple[DataFrame, Features]:
    """Return `homes` with the city category added, and the feature set of the study's best model."""
    cities = [
        city
        for city in get_most_frequent_values(homes, "ciudad", main_cities)
        if city != OTHER_CITIES
    ]
    return with_city_category(homes, cities), Features().with_category(CITY_COL, cities)
