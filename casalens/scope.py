"""The market under study and its valid value ranges."""

from dataclasses import dataclass
from typing import NamedTuple

from casalens.functions.sql import literal, is_in


class Range(NamedTuple):
    """An interval with inclusive bounds."""

    low: float | None
    high: float | None

    def holds(self, expr: str) -> str:
        """Return a SQL BETWEEN condition for `expr`. A null value or bound makes its comparison null."""
        return f"({expr} BETWEEN {literal(self.low)} AND {literal(self.high)})"


@dataclass(frozen=True)
class Scope:
    """Labels and thresholds used by all rules. Each property returns a SQL condition on a listing.

    The defaults describe homes for sale in Colombia: the portal's labels, prices in pesos, areas
    in square metres and the country's bounding box.
    """

    operation: str = "Venta"
    house: str = "Casa"
    flat: str = "Apartamento"
    country: str = "Colombia"
    currency: str = "COP"
    rental_period: str = "Mensual"
    price: Range = Range(30e6, 5e9)
    area: Range = Range(20, 1000)
    room_count: Range = Range(1, 10)
    latitude: Range = Range(-4.3, 13.5)
    longitude: Range = Range(-79.1, -66.8)
    kept_quantiles: Range = Range(0.01, 0.99)

    @property
    def is_sale(self) -> str:
        return f"operation_type = {literal(self.operation)}"

    @property
    def is_home(self) -> str:
        return is_in("property_type", [self.house, self.flat])

    @property
    def is_house(self) -> str:
        return f"property_type = {literal(self.house)}"

    @property
    def is_home_sale(self) -> str:
        return f"({self.is_sale} AND {self.is_home})"

    @property
    def in_country(self) -> str:
        return f"l1 <=> {literal(self.country)}"

    @property
    def in_currency(self) -> str:
        return f"currency = {literal(self.currency)}"

    @property
    def priced_as_rental(self) -> str:
        return f"price_period <=> {literal(self.rental_period)}"

    @property
    def is_monthly_sale(self) -> str:
        return f"({self.is_sale} AND {self.priced_as_rental})"

    @property
    def is_misplaced(self) -> str:
        """The listing has a latitude, but its coordinates are incomplete or outside the bounding box."""
        in_bounds = f"{self.latitude.holds('lat')} AND {self.longitude.holds('lon')}"
        return f"(lat IS NOT NULL AND ({in_bounds}) IS NOT TRUE)"

    @property
    def has_plausible_rooms(self) -> str:
        return f"({self.room_count.holds('bedrooms')} AND {self.room_count.holds('bathrooms')})"


HOME_SALES = Scope()
