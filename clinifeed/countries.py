"""Country configuration: codes, names and target tables."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.functions.lookups import lookup_value

UNKNOWN_COUNTRY = "Unknown Country"

# Each country has its own table, so the list is configuration and is inlined in the query plan.
MAX_COUNTRIES = 10_000


class Country(NamedTuple):
    """A country's feed code and the name used to derive its table name."""

    code: str
    name: str
    allow_listed: bool

    @property
    def table(self) -> str:
        return f"table_{self.name.lower()}"


class Countries:
    """A set of countries with lookups that require no join or shuffle."""

    def __init__(self, entries: Iterable[Country]):
        self._entries = sorted(entries)
        if len(self._entries) > MAX_COUNTRIES:
            raise ValueError(f"at most {MAX_COUNTRIES} countries can be configured")
        if len(set(self.codes)) < len(self._entries):
            raise ValueError("a country code is configured twice")

    @classmethod
    def from_table(cls, country_map_df: DataFrame) -> "Countries":
        """Read the configuration from a table of ``code, country_name, allow_listed``."""
        entries_df = country_map_df.select("code", "country_name", "allow_listed")
        return cls(Country(*row) for row in entries_df.take(MAX_COUNTRIES + 1))

    def __iter__(self) -> Iterator[Country]:
        return iter(self._entries)

    @property
    def codes(self) -> list[str]:
        return [country.code for country in self]

    def allow_listed(self) -> "Countries":
        """Return the countries whose tables may be created when they first appear in a feed."""
        return Countries(country for country in self if country.allow_listed)

    def name_of(self, code: Column) -> Column:
        """The name for an exact code, else ``Unknown Country``."""
        names_by_code = {country.code: country.name for country in self}
        return F.coalesce(
            lookup_value(names_by_code, code, "string"), F.lit(UNKNOWN_COUNTRY)
        )

    def table_of(self, code: Column) -> Column:
        """Look up the table name by exact code, returning null if there is no match."""
        return lookup_value(
            {country.code: country.table for country in self}, code, "string"
        )


# Default country configuration: code, name and allow-list flag.
DEFAULT_COUNTRIES = Countries(
    [
        Country("USA", "United_States", True),
        Country("IND", "India", True),
        Country("AU", "Australia", True),
        Country("CAN", "Canada", True),
        Country("PHL", "Philippines", True),
        Country("UK", "United_Kingdom", False),
        Country("DEU", "Germany", False),
        Country("FRA", "France", False),
        Country("JPN", "Japan", False),
        Country("CHN", "China", False),
        Country("BRA", "Brazil", False),
        Country("ZAF", "South_Africa", False),
        Country("RUS", "Russia", False),
    ]
)
