"""Feed date parsing and derived metrics: age and elapsed days."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365


def parse_date(column: str) -> Column:
    """Parse exactly eight ASCII digits as ``yyyyMMdd``, returning null for invalid input."""
    return _parse_date_parts(column, r"^(?!0000)[0-9]{8}\z", year=1, month=5, day=7)


def parse_birth_date(column: str) -> Column:
    """Parse ``ddMMyyyy`` from the first eight characters, since some sources append a time."""
    return _parse_date_parts(
        column, r"^[0-9]{4}(?!0000)[0-9]{4}", year=5, month=3, day=1
    )


def _parse_date_parts(
    column: str, pattern: str, year: int, month: int, day: int
) -> Column:
    """Parse a date from its parts' 1-based positions. Casting is faster than using a format."""
    parts = f"substr({column}, {year}, 4), substr({column}, {month}, 2), substr({column}, {day}, 2)"
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{pattern}' THEN try_cast(concat_ws('-', {parts}) AS date) END"
    )


def days_since(day: Column | str, as_of: date | Column) -> Column:
    """Return the signed number of days from ``day`` to ``as_of``."""
    return F.datediff(F.lit(as_of), day)


def age_in_years(dob: Column | str, as_of: date | Column) -> Column:
    """Return age in whole 365-day years, ignoring leap days. Negative for future birth dates."""
    return F.floor(days_since(dob, as_of) / DAYS_PER_YEAR).cast("int")


def month_index(day: Column | str) -> Column:
    """Return a sequential calendar month index for month arithmetic and window range frames."""
    return F.year(day) * 12 + F.month(day) - 1
