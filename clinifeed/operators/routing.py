"""Route rows to country tables and add their derived measures."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.countries import Countries
from clinifeed.functions.dates import age_in_years, days_since
from clinifeed.functions.text import WHITESPACE, strip, upper_ascii


def country_code(countries: Countries) -> Column:
    """Return the matching configured code, or null. Case-sensitive; ignores whitespace padding."""
    codes = [code for code in countries.codes if code == code.strip(WHITESPACE)]
    # Try an exact match first: almost all values are unpadded, and stripping costs far more.
    raw, stripped = F.col("country"), strip("country")
    return F.when(raw.isin(codes), raw).when(stripped.isin(codes), stripped)


def filter_routable(df: DataFrame, countries: Countries) -> DataFrame:
    """Return rows that match a configured country, adding their ``country_code``."""
    coded_df = df.withColumn("country_code", country_code(countries))
    return coded_df.filter(F.col("country_code").isNotNull())


def filter_unroutable(df: DataFrame, countries: Countries) -> DataFrame:
    """Return rows that cannot be routed to a country table, adding the ``reason``."""
    code = strip("country")
    reason = (
        F.when(code.isNull(), "missing")
        .when(code == "", "blank")
        .when(upper_ascii(code).isin(countries.codes), "wrong_case")
        .otherwise("unmapped")
    )
    return df.filter(country_code(countries).isNull()).withColumn("reason", reason)


def with_measures(df: DataFrame, as_of: date | Column) -> DataFrame:
    """Set ``age`` and ``days_since_last_consulted`` as of a day, which ``measured_on`` keeps."""
    return df.withColumns(
        {
            "age": age_in_years("dob", as_of),
            "days_since_last_consulted": days_since("last_consulted_date", as_of),
            "measured_on": F.lit(as_of),
        }
    )


def enrich_with_routing(df: DataFrame, countries: Countries, as_of: date) -> DataFrame:
    """Add measures and country configuration columns to all rows, including unroutable ones."""
    code = F.col("country_code")
    coded_df = with_measures(df, as_of).withColumn(
        "country_code", country_code(countries)
    )
    return coded_df.withColumns(
        {
            "country_name": countries.name_of(code),
            "allow_listed": countries.allow_listed().table_of(code).isNotNull(),
            "table_name": countries.table_of(code),
        }
    )


def route(df: DataFrame, countries: Countries, as_of: date | Column) -> DataFrame:
    """Return the routable staging rows with their ``table_name``, measures and ``staging_id``."""
    return (
        with_measures(filter_routable(df, countries), as_of)
        .withColumn("table_name", countries.table_of(F.col("country_code")))
        .withColumnRenamed("id", "staging_id")
    )
