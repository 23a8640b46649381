"""Cast raw text records to typed rows and validate them before storage."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.functions.dates import parse_birth_date, parse_date
from clinifeed.functions.text import (
    is_missing,
    null_if_missing,
    stored_length,
    strip,
    exceeds_width_sql,
)
from clinifeed.schema import (
    BUSINESS_COLUMNS,
    CODE_WIDTHS,
    COLUMN_WIDTHS,
    CUSTOMER_ID_WIDTH,
    NAME_WIDTHS,
)

DATE_PARSERS = {
    "open_date": parse_date,
    "last_consulted_date": parse_date,
    "dob": parse_birth_date,
}


def rejection_reason() -> Column:
    """Return the first validation rule a raw record fails, or null if it is valid."""
    return (
        F.when(is_missing("customer_name"), "missing_name")
        .when(is_missing("customer_id"), "missing_id")
        .when(is_missing("open_date"), "missing_open_date")
        .when(F.length("customer_id") > CUSTOMER_ID_WIDTH, "id_too_long")
        .when(parse_date("open_date").isNull(), "bad_open_date")
    )


def cast_business_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the business columns. Missing-value markers and unparseable dates become null."""
    return raw_df.withColumns(
        {
            name: DATE_PARSERS.get(name, null_if_missing)(name)
            for name in BUSINESS_COLUMNS
        }
    )


def is_valid() -> Column:
    """Return whether a typed row is valid, meaning its raw record has no ``rejection_reason``."""
    not_null_sql = "customer_name IS NOT NULL AND customer_id IS NOT NULL AND open_date IS NOT NULL"
    return F.expr(f"{not_null_sql} AND length(customer_id) <= {CUSTOMER_ID_WIDTH}")


def clean_records(raw_df: DataFrame) -> DataFrame:
    """Cast raw records and return the valid ones, without trimming or deduplicating."""
    return cast_business_columns(raw_df).filter(is_valid())


def strip_values(raw_df: DataFrame) -> DataFrame:
    """Strip whitespace from every business column, for sources that pad their fields.

    Uses a generator expression because Spark would inline a plain projection into every
    downstream filter on the column and evaluate the strip repeatedly.
    """
    stripped = F.struct(*(strip(name).alias(name) for name in BUSINESS_COLUMNS))
    other_columns = (name for name in raw_df.columns if name not in BUSINESS_COLUMNS)
    return raw_df.select(*other_columns, F.inline(F.array(stripped)))


def exceeds_column_widths() -> Column:
    """Return whether any value in a cleaned row exceeds the width of its target column."""
    overflows = (
        F.expr(exceeds_width_sql(name, width)) for name, width in COLUMN_WIDTHS.items()
    )
    return F.coalesce(reduce(operator.or_, overflows), F.lit(False))


def trim_codes(df: DataFrame) -> DataFrame:
    """Trim trailing spaces from the code columns, where they are only padding."""
    return df.withColumns({name: F.rtrim(name) for name in CODE_WIDTHS})


def fit_to_widths(df: DataFrame) -> DataFrame:
    """Normalize rows for staging: right-trim codes and trim name padding past the column width."""
    trimmed_names = {
        name: _trim_excess_spaces(name, width) for name, width in NAME_WIDTHS.items()
    }
    return trim_codes(df).withColumns(trimmed_names)


def _trim_excess_spaces(column: str, width: int) -> Column:
    trimmed = F.substring(column, 1, F.greatest(stored_length(column), F.lit(width)))
    return F.when(F.octet_length(column) > width, trimmed).otherwise(F.col(column))
