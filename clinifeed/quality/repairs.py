"""Recover malformed data that a load would discard. Only unambiguous cases are repaired."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.functions.fields import split_fields
from clinifeed.functions.text import comparable_name, is_missing, strip
from clinifeed.operators.cleaning import (
    DATE_PARSERS,
    cast_business_columns,
    exceeds_column_widths,
    is_valid,
)
from clinifeed.operators.joins import skew_safe_join
from clinifeed.schema import BUSINESS_COLUMNS
from clinifeed.sources import archive
from clinifeed.sources.workspace import materialize, new_folder

# Match dates in the column's expected field order, with separators or the ".0" spreadsheets add.
_YEAR_FIRST_PATTERN = r"^([0-9]{4})[-/.]?([0-9]{2})[-/.]?([0-9]{2})(?:\.0)?\z"
_DAY_FIRST_PATTERN = r"^([0-9]{2})[-/.]?([0-9]{2})[-/.]?([0-9]{4})"


def suggest_date_repairs(records: DataFrame) -> DataFrame:
    """Return each unparseable date with its repair, or null if there is no unambiguous repair."""

    def select_unparseable(name: str) -> Column:
        is_unparseable = ~is_missing(name) & DATE_PARSERS[name](name).isNull()
        return F.when(is_unparseable, F.col(name)).alias(name)

    is_dob = F.col("column_name") == "dob"
    normalized = F.translate(strip("delivered"), "０１２３４５６７８９", "0123456789")
    digits = F.regexp_replace(
        normalized,
        F.when(is_dob, _DAY_FIRST_PATTERN).otherwise(_YEAR_FIRST_PATTERN),
        "$1$2$3",
    )
    repaired = F.coalesce(
        *(
            F.when(F.col("column_name") == n, parse("digits"))
            for n, parse in DATE_PARSERS.items()
        )
    )
    return (
        records.select("record_id", *map(select_unparseable, DATE_PARSERS))
        .unpivot("record_id", None, "column_name", "delivered")
        .filter(F.col("delivered").isNotNull())
        .withColumn("digits", digits)
        .select("record_id", "column_name", "delivered", repaired.alias("repaired"))
    )


def parse_rows_by_column_name(lines: DataFrame) -> DataFrame:
    """Parse the data lines of files whose header is invalid but names each business column once.

    Case, whitespace, column order and extra columns are ignored. A line's ``status`` is the first
    match among ``long_line`` (its values may have shifted), ``invalid``, ``too_wide`` and
    ``rescued``. Staging would accept only ``rescued`` rows.
    """
    recoverable_lines = skew_safe_join(
        lines, _resolve_column_positions(lines), "file_id", "inner", spread_by="line_id"
    )
    values = (
        F.try_element_at("fields", F.col("places")[index]).alias(name)
        for index, name in enumerate(BUSINESS_COLUMNS)
    )
    typed_rows = cast_business_columns(
        recoverable_lines.filter("line_id > header_position AND line_text != ''")
        .withColumn("fields", split_fields("line_text"))
        .withColumn("is_long", F.size("fields") > F.col("header_fields"))
        .select("line_id", "file_id", "is_long", F.inline(F.array(F.struct(*values))))
    )
    status = (
        F.when(F.col("is_long"), "long_line")
        .when(~is_valid(), "invalid")
        .when(exceeds_column_widths(), "too_wide")
        .otherwise("rescued")
    )
    return typed_rows.withColumn("status", status).drop("is_long")


def _resolve_column_positions(lines: DataFrame) -> DataFrame:
    expected_names = F.lit(list(BUSINESS_COLUMNS))
    matched_names = F.filter(
        "names", lambda name: F.array_contains(expected_names, name)
    )
    positions = F.transform(
        expected_names, lambda name: F.array_position("names", name).cast("int")
    )
    files = (
        archive.parse_file_headers(lines)
        .filter("header_status = 'invalid'")
        .withColumn("names", F.transform(split_fields("header"), comparable_name))
        .filter(F.sort_array(matched_names) == F.sort_array(expected_names))
        .select(
            "file_id", "header_position", "header_fields", positions.alias("places")
        )
    )
    return materialize(files, new_folder(lines.sparkSession, "column-places"))
