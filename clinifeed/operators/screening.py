"""Validate each input file's header and rows to decide whether to load or reject it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.operators import cleaning

LOADED = "loaded"
SKIPPED = "skipped"
NON_ERROR_STATUSES = (LOADED, SKIPPED)


@dataclass(frozen=True)
class Rules:
    """Validation options for input files.

    ``strip_fields`` strips whitespace around values. ``fail_on_refusal`` fails the entire batch
    if any file is rejected, for sources whose files must be loaded together.
    """

    check_widths: bool = True
    strip_fields: bool = False
    fail_on_refusal: bool = False


DEFAULT_RULES = Rules()


def validate_rows(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cast the output of ``layout.parse_text_records`` and add ``valid`` and ``too_wide`` flags."""
    if rules.strip_fields:
        raw_df = cleaning.strip_values(raw_df)
    too_wide = (
        F.lit(rules.check_widths) & F.col("valid") & cleaning.exceeds_column_widths()
    )
    typed_df = cleaning.cast_business_columns(raw_df).withColumn(
        "valid", cleaning.is_valid()
    )
    return typed_df.withColumn("too_wide", too_wide)


def build_error_aggregates() -> list[Column]:
    """Build aggregates for a file's valid row count and the first line of each error type."""
    return [
        F.expr("count_if(valid) AS valid_rows"),
        F.expr("min(line_number) FILTER (WHERE shape = 'long') AS first_long_line"),
        F.expr("min(line_number) FILTER (WHERE too_wide) AS first_too_wide_line"),
    ]


def status() -> Column:
    """Return the first match: ``empty``, ``bad_header``, ``long_line``, ``too_wide``, ``loaded``."""
    return (
        F.when(F.col("header_status") == "empty", "empty")
        .when(F.col("header_status") != "valid", "bad_header")
        .when(F.col("first_long_line").isNotNull(), "long_line")
        .when(F.col("first_too_wide_line").isNotNull(), "too_wide")
        .otherwise(LOADED)
    )


def add_file_status(headers_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Add ``status`` and the ``build_error_aggregates`` columns to each file in ``headers_df``."""
    report_df = headers_df.join(
        validated_df.groupBy("file").agg(*build_error_aggregates()), "file", "left"
    )
    return report_df.withColumns(
        {"valid_rows": F.zeroifnull("valid_rows"), "status": status()}
    )
