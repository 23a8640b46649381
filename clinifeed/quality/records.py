"""Per-batch data quality checks on feed records before they are loaded."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.countries import Countries
from clinifeed.functions.text import null_if_missing, stored_length, strip
from clinifeed.operators import cleaning
from clinifeed.operators.routing import country_code
from clinifeed.schema import BUSINESS_COLUMNS, COLUMN_WIDTHS
from clinifeed.session import run_concurrently
from clinifeed.sources.warehouse import Warehouse

REJECTED_ROWS = "rejected_rows"
VALID_ROWS = "valid_rows"


def quarantine(warehouse: Warehouse, records: DataFrame) -> None:
    """Append cleaned rows to ``valid_rows`` and raw rejects, with reasons, to ``rejected_rows``."""
    validated = records.withColumn("reason", cleaning.rejection_reason())
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                REJECTED_ROWS, validated.filter(F.col("reason").isNotNull())
            ),
            lambda: warehouse.append(VALID_ROWS, cleaning.clean_records(records)),
        )


def strip_and_clean(records: DataFrame) -> DataFrame:
    """Clean after stripping every field. ``rescued`` rows would have been dropped otherwise."""
    flagged = records.withColumn("rescued", cleaning.rejection_reason().isNotNull())
    return cleaning.clean_records(cleaning.strip_values(flagged))


def find_width_violations(records: DataFrame) -> DataFrame:
    """Count the valid rows that exceed the staging column width, per batch and text column."""

    def build_width_stats(name: str, width: int) -> Column:
        length = stored_length(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(length > width).alias("violations"),
            F.max(length).alias("longest"),
            F.min(F.when(length > width, F.col("record_id"))).alias("first_record_id"),
        )

    column_stats = F.array(
        *(build_width_stats(name, width) for name, width in COLUMN_WIDTHS.items())
    )
    batches = (
        cleaning.clean_records(records)
        .groupBy("load_date")
        .agg(column_stats.alias("columns"))
    )
    is_accepted = F.forall("columns", lambda stats: stats.violations == 0)
    return batches.select(
        "load_date", F.inline("columns"), is_accepted.alias("batch_accepted")
    )


def reconcile_batches(records: DataFrame, countries: Countries) -> DataFrame:
    """Count each batch's rows by outcome, and the distinct customers it would upsert."""
    rows = cleaning.cast_business_columns(
        records.withColumn("reason", cleaning.rejection_reason())
    )
    reason = F.col("reason")
    code = country_code(countries)
    is_staged = reason.isNull()
    is_upsert_candidate = (
        F.col("last_consulted_date").isNotNull() & F.col("country").isNotNull()
    )
    upserted_customer_id = F.when(is_staged & is_upsert_candidate, F.col("customer_id"))
    return rows.groupBy("load_date").agg(
        F.count("*").alias("rows_read"),
        *_build_conditional_counts(
            {
                "missing_mandatory": reason.startswith("missing_"),
                "id_too_long": reason == "id_too_long",
                "bad_open_date": reason == "bad_open_date",
                "routed": is_staged & code.isNotNull(),
                "unrouted": is_staged & code.isNull(),
                "staged": is_staged,
            }
        ),
        F.count_distinct(upserted_customer_id).alias("customers_upserted"),
    )


def _build_conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each business column per batch.

    Reports missing, padded, unparseable, distinct and most frequent values. Rows are pre-aggregated
    by value, so each check runs once per distinct value.
    """
    value_counts = (
        records.unpivot("load_date", list(BUSINESS_COLUMNS), "column_name", "value")
        .groupBy("load_date", "column_name", "value")
        .agg(F.count("*").alias("rows"))
        .withColumn("value", null_if_missing("value"))
    )
    value = F.col("value")
    is_present = F.col("value").isNotNull()
    is_unparseable = F.coalesce(
        *(
            F.when(F.col("column_name") == name, parse("value").isNull())
            for name, parse in cleaning.DATE_PARSERS.items()
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    most_frequent = F.min(F.when(is_present, F.struct(-F.col("rows"), value)))
    return value_counts.groupBy("load_date", "column_name").agg(
        count_rows_where(~is_present).alias("missing"),
        count_rows_where(is_present).alias("present"),
        count_rows_where(value != strip(value)).alias("padded"),
        count_rows_where(is_present & is_unparseable).alias("unreadable"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("longest"),
        most_frequent["value"].alias("top_value"),
    )
