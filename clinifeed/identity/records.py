"""Master records and identity conflicts derived from each customer id's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.functions.text import comparable_name, has_text
from clinifeed.operators.latest import RECENCY_ORDER_COLUMNS
from clinifeed.schema import BUSINESS_COLUMNS, DATE_COLUMNS


def build_master_records(history: DataFrame) -> DataFrame:
    """Build one record per customer from the latest non-blank value of each field.

    ``open_date`` and ``last_consulted_date`` instead take their minimum and maximum, respectively.
    """

    def aggregate_field(name: str) -> Column:
        if name == "open_date":
            return F.min(name)
        if name == "last_consulted_date":
            return F.max(name)
        has_value = F.col(name).isNotNull() if name in DATE_COLUMNS else has_text(name)
        return F.max(F.when(has_value, F.struct(*RECENCY_ORDER_COLUMNS, name)))[name]

    fields = (
        aggregate_field(name).alias(name)
        for name in BUSINESS_COLUMNS
        if name != "customer_id"
    )
    records = history.groupBy("customer_id").agg(
        *fields, F.count("*").alias("row_count")
    )
    return records.select(*BUSINESS_COLUMNS, "row_count")


def find_conflicts(history: DataFrame) -> DataFrame:
    """Return the customer ids with more than one name, birth date or open date."""
    versions = history.groupBy(
        "customer_id", "customer_name", "dob", "open_date"
    ).count()
    customers = versions.groupBy("customer_id").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct(comparable_name("customer_name")).alias("name_count"),
        F.count_distinct("dob").alias("dob_count"),
        F.count_distinct("open_date").alias("open_date_count"),
        F.min("dob").alias("earliest_dob"),
        F.max("dob").alias("latest_dob"),
    )
    return customers.filter(
        F.greatest("name_count", "dob_count", "open_date_count") > 1
    )


def identities(history: DataFrame) -> DataFrame:
    """Return distinct ``customer_id, dob, name`` rows, excluding null dates and blank names."""
    return (
        history.filter(F.col("dob").isNotNull() & has_text("customer_name"))
        .select("customer_id", "dob", comparable_name("customer_name").alias("name"))
        .distinct()
    )
