"""Data quality checks on the staging history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinifeed.operators.percentiles import add_cumulative_counts, percentile
from clinifeed.schema import BUSINESS_COLUMNS
from clinifeed.tables.staging import high_water_mark

# Each rule maps to two date columns; the first must not be later than the second.
DATE_RULES = {
    "consulted_before_open": ("open_date", "last_consulted_date"),
    "consulted_before_birth": ("dob", "last_consulted_date"),
    "opened_before_birth": ("dob", "open_date"),
    "consulted_after_load": ("last_consulted_date", "load_date"),
    "born_after_load": ("dob", "load_date"),
}


def backlog(history: DataFrame) -> DataFrame:
    """Count the processed, pending and missed rows in each load.

    Missed rows (``stranded_rows``) are unprocessed rows at or below the high-water mark.
    """
    rows = history.withColumn(
        "high_water_mark", history.agg(high_water_mark()).scalar()
    )
    is_unprocessed = ~F.col("processed")
    is_above_mark = F.col("id") > F.col("high_water_mark")
    return rows.groupBy("load_date", "high_water_mark").agg(
        F.count_if("processed").alias("processed_rows"),
        F.count_if(is_unprocessed & is_above_mark).alias("pending_rows"),
        F.count_if(is_unprocessed & ~is_above_mark).alias("stranded_rows"),
        F.min(F.when(is_unprocessed, F.col("id"))).alias("first_unprocessed_id"),
    )


def find_date_rule_violations(history: DataFrame) -> DataFrame:
    """Return one row per staged row and violated date rule, with the difference in days."""
    date_diffs = F.array(
        *(
            F.struct(
                F.lit(rule).alias("rule"),
                F.datediff(first_col, second_col).alias("days_off"),
            )
            for rule, (first_col, second_col) in DATE_RULES.items()
        )
    )
    rule_results = history.select("id", "customer_id", F.inline(date_diffs))
    return rule_results.filter(F.col("days_off") > 0).select(
        "id", "rule", "customer_id", "days_off"
    )


def compute_arrival_lags(history: DataFrame) -> DataFrame:
    """Compute each load's consultation arrival lag in days and its out-of-order row count."""
    daily_counts = (
        history.filter(F.col("last_consulted_date").isNotNull())
        .groupBy("customer_id", "load_date", "last_consulted_date")
        .agg(F.count("*").alias("rows"))
    )
    prior_loads_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("load_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_out_of_order = F.col("last_consulted_date") < F.max("last_consulted_date").over(
        prior_loads_window
    )
    lag_counts = (
        daily_counts.withColumn(
            "out_of_order", F.when(is_out_of_order, F.col("rows")).otherwise(0)
        )
        .groupBy(
            "load_date", F.datediff("load_date", "last_consulted_date").alias("lag")
        )
        .agg(F.sum("rows").alias("rows"), F.sum("out_of_order").alias("out_of_order"))
    )
    return (
        add_cumulative_counts(lag_counts, ["load_date"], "lag", "rows")
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("dated_rows"),
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
            F.sum("out_of_order").alias("out_of_order_rows"),
        )
    )


def deduplicate_consultations(history: DataFrame) -> DataFrame:
    """Deduplicate consultations, keeping the first occurrence and a count in ``copies``.

    Existing counts are preserved if the history has already been deduplicated.
    """
    copies = F.coalesce("copies", F.lit(1)) if "copies" in history.columns else F.lit(1)
    deduplicated = history.groupBy(*BUSINESS_COLUMNS).agg(
        F.min("id").alias("id"),
        F.min_by("load_date", "id").alias("load_date"),
        F.bool_or("processed").alias("processed"),
        F.sum(copies).alias("copies"),
    )
    return deduplicated.select(
        "id", *BUSINESS_COLUMNS, "load_date", "processed", "copies"
    )
