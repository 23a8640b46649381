"""Mergeable summaries of staging rows: distinct customers, percentiles and frequent values."""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.functions.dates import age_in_years, days_since
from clinifeed.operators.percentiles import add_cumulative_counts, percentile

# 2**14 registers take at most 16 KB and have a standard error of 0.8%.
REGISTER_BITS = 14
MERGE_GROUPS = 1024


def customer_sketches(df: DataFrame) -> DataFrame:
    """Count consultations and build a HyperLogLog customer sketch per country and load date."""
    # Hash the ids first because the sketch ignores empty strings.
    return df.groupBy("country_code", "load_date").agg(
        F.count("*").alias("consultations"),
        F.hll_sketch_agg(F.xxhash64("customer_id"), REGISTER_BITS).alias("customers"),
    )


def estimate_yearly_customers(sketches_df: DataFrame) -> DataFrame:
    """Merge ``customer_sketches`` into estimates per country and year (null for all years)."""
    periods = F.explode(F.array(F.year("load_date"), F.lit(None)))
    return (
        sketches_df.withColumn("load_year", periods)
        .groupBy("country_code", "load_year")
        .agg(
            F.sum("consultations").alias("consultations"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
    )


def compute_measure_percentiles(
    df: DataFrame, as_of: date, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of age and days since last consultation per country."""
    measures_df = df.select(
        "country_code",
        age_in_years("dob", as_of).alias("age"),
        days_since("last_consulted_date", as_of).alias("days_since_last_consulted"),
    )
    histogram_df = (
        measures_df.unpivot("country_code", None, "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("country_code", "measure", "value")
        .count()
    )
    estimates = (
        F.struct(F.lit(pct).alias("pct"), percentile("value", pct).alias("estimate"))
        for pct in percentiles
    )
    return (
        add_cumulative_counts(
            histogram_df, ["country_code", "measure"], "value", "count"
        )
        .groupBy("country_code", "measure")
        .agg(
            F.sum("count").alias("value_count"), F.array(*estimates).alias("estimates")
        )
        .select("*", F.inline("estimates"))
        .select("country_code", "measure", "pct", "value_count", "estimate")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find all values with a relative frequency of at least ``support``, and none below half that.

    A single pass builds Misra-Gries sketches with a frequency error below ``support / 4``.
    They are merged in two stages so that no task receives a sketch from every input partition.
    """
    max_items_tracked = ceil(12 / support)
    top_k = ceil(2 / support)
    strings_df = df.select(*(F.col(name).cast("string") for name in columns))
    partial_sketches_df = strings_df.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("_rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", F.col(name), F.lit(max_items_tracked)
            ).alias(name)
            for name in columns
        ),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    counts_df = (
        partial_sketches_df.unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("_rows").alias("_rows"), merged_sketch.alias("sketch"))
        .select("column_name", "_rows", F.inline(top_items))
    )
    is_frequent = F.col("item").isNotNull() & (
        F.col("count") >= 0.75 * support * F.col("_rows")
    )
    return counts_df.filter(is_frequent).select(
        "column_name",
        F.col("item").alias("frequent_value"),
        F.col("count").alias("rows_estimate"),
    )
