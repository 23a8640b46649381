"""Named jobs backed by sketches and samples."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinifeed.operators.cleaning import clean_records
from clinifeed.sketches import summaries
from clinifeed.sketches.membership import CustomerBloomFilter
from clinifeed.sketches.sampling import sample_per_country
from clinifeed.sources import inputs
from clinifeed.sources.inputs import AS_OF
from clinifeed.sources.warehouse import Warehouse


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per country and load date, then merge them to estimate yearly customers."""
    sketches_df = summaries.customer_sketches(inputs.routable_rows(spark, data_dir))
    return summaries.estimate_yearly_customers(
        Warehouse.fresh(spark).append("customer_sketches", sketches_df)
    )


def approx_age_recency_percentiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the median and upper percentiles of age and recency per country."""
    return summaries.compute_measure_percentiles(
        inputs.routable_rows(spark, data_dir), as_of
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent customer ids, names and birth dates to flag shared accounts and placeholders."""
    history_df = inputs.staging_rows(spark, data_dir)
    return summaries.find_frequent_values(
        history_df, ["customer_id", "customer_name", "dob"]
    )


def approx_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify feed customers as definitely new or possibly known using a stored Bloom filter."""
    bloom_filter = CustomerBloomFilter(Warehouse.fresh(spark))
    bloom_filter.build(inputs.stored_current_country(spark, data_dir))
    feed_df = clean_records(inputs.feed_records(spark, data_dir))
    return bloom_filter.screen(
        feed_df.groupBy("customer_id").agg(F.count("*").alias("row_count"))
    )


def sample_for_review(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of each country's rows for manual review of a load."""
    sample_df = sample_per_country(inputs.routable_rows(spark, data_dir), size, seed)
    return sample_df.select(
        "id", "country_code", "customer_id", "last_consulted_date", "country_rows"
    )
