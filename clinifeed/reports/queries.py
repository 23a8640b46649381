"""Named reports over the staging history in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clinifeed.reports import consultations
from clinifeed.sources import inputs
from clinifeed.sources.inputs import AS_OF


def age_bands_by_country(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report customer counts and mean days since consultation by country and ten-year age band."""
    return consultations.summarize_by_age_band(
        inputs.routable_rows(spark, data_dir), as_of
    )


def vaccination_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consultations and customers by country, state and vaccine, with subtotals."""
    return consultations.rollup_vaccinations(inputs.routable_rows(spark, data_dir))


def top_doctors_by_country(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Find the doctors who saw the most customers in each country."""
    return consultations.get_top_doctors(inputs.routable_rows(spark, data_dir), top_n)


def monthly_consultations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly volume, first-time customers and trailing 12-month totals per country."""
    return consultations.compute_monthly_volumes(inputs.routable_rows(spark, data_dir))


def country_table_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers that each pair of country tables has in common."""
    return consultations.compute_country_overlap(inputs.routable_rows(spark, data_dir))


def overdue_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, after_days: int = 365
) -> DataFrame:
    """List overdue customers, with the country and doctor of their last consultation."""
    history_df = inputs.staging_rows(spark, data_dir)
    countries = inputs.countries(spark, data_dir)
    return consultations.find_overdue_customers(
        history_df, countries, as_of, after_days
    )
