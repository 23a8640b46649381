"""Named jobs that analyze customer history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinifeed.history import handovers, timeline, upserts
from clinifeed.operators import latest
from clinifeed.sources import inputs
from clinifeed.sources.warehouse import Warehouse


def latest_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest country across the full history."""
    latest_df = latest.get_latest_per_customer(inputs.staging_rows(spark, data_dir))
    return latest_df.select("customer_id", *latest.CURRENT_VALUE_COLUMNS)


def rank_consultations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's consultations, newest first."""
    history_df = inputs.staging_rows(spark, data_dir)
    consultations_df = history_df.select(
        "id", "customer_id", "country", "last_consulted_date"
    )
    return latest.rank_by_recency(consultations_df)


def current_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next upsert and publish its inserts and updates for downstream systems."""
    increment_df = inputs.staging_rows(spark, data_dir).filter(~F.col("processed"))
    stored_df = inputs.stored_current_country(spark, data_dir)
    return upserts.publish_changes(Warehouse.fresh(spark), stored_df, increment_df)


def find_late_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads where a late-arriving consultation overwrote a newer current-country record."""
    return upserts.find_stale_overwrites(inputs.staging_rows(spark, data_dir))


def find_tied_latest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose current country is determined by a tiebreaker."""
    return upserts.find_country_ties(inputs.staging_rows(spark, data_dir))


def audit_current_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the current-country table for drift from the processed history."""
    stored_df = inputs.stored_current_country(spark, data_dir)
    return upserts.audit(stored_df, inputs.staging_rows(spark, data_dir))


def count_customers_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct customer counts per country after each historical load."""
    return upserts.count_customers_by_country_and_load(
        inputs.staging_rows(spark, data_dir)
    )


def country_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's country history with validity intervals (SCD Type 2)."""
    intervals_df = timeline.build_country_intervals(
        inputs.staging_rows(spark, data_dir), inputs.countries(spark, data_dir)
    )
    return Warehouse.fresh(spark).replace("country_stays", intervals_df)


def country_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count country transitions between each customer's consecutive consultations."""
    return timeline.moves(
        inputs.staging_rows(spark, data_dir), inputs.countries(spark, data_dir)
    )


def vaccination_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's consultations per vaccine and compute the days between them."""
    return timeline.get_vaccination_visits(inputs.staging_rows(spark, data_dir))


def rank_doctors_by_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score doctors by PageRank centrality in the customer handover graph."""
    return handovers.doctor_centrality(inputs.staging_rows(spark, data_dir))
