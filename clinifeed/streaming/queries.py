"""Named jobs that replay an input table as a stream, restart midway and return the output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from clinifeed.schema import BUSINESS_COLUMNS
from clinifeed.session import overridden
from clinifeed.sources import archive, inputs
from clinifeed.sources.landing import get_scan_settings
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import scratch_folder
from clinifeed.streaming import jobs
from clinifeed.streaming.replay import deliver_with_restart, replay
from clinifeed.streaming.sink import WarehouseSink
from clinifeed.tables.country_tables import MEASURE_COLUMNS, CountryTables


def stream_country_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich arriving staging rows and append them to their country tables."""
    job = partial(jobs.route_staged, countries=inputs.countries(spark, data_dir))
    routed_df = CountryTables(
        replay(inputs.staging_rows(spark, data_dir), "id", job)
    ).rows()
    return routed_df.select(
        "staging_id", "table_name", *BUSINESS_COLUMNS, *MEASURE_COLUMNS
    )


def stream_current_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each customer's most recent country up to date from the raw feed."""
    records = inputs.feed_records(spark, data_dir)
    return jobs.get_latest_countries_table(
        replay(records, "record_id", jobs.track_latest_country)
    ).rows()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the incoming feed and deduplicate consultations across batches."""
    records = inputs.feed_records(spark, data_dir)
    return replay(records, "record_id", jobs.drop_repeats).read(
        jobs.CONSULTATIONS_TABLE
    )


def stream_country_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a known customer has a newer consultation outside their stored country."""
    job = partial(
        jobs.alert_on_new_country, stored=inputs.stored_current_country(spark, data_dir)
    )
    return replay(inputs.feed_records(spark, data_dir), "record_id", job).read(
        jobs.ALERTS_TABLE
    )


def stream_weekly_consultations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly consultation counts per country, updating past weeks for late rows."""
    staging_df = inputs.staging_rows(spark, data_dir)
    input_df = staging_df.select("id", "country", "last_consulted_date", "load_date")
    job = partial(jobs.count_weekly, countries=inputs.countries(spark, data_dir))
    return jobs.get_weekly_counts_table(replay(input_df, "id", job)).rows()


def stream_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's incoming consultations into episodes of care."""
    input_df = inputs.staging_rows(spark, data_dir).select(
        "id", "customer_id", "last_consulted_date"
    )
    return jobs.care_episodes(replay(input_df, "id", jobs.track_episodes)).rows()
