"""Named jobs that each maintain one kind of table and return its resulting contents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinifeed.operators.batches import daily_batches
from clinifeed.operators.cleaning import clean_records, trim_codes
from clinifeed.operators.latest import MergePolicy
from clinifeed.operators.routing import country_code
from clinifeed.schema import BUSINESS_COLUMNS
from clinifeed.sources import inputs
from clinifeed.sources.inputs import AS_OF
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import new_folder
from clinifeed.tables.country_tables import MEASURE_COLUMNS, CountryTables
from clinifeed.tables.current_country import CurrentCountry
from clinifeed.tables.latest_tables import LatestTables
from clinifeed.tables.period_store import PeriodStore


def upsert_current_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest unprocessed consultation, even if the stored one is newer."""
    return _upsert_unprocessed(spark, data_dir, MergePolicy.LAST_BATCH)


def upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert unprocessed consultations without letting late-arriving rows overwrite newer ones."""
    return _upsert_unprocessed(spark, data_dir, MergePolicy.LATEST_DATE)


def _upsert_unprocessed(
    spark: SparkSession, data_dir: str, policy: MergePolicy
) -> DataFrame:
    current_country = CurrentCountry(Warehouse.fresh(spark))
    current_country.adopt(inputs.path(data_dir, "stored_current_country"))
    current_country.upsert(
        inputs.staging_rows(spark, data_dir).filter(~F.col("processed")), policy
    )
    return current_country.rows().drop("written_on")


def maintain_current_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily feed batches into the current country table; later batches take precedence."""
    current_country = CurrentCountry(Warehouse.fresh(spark))
    current_country.adopt(inputs.path(data_dir, "stored_current_country"))
    current_country.catch_up(_build_feed_batches(spark, data_dir))
    return current_country.rows()


def maintain_country_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the country tables from the feed, day by day, with measures frozen at each load."""
    tables = CountryTables(Warehouse.fresh(spark))
    tables.use_own_sequences()
    tables.catch_up(
        _build_feed_batches(spark, data_dir), inputs.countries(spark, data_dir)
    )
    return tables.rows().select(
        F.col("staging_id").alias("record_id"),
        F.col("measured_on").alias("load_date"),
        "table_name",
        F.col("id").alias("country_row_id"),
        *BUSINESS_COLUMNS,
        *MEASURE_COLUMNS,
    )


def _build_feed_batches(spark: SparkSession, data_dir: str) -> dict[date, DataFrame]:
    records_df = inputs.feed_records(spark, data_dir).withColumnRenamed(
        "record_id", "id"
    )
    return {
        day: trim_codes(clean_records(batch_df))
        for day, batch_df in daily_batches(records_df).items()
    }


def create_country_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's countries with their names and create a table for each allow-listed one."""
    countries = inputs.countries(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    counts_df = (
        clean_records(inputs.feed_records(spark, data_dir)).groupBy("country").count()
    )
    feed_countries_df = warehouse.replace(
        "feed_country_counts", counts_df.withColumnRenamed("count", "row_count")
    )
    CountryTables(warehouse).create_for(feed_countries_df, countries)
    target_table = countries.allow_listed().table_of(F.col("country"))
    return feed_countries_df.withColumns(
        {
            "country_name": countries.name_of(F.col("country")),
            "allow_listed": target_table.isNotNull(),
            "table_name": target_table,
        }
    )


def backfill_added_countries(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the allow-listed countries, then backfill history for all remaining countries."""
    countries = inputs.countries(spark, data_dir)
    history_df = inputs.staging_rows(spark, data_dir)
    tables = CountryTables(Warehouse.fresh(spark))
    tables.append(
        history_df.filter("processed"), countries.allow_listed(), F.col("load_date")
    )
    is_backfilled = country_code(
        tables.backfill(history_df, countries, as_of)
    ).isNotNull()
    return tables.rows().select(
        "staging_id",
        "table_name",
        "customer_id",
        *MEASURE_COLUMNS,
        is_backfilled.alias("backfilled"),
    )


def refresh_age_and_recency(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load processed history with load-date measures, then recompute them as of the given date."""
    processed_df = inputs.staging_rows(spark, data_dir).filter("processed")
    tables = CountryTables(Warehouse.fresh(spark))
    tables.append(processed_df, inputs.countries(spark, data_dir), F.col("load_date"))
    tables.refresh(as_of)
    return tables.rows().select(
        "staging_id",
        "table_name",
        "customer_id",
        "old_age",
        "old_days",
        *MEASURE_COLUMNS,
    )


def route_latest_only(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Route each customer to one country table, then merge unprocessed rows and reroute."""
    countries = inputs.countries(spark, data_dir)
    history_df = inputs.staging_rows(spark, data_dir)
    tables = LatestTables(Warehouse.fresh(spark))
    tables.merge(history_df.filter(F.col("processed")), countries, as_of)
    tables.merge(history_df.filter(~F.col("processed")), countries, as_of)
    return tables.rows().select(
        "customer_id",
        "table_name",
        "staging_id",
        "customer_name",
        "last_consulted_date",
        "age",
        "previous_table_name",
    )


def consultations_in_period(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 15),
    last_day: date = date(2023, 3, 31),
) -> DataFrame:
    """Write the history clustered by consultation date and return the rows in a date range."""
    store = PeriodStore(spark, new_folder(spark, "period-store"))
    store.build(inputs.staging_rows(spark, data_dir))
    return store.between(first_day, last_day)
