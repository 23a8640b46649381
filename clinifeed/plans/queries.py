"""Named jobs that run pipeline stages and return their output."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinifeed.functions.lookups import create_local_df
from clinifeed.operators.batches import daily_batches
from clinifeed.operators.cleaning import clean_records, cast_business_columns
from clinifeed.operators.routing import enrich_with_routing
from clinifeed.plans import etl
from clinifeed.plans.load import (
    load,
    load_history,
    route_increment,
    backfill_missed_rows,
)
from clinifeed.plans.maintenance import retract
from clinifeed.plans.recovery import compute_control_totals, run_with_stops
from clinifeed.plans.submissions import ATTEMPT_SCHEMA, WRITE_PATHS, submit_batches
from clinifeed.plans.validate import bulk_load, preprocess, validate
from clinifeed.schema import BUSINESS_COLUMNS
from clinifeed.session import run_concurrently
from clinifeed.sources import archive, inputs
from clinifeed.sources.cleaned_files import cleaned_folder, overwrite_cleaned
from clinifeed.sources.inputs import AS_OF
from clinifeed.sources.warehouse import Warehouse
from clinifeed.tables.country_tables import MEASURE_COLUMNS, CountryTables
from clinifeed.tables.current_country import CurrentCountry
from clinifeed.tables.staging import Staging


def preprocess_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archived deliveries to cleaned files and return their typed rows."""
    with archive.restored(inputs.feed_lines(spark, data_dir)) as files:
        cleaned = preprocess(Warehouse.fresh(spark), files.folder).rows
    return files.with_archive_ids(cleaned).select(
        "line_id", "file_id", *BUSINESS_COLUMNS
    )


def validate_and_stage(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Append the valid archived deliveries to the staging history and return the new rows."""
    lines = inputs.feed_lines(spark, data_dir)
    warehouse = _create_warehouse_with_history(spark, data_dir)
    staging = Staging(warehouse)
    last_id_before = staging.last_id
    with archive.restored(lines) as files:
        validate(warehouse, files.folder, run_date, inputs.countries(spark, data_dir))
    appended = _join_archive_ids(
        staging.rows().filter(F.col("id") > last_id_before), files
    )
    return appended.select("line_id", "file_id", "id", *BUSINESS_COLUMNS, "processed")


def clean_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean already parsed feed records by dropping invalid rows and casting the columns."""
    cleaned = clean_records(inputs.feed_records(spark, data_dir))
    return cleaned.select("record_id", "load_date", *BUSINESS_COLUMNS)


def bulk_load_cleaned(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Bulk load the history into a new staging table via cleaned files, skipping constraints."""
    warehouse = Warehouse.fresh(spark)
    overwrite_cleaned(warehouse, inputs.staging_rows(spark, data_dir))
    bulk_load(warehouse, cleaned_folder(warehouse), run_date, "history", enforce=False)
    return Staging(warehouse).rows().select(*BUSINESS_COLUMNS, "processed")


def scan_unprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging rows above the high-water mark, which the next load will process."""
    is_warehouse = Warehouse.exists(spark, data_dir)
    warehouse = (Warehouse if is_warehouse else _create_warehouse_with_history)(
        spark, data_dir
    )
    return Staging(warehouse).increment().select("id", *BUSINESS_COLUMNS, "load_date")


def preview_routing(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Preview each row's target table and measures for the next load, without writing them."""
    increment = scan_unprocessed(spark, data_dir)
    countries = inputs.countries(spark, data_dir)
    return enrich_with_routing(increment, countries, run_date).select(
        "id",
        "customer_id",
        "country",
        "country_name",
        "allow_listed",
        "table_name",
        *MEASURE_COLUMNS
    )


def fill_country_tables(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Route the staging increment into the country tables and flag it."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    route_increment(warehouse, run_date, inputs.countries(spark, data_dir))
    rows = CountryTables(warehouse).rows()
    return rows.select("staging_id", "table_name", *BUSINESS_COLUMNS, *MEASURE_COLUMNS)


def route_stranded_rows(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Backfill the unprocessed rows below the high-water mark, which incremental loads skip."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    CurrentCountry(warehouse).adopt(inputs.path(data_dir, "stored_current_country"))
    backfill_missed_rows(warehouse, run_date, inputs.countries(spark, data_dir))
    rows = CountryTables(warehouse).rows()
    return rows.select("staging_id", "table_name", *BUSINESS_COLUMNS, *MEASURE_COLUMNS)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily batches, restarting the last run after each write, and return control totals."""
    run_options = {"countries": inputs.countries(spark, data_dir), "enforce": False}
    warehouse = Warehouse.fresh(spark)
    CurrentCountry(warehouse).create()
    batches = daily_batches(inputs.feed_records(spark, data_dir))
    for day, records in batches.items():
        run = partial(etl.run_records, records, warehouse.root, day, **run_options)
        if day == max(batches):
            run_with_stops(run, warehouse)
        run()
    return compute_control_totals(warehouse.reopened())


def enforce_staging_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit each daily batch via both write paths and report which attempts staging rejects."""
    batches = daily_batches(inputs.feed_records(spark, data_dir))
    typed_batches = {
        day: cast_business_columns(records) for day, records in batches.items()
    }
    runs = (
        submit_batches(Warehouse.fresh(spark), typed_batches, path)
        for path in WRITE_PATHS
    )
    attempts = run_concurrently(spark, *(partial(list, run) for run in runs))
    return create_local_df(
        spark, [row for rows in attempts for row in rows], ATTEMPT_SCHEMA
    )


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    Staging(warehouse).adopt(inputs.path(data_dir, "staging_rows"))
    return warehouse


def _join_archive_ids(staged: DataFrame, files: archive.RestoredArchive) -> DataFrame:
    column_renames = {"source_file": "file", "source_row": "line_number"}
    return files.with_archive_ids(staged.withColumnsRenamed(column_renames))
