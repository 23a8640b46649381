"""Schemas and readers for the Parquet tables that the named jobs load from a data directory.

Jobs that only read the staging history or current-country table also accept a warehouse path.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clinifeed.countries import DEFAULT_COUNTRIES, Countries
from clinifeed.operators.routing import filter_routable
from clinifeed.schema import TEXT_SCHEMA, TYPED_SCHEMA, to_ddl
from clinifeed.sources.files import Location
from clinifeed.sources.warehouse import Warehouse
from clinifeed.tables.current_country import CurrentCountry
from clinifeed.tables.staging import Staging

# Default reference date for age and recency calculations in the named jobs.
AS_OF = date(2024, 1, 1)

SCHEMAS = {
    "feed_files": "file_id bigint, file_name string, load_date date",
    "feed_lines": "line_id bigint, file_id bigint, line_text string",
    "feed_records": f"record_id bigint, load_date date, record_type string, {to_ddl(TEXT_SCHEMA)}",
    "staging_rows": f"id bigint, {to_ddl(TYPED_SCHEMA)}, processed boolean, load_date date",
    "stored_current_country": (
        "customer_id string, customer_name string, country string, last_consulted_date date"
    ),
    "country_map": "code string, country_name string, allow_listed boolean",
}


def path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``. The table may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path(data_dir, table))


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file listing: one row per archived delivery, with its load date."""
    return _read(spark, data_dir, "feed_files")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw archived lines. ``line_id`` is unique and defines the order within a file."""
    return _read(spark, data_dir, "feed_lines")


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed lines parsed into string fields. ``record_id`` is unique and in arrival order."""
    return _read(spark, data_dir, "feed_records")


def staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging history. ``id`` is unique and in arrival order."""
    if Warehouse.exists(spark, data_dir):
        return (
            Staging(Warehouse(spark, data_dir))
            .rows()
            .drop("batch", "source_file", "source_row")
        )
    return _read(spark, data_dir, "staging_rows")


def stored_current_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current-country table written by previous runs, one row per customer."""
    if Warehouse.exists(spark, data_dir):
        return CurrentCountry(Warehouse(spark, data_dir)).rows().drop("written_on")
    return _read(spark, data_dir, "stored_current_country")


def countries(spark: SparkSession, data_dir: str) -> Countries:
    """Load the configured countries, or the defaults for a warehouse with no country map."""
    has_country_map = Location(spark, path(data_dir, "country_map")).exists()
    if not has_country_map and Warehouse.exists(spark, data_dir):
        return DEFAULT_COUNTRIES
    return Countries.from_table(_read(spark, data_dir, "country_map"))


def routable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging rows for the configured countries, adding ``country_code``."""
    return filter_routable(staging_rows(spark, data_dir), countries(spark, data_dir))
