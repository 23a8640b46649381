"""Split a table into daily batches by load date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.session import estimate_size_bytes
from clinifeed.sources.workspace import COSTLY_SCAN_BYTES, PARQUET_OPTIONS, new_folder


def get_load_dates(df: DataFrame) -> list[date]:
    """Return the distinct load dates, oldest first. Low cardinality makes them safe to collect."""
    return sorted(row.load_date for row in df.select("load_date").distinct().collect())


def daily_batches(df: DataFrame) -> dict[date, DataFrame]:
    """Return one DataFrame per load date, oldest first.

    A large table is first written partitioned by date, so each batch scans only its own files.
    """
    if estimate_size_bytes(df) > COSTLY_SCAN_BYTES:
        folder = new_folder(df.sparkSession, "daily-batches")
        df.write.options(**PARQUET_OPTIONS).parquet(folder, partitionBy="load_date")
        df = df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
    return {
        load_date: df.filter(F.col("load_date") == load_date)
        for load_date in get_load_dates(df)
    }
