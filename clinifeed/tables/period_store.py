"""A copy of the history optimized for range queries on consultation date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinifeed.schema import BUSINESS_COLUMNS, TYPED_SCHEMA, to_ddl

SCHEMA = f"id bigint, {to_ddl(TYPED_SCHEMA)}, load_date date, consulted_year int"


class PeriodStore:
    """A Parquet store partitioned by year, with each file covering a narrow, sorted date range.

    Queries prune partitions by year and skip other dates using Parquet min/max statistics.
    Partitioning by month would create a tiny partition for every mistyped date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder)

    def build(self, history_df: DataFrame) -> None:
        """Write the store, splitting skewed dates across tasks. The folder must not exist yet."""
        df = history_df.select("id", *BUSINESS_COLUMNS, "load_date")
        (
            df.repartitionByRange("last_consulted_date", "id")
            .withColumn("consulted_year", F.year("last_consulted_date"))
            .sortWithinPartitions("consulted_year", "last_consulted_date")
            .write.parquet(self._folder, partitionBy="consulted_year")
        )

    def between(self, first_day: date, last_day: date) -> DataFrame:
        """Return consultations from ``first_day`` to ``last_day``, inclusive."""
        df = self._spark.read.schema(SCHEMA).parquet(self._folder)
        in_years = F.col("consulted_year").between(first_day.year, last_day.year)
        in_period = F.col("last_consulted_date").between(first_day, last_day)
        return df.filter(in_years & in_period).drop("consulted_year")
