"""Bucketed Parquet directories that can be joined on the bucket key without a shuffle.

Spark only tracks bucketing in its catalog, so a directory is temporarily registered as an
external table. Dropping the table leaves the files in place, still readable as plain Parquet.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clinifeed.sources.files import Location
from clinifeed.sources.workspace import PARQUET_OPTIONS


class BucketSpec(NamedTuple):
    """The bucket key and bucket count of a dataset."""

    key: str
    number: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key into one partition per bucket."""
        return df.repartition(self.number, self.key)

    def write(self, df: DataFrame, directory: str) -> None:
        """Write rows already partitioned by bucket; otherwise each task writes to every bucket."""
        writer = df.write.options(**PARQUET_OPTIONS).bucketBy(self.number, self.key)
        with _temporary_catalog_table(df.sparkSession) as table_name:
            path = Location(df.sparkSession, directory).qualified()
            writer.saveAsTable(table_name, "parquet", path=path)

    def read(self, spark: SparkSession, directory: str, schema: str) -> DataFrame:
        """Read a bucketed directory produced by ``write``."""
        path = (
            Location(spark, directory)
            .qualified()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        bucket_clause = f"CLUSTERED BY ({self.key}) INTO {self.number} BUCKETS"
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{path}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"clinifeed_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
