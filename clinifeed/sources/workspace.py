"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clinifeed.session import fits_broadcast
from clinifeed.sources.files import Location

# A row group is the smallest unit a task can read. Feed rows compress so well that Parquet's
# default 128 MB row group would hold many millions of them.
PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": 250_000,
    "maxRecordsPerFile": 20_000_000,
}

# For inputs above this size, reused results are materialized to avoid rescanning.
COSTLY_SCAN_BYTES = 2**30


def new_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a fresh folder below the one that ``spark.checkpoint.dir`` names."""
    return f"{_get_shared_root(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary shared folder for intermediate results and delete it on exit."""
    with Location(spark, _get_shared_root(spark)).temporary_child() as folder:
        yield folder.path


def materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to Parquet under ``folder`` and read them back.

    This truncates the lineage and gives Spark accurate size statistics for broadcast decisions.
    """
    path = f"{folder}/{uuid4().hex[:12]}"
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_summary(summary_df: DataFrame, folder: str) -> DataFrame:
    """Materialize an aggregate if Spark estimates it is too large to broadcast.

    Spark overestimates aggregates of large inputs. With accurate statistics, joining the aggregate
    back shuffles the input only if the aggregate really is too large.
    """
    return summary_df if fits_broadcast(summary_df) else materialize(summary_df, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for the duration of the block. Partitions are recomputed on executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root().name


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="clinifeed-", ignore_cleanup_errors=True)
