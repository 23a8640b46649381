"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from clinifeed.sources.inputs import path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any other columns."""
    return spark.read.parquet(path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0, 1 or null) for a subset of ``doc_id`` values."""
    return spark.read.parquet(path(data_dir, "labels"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conversations, one row per message: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(path(data_dir, "conversations"))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality."""
    return labels(spark, data_dir).filter("quality = 1").select("doc_id")
