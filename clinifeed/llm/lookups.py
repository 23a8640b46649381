"""Lookup joins that broadcast small key tables to avoid shuffling document text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.llm.columns import unique_column_name
from clinifeed.operators.joins import skew_safe_join

# Each key row is a few ids or digests (under 80 bytes), so this caps a broadcast at 40 MB.
MAX_BROADCAST_KEYS = 500_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count ``keys`` and add a broadcast hint if it has at most ``MAX_BROADCAST_KEYS`` rows."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys.

    If the table is too large to broadcast, ``spread_by`` is used to salt hot keys.
    """
    if table.count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(table), key, how)
    if spread_by:
        return skew_safe_join(df, table, key, how, spread_by)
    return df.join(table, key, how)


def filter_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, wanted: bool = True
) -> DataFrame:
    """Semi-join on ``key`` to the single-column ``keys``, or anti-join if ``wanted`` is false."""
    key_col = unique_column_name(df, "listed_key")
    lookup = broadcast_if_small(keys.toDF(key_col))
    return df.join(
        lookup, key == F.col(key_col), "left_semi" if wanted else "left_anti"
    )


def flag_listed_documents(docs: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean column ``name`` marking ids found in ``lookup``."""
    flags = broadcast_if_small(
        lookup.select("doc_id").distinct().withColumn(name, F.lit(True))
    )
    return (
        docs.select("doc_id", "text")
        .join(flags, "doc_id", "left")
        .fillna({name: False})
    )
