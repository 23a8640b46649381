"""Join helpers for skewed keys and potentially large lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.operators.groups import NUM_SALT_BUCKETS, compute_salt
from clinifeed.session import fits_broadcast

HOT_KEY_ROW_THRESHOLD = 10_000
MAX_HOT_KEYS = 2_000


def build_hot_key_predicate(
    df: DataFrame, key: str, row_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> Column:
    """Build a predicate matching ``key`` values that occur in more than ``row_threshold`` rows.

    Only the most frequent keys are included, to bound the list. Any omitted key has less than
    1 / ``MAX_HOT_KEYS`` of the rows, and callers get the same result without skew handling.
    """
    counts = df.groupBy(F.xxhash64(key).alias("hash")).count()
    hot_keys = (
        counts.filter(F.col("count") > row_threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    hashes = ", ".join(f"{row.hash}L" for row in hot_keys)
    return F.expr(f"xxhash64({key}) IN ({hashes})" if hot_keys else "false")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Return (matched, unmatched) rows without a shuffle, or None if the keys can't be broadcast."""
    if not fits_broadcast(keys_df):
        return None
    broadcast_keys = F.broadcast(keys_df)
    return df.join(broadcast_keys, keys_df.columns, "left_semi"), df.join(
        broadcast_keys, keys_df.columns, "left_anti"
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str, spread_by: str
) -> DataFrame:
    """Run an ``inner``, ``left`` or ``left_anti`` join against a lookup table with unique keys.

    A lookup table known to be small is broadcast. Otherwise, rows with hot keys are salted by
    their ``spread_by`` column, and the matching lookup rows are replicated for every salt.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    is_hot_key = build_hot_key_predicate(df, join_key)
    salted_df = df.withColumn(
        "_salt",
        F.when(is_hot_key | F.isnull(join_key), compute_salt(spread_by)).otherwise(0),
    )
    salts = F.sequence(F.lit(0), F.when(is_hot_key, NUM_SALT_BUCKETS - 1).otherwise(0))
    replicated_df = lookup_df.withColumn("_salt", F.explode(salts))
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")
