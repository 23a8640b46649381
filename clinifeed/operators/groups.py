"""Join group aggregates back to their rows, using salting to avoid skew from large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024


def compute_salt(column: str) -> Column:
    """Hash a column into ``NUM_SALT_BUCKETS`` buckets. Deterministic, so task retries are safe."""
    return F.pmod(F.hash(column), F.lit(NUM_SALT_BUCKETS))


def filter_duplicate_groups(
    df: DataFrame, keys: Sequence[str], member_column: str
) -> DataFrame:
    """Return rows with duplicate keys, adding their group's ``least_member`` and ``group_size``.

    The aggregation also collects the salts present in each group. Its results are joined back
    on key and salt, which spreads a large group across many tasks.
    """
    salted_df = df.withColumn("_salt", compute_salt(member_column))
    group_stats = salted_df.groupBy(*keys).agg(
        F.min(member_column).alias("least_member"),
        F.count("*").alias("group_size"),
        F.collect_set("_salt").alias("_salt"),
    )
    salted_stats = group_stats.filter("group_size > 1").withColumn(
        "_salt", F.explode("_salt")
    )
    return salted_df.join(salted_stats, [*keys, "_salt"]).drop("_salt")
