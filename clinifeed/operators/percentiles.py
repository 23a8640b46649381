"""Exact percentiles of integer measures, computed from a histogram.

Ages and day counts have low cardinality, so per-value counts form a bounded summary that merges
across tasks like a sketch, but with no approximation error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add cumulative and total counts for ``percentile``. Expects one row per group and value."""
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "_up_to": F.sum(count_column).over(window.orderBy(value_column)),
            "_total": F.sum(count_column).over(window),
        }
    )


def percentile(value_column: str, percent: int) -> Column:
    """Build an aggregate for the smallest value whose cumulative frequency reaches ``percent``."""
    return F.min(
        F.when(F.col("_up_to") * 100 >= F.col("_total") * percent, F.col(value_column))
    )
