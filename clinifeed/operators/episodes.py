"""Sessionize each customer's consultations into episodes of care, separated by long gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_GAP_DAYS = 30
SCHEMA = "customer_id string, first_date date, last_date date, consultations bigint"


def build_single_day_episodes(df: DataFrame) -> DataFrame:
    """Return one episode per customer and consultation date."""
    consultation_date = F.col("last_consulted_date")
    daily_counts = (
        df.filter(consultation_date.isNotNull())
        .groupBy("customer_id", consultation_date)
        .count()
    )
    return daily_counts.select(
        "customer_id",
        consultation_date.alias("first_date"),
        consultation_date.alias("last_date"),
        F.col("count").alias("consultations"),
    )


def merge_episodes(episodes: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Merge a customer's episodes that overlap or are at most ``max_gap_days`` apart."""
    window = Window.partitionBy("customer_id").orderBy("first_date", "last_date")
    max_previous_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.withColumn(
            "after_pause", F.datediff("first_date", max_previous_end) > max_gap_days
        )
        .withColumn("episode", F.count_if("after_pause").over(window))
        .groupBy("customer_id", "episode")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("consultations").alias("consultations"),
        )
        .drop("episode")
    )
