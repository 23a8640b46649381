"""Forecast monthly consultation volume per country."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinifeed.functions.dates import month_index

# Rows per calendar month at which country-level and global seasonality have equal weight.
SEASONALITY_PRIOR_ROWS = 170

# Leading months below this fraction of the median volume are dropped as outlier dates.
SPARSE_MONTH_RATIO = 0.3


def forecast_monthly_volume(
    df: DataFrame, first_month: date, months: int = 6
) -> DataFrame:
    """Return ``forecast`` and ``actual`` consultations per country for up to twelve months ahead.

    The forecast is a level times a seasonal index. The level is the mean of the observed months in
    the latest year. The index is the calendar month's ratio to the monthly mean, over all years in
    which it was observed. Indices are noisy for small countries, so they are shrunk towards the
    global index. Only consultations before ``first_month`` are used for training.
    """
    if not 1 <= months <= 12:
        raise ValueError("a forecast covers 1 to 12 months")
    start = F.trunc(F.lit(first_month), "month")
    months_ahead = (month_index("last_consulted_date") - month_index(start)).alias(
        "ahead"
    )
    offset, count = F.col("ahead"), F.col("count")
    year_window = Window.partitionBy("country_code", F.floor(offset / 12))
    calendar_months = (
        _build_monthly_series(df.groupBy("country_code", months_ahead).count(), months)
        .withColumn("year_mean", F.avg(count).over(year_window))
        .groupBy("country_code", F.pmod(offset, 12).alias("month"))
        .agg(
            F.sum(F.when(offset >= 0, count)).alias("actual"),
            F.sum(F.when(offset < 0, count).otherwise(0)).alias("seen"),
            F.sum(F.when(offset < 0, F.col("year_mean")).otherwise(0)).alias(
                "expected"
            ),
            F.max(F.when(offset == -1, F.col("year_mean"))).alias("level"),
        )
        .withColumn("level", F.max("level").over(Window.partitionBy("country_code")))
    )
    month_window = Window.partitionBy("month")
    global_index = F.try_divide(
        F.sum("seen").over(month_window), F.sum("expected").over(month_window)
    )
    prior = SEASONALITY_PRIOR_ROWS * F.coalesce(global_index, F.lit(1))
    seasonal_index = (F.col("seen") + prior) / (
        F.col("expected") + SEASONALITY_PRIOR_ROWS
    )
    return calendar_months.filter(F.col("month") < months).select(
        "country_code",
        F.add_months(start, F.col("month")).alias("month_start"),
        "actual",
        F.round(F.col("level") * seasonal_index, 6).alias("forecast"),
    )


def _build_monthly_series(monthly_counts: DataFrame, horizon: int) -> DataFrame:
    """Build a zero-filled monthly series per country through the end of the forecast horizon.

    To exclude early outlier dates, each series starts at the month from which the cumulative
    historical count most exceeds the sparse-month threshold.
    """
    past_count = F.when(F.col("ahead") < 0, F.col("count"))
    country_window = Window.partitionBy("country_code")
    descending_window = country_window.orderBy(F.desc("ahead"))
    latest_month = F.max(F.when(past_count.isNotNull(), F.col("ahead"))).over(
        country_window
    )
    window_cols = {
        "latest": latest_month,
        "rows_since": F.sum(past_count).over(descending_window),
    }
    median_count = F.median(
        F.when(F.col("latest") - F.col("ahead") < 12, past_count)
    ).over(country_window)
    surplus = F.col("rows_since") + F.col("ahead") * SPARSE_MONTH_RATIO * median_count
    countries = (
        monthly_counts.filter("ahead IS NOT NULL")
        .withColumns(window_cols)
        .withColumn("surplus", F.when(past_count.isNotNull(), surplus))
        .groupBy("country_code")
        .agg(
            F.max_by("ahead", F.struct("surplus", "ahead")).alias("first"),
            F.map_from_entries(F.collect_list(F.struct("ahead", "count"))).alias(
                "counts"
            ),
        )
    )
    month_offsets = F.explode(F.sequence("first", F.lit(horizon - 1)))
    filled = countries.filter("first < 0").withColumn("ahead", month_offsets)
    return filled.selectExpr(
        "country_code", "ahead", "coalesce(counts[ahead], 0) AS count"
    )
