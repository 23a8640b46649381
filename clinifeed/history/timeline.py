"""Per-customer consultation timelines.

Rows are deduplicated to one per day before windowing to limit skew. Even for a shared account with
a third of all rows, the window partition size is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clinifeed.countries import Countries
from clinifeed.operators.latest import get_max_row_per_key
from clinifeed.operators.routing import filter_routable

CONSULTATION_DATE_COL = "last_consulted_date"


def customer_day_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by ascending consultation date."""
    return Window.partitionBy("customer_id").orderBy(CONSULTATION_DATE_COL)


def get_daily_values(df: DataFrame, column: str) -> DataFrame:
    """Return the last ingested ``column`` per customer and day, with its lag as ``previous``."""
    daily_df = get_max_row_per_key(
        df.filter(F.col(CONSULTATION_DATE_COL).isNotNull()),
        ["customer_id", CONSULTATION_DATE_COL],
        ["id"],
        [column],
    )
    return daily_df.withColumn("previous", F.lag(column).over(customer_day_window()))


def build_country_intervals(history_df: DataFrame, countries: Countries) -> DataFrame:
    """Collapse each customer's same-country runs into intervals, valid until the next starts."""
    full_window = customer_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_left = (
        F.count("*").over(full_window) - F.row_number().over(customer_day_window()) + 1
    )
    interval_starts_df = (
        get_daily_values(filter_routable(history_df, countries), "country_code")
        .withColumn("days_left", days_left)
        .filter(~F.col("country_code").eqNullSafe(F.col("previous")))
    )
    return interval_starts_df.select(
        "customer_id",
        F.col(CONSULTATION_DATE_COL).alias("valid_from"),
        F.lead(CONSULTATION_DATE_COL).over(customer_day_window()).alias("valid_to"),
        "country_code",
        (
            F.col("days_left") - F.lead("days_left", 1, 0).over(customer_day_window())
        ).alias("consultation_days"),
    )


def moves(history_df: DataFrame, countries: Countries) -> DataFrame:
    """Aggregate country transitions between consecutive consultations by origin and destination."""
    daily_df = get_daily_values(filter_routable(history_df, countries), "country_code")
    return (
        daily_df.withColumn(
            "gap",
            F.datediff(
                CONSULTATION_DATE_COL,
                F.lag(CONSULTATION_DATE_COL).over(customer_day_window()),
            ),
        )
        .filter(F.col("country_code") != F.col("previous"))
        .groupBy(
            F.col("previous").alias("from_code"), F.col("country_code").alias("to_code")
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg("gap").alias("mean_gap_days"),
        )
    )


def get_vaccination_visits(history_df: DataFrame) -> DataFrame:
    """Number distinct visit dates per customer and vaccine, with days since the previous visit."""
    visits_df = (
        history_df.filter(
            F.col(CONSULTATION_DATE_COL).isNotNull() & (F.col("vaccination_id") != "")
        )
        .select("customer_id", "vaccination_id", CONSULTATION_DATE_COL)
        .distinct()
    )
    window = Window.partitionBy("customer_id", "vaccination_id").orderBy(
        CONSULTATION_DATE_COL
    )
    return visits_df.withColumns(
        {
            "visit_number": F.row_number().over(window),
            "days_since_previous": F.datediff(
                CONSULTATION_DATE_COL, F.lag(CONSULTATION_DATE_COL).over(window)
            ),
        }
    )
