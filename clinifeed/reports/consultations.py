"""Reports over staging rows. Those that take ``df`` expect ``routing.filter_routable`` output."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinifeed.countries import Countries
from clinifeed.functions.dates import age_in_years, days_since, month_index
from clinifeed.functions.text import has_text, strip
from clinifeed.operators.latest import RECENCY_ORDER_COLUMNS, get_max_row_per_key


def summarize_by_age_band(
    df: DataFrame, as_of: date, band_years: int = 10
) -> DataFrame:
    """Aggregate consultation count, distinct customers and mean recency by country and age band."""
    age_band = (F.floor(age_in_years("dob", as_of) / band_years) * band_years).cast(
        "int"
    )
    return df.groupBy("country_code", age_band.alias("age_band")).agg(
        F.count("*").alias("consultations"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg(days_since("last_consulted_date", as_of)).alias(
            "mean_days_since_consulted"
        ),
    )


def rollup_vaccinations(df: DataFrame) -> DataFrame:
    """Roll up totals by country, state and vaccine. ``depth`` counts a row's grouping columns."""
    group_columns = ("country_code", "state", "vaccination_id")
    totals_df = df.rollup(*group_columns).agg(
        (len(group_columns) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("consultations"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return totals_df.select("depth", *group_columns, "consultations", "customers")


def get_top_doctors(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top doctors per country, ranked by distinct customers, then consultations."""
    doctor_counts_df = (
        df.filter(has_text("dr_name"))
        .groupBy("country_code", strip("dr_name").alias("dr_name"))
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count("*").alias("consultations"),
        )
    )
    rank_window = Window.partitionBy("country_code").orderBy(
        F.desc("customers"), F.desc("consultations"), "dr_name"
    )
    return (
        doctor_counts_df.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("country_code", "place", "dr_name", "customers", "consultations")
    )


def compute_monthly_volumes(df: DataFrame) -> DataFrame:
    """Count consultations, customers and first-time customers per country and month.

    Also includes a trailing 12-month total of consultations.
    """
    month = F.trunc("last_consulted_date", "month").alias("month_start")
    first_month = F.min("month_start").over(
        Window.partitionBy("customer_id", "country_code")
    )
    monthly_df = (
        df.filter(F.col("last_consulted_date").isNotNull())
        .groupBy("customer_id", "country_code", month)
        .agg(F.count("*").alias("consultations"))
        .withColumn("first_time", F.col("month_start") == first_month)
        .groupBy("country_code", "month_start")
        .agg(
            F.sum("consultations").alias("consultations"),
            F.count("*").alias("customers"),
            F.count_if("first_time").alias("first_time_customers"),
        )
    )
    month_window = Window.partitionBy("country_code").orderBy(
        month_index("month_start")
    )
    trailing_total = F.sum("consultations").over(month_window.rangeBetween(-11, 0))
    return monthly_df.withColumn("trailing_12_months", trailing_total)


def compute_country_overlap(df: DataFrame) -> DataFrame:
    """Count the customers shared by each pair of countries.

    Customers are pre-aggregated by their set of countries, so only the distinct sets are exploded
    into code pairs. The size of a set is bounded by the number of configured countries.
    """
    country_sets_df = (
        df.groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("country_code")).alias("codes"))
        .groupBy("codes")
        .agg(F.count("*").alias("customers"))
    )
    shared_counts_df = (
        country_sets_df.withColumn("code_a", F.explode("codes"))
        .withColumn("code_b", F.explode("codes"))
        .groupBy("code_a", "code_b")
        .agg(F.sum("customers").alias("shared_customers"))
    )
    # A country's largest overlap is with itself, so the max is its total customer count.
    with_totals_df = shared_counts_df.withColumns(
        {
            "customers_a": F.max("shared_customers").over(Window.partitionBy("code_a")),
            "customers_b": F.max("shared_customers").over(Window.partitionBy("code_b")),
        }
    )
    union_count = (
        F.col("customers_a") + F.col("customers_b") - F.col("shared_customers")
    )
    pairs_df = with_totals_df.filter(F.col("code_a") < F.col("code_b"))
    return pairs_df.withColumn("overlap_share", F.col("shared_customers") / union_count)


def find_overdue_customers(
    history_df: DataFrame, countries: Countries, as_of: date, after_days: int
) -> DataFrame:
    """Return customers last seen over ``after_days`` days ago, with the country and doctor."""
    consulted_df = history_df.filter(F.col("last_consulted_date").isNotNull())
    detail_columns = ("customer_name", "country", "dr_name", "is_active")
    latest_df = get_max_row_per_key(
        consulted_df, ["customer_id"], RECENCY_ORDER_COLUMNS, detail_columns
    ).select(
        "customer_id",
        "customer_name",
        countries.name_of(strip("country")).alias("country_name"),
        "dr_name",
        "is_active",
        "last_consulted_date",
        days_since("last_consulted_date", as_of).alias("days_since_last_consulted"),
    )
    return latest_df.filter(F.col("days_since_last_consulted") > after_days)
