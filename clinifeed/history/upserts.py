"""Replay, audit and preview upserts to the current-country table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinifeed.operators.batches import get_load_dates
from clinifeed.operators.latest import (
    CURRENT_VALUE_COLUMNS,
    RECENCY_ORDER_COLUMNS,
    filter_country_candidates,
    get_max_row_per_key,
    get_latest_per_customer,
)
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import materialize, new_folder

CHANGE_TABLE = "current_country_changes"


def _pack_comparison_side(customers_df: DataFrame, alias: str) -> DataFrame:
    """Pack the value columns into a struct, so an unmatched side of an outer join is null."""
    return customers_df.select(
        "customer_id", F.struct(*CURRENT_VALUE_COLUMNS).alias(alias)
    )


def changes(stored: DataFrame, increment_df: DataFrame) -> DataFrame:
    """Return the change type and old and new values for each customer the increment upserts."""
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(old == new, "unchanged").otherwise("update")
    )
    latest_df = _pack_comparison_side(get_latest_per_customer(increment_df), "new")
    return latest_df.join(
        _pack_comparison_side(stored, "old"), "customer_id", "left"
    ).select(
        "customer_id",
        change_type.alias("change_type"),
        old.customer_name.alias("old_name"),
        old.country.alias("old_country"),
        old.last_consulted_date.alias("old_date"),
        new.customer_name.alias("new_name"),
        new.country.alias("new_country"),
        new.last_consulted_date.alias("new_date"),
    )


def publish_changes(
    warehouse: Warehouse, stored: DataFrame, increment_df: DataFrame
) -> DataFrame:
    """Append an increment's inserts and updates to the change table, and return all ``changes``."""
    changes_df = materialize(
        changes(stored, increment_df), new_folder(warehouse.spark, "changes")
    )
    warehouse.append(
        CHANGE_TABLE, changes_df.filter(F.col("change_type") != "unchanged")
    )
    return changes_df


def audit(stored: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compare each stored row with the customer's most recent processed consultation."""
    actual = F.col("held")
    expected = F.col("expected")
    actual_date = actual.last_consulted_date
    expected_date = expected.last_consulted_date
    status = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "orphan")
        .when(actual_date.isNull() | (actual_date < expected_date), "stale")
        .when(actual_date > expected_date, "ahead")
        .when(actual == expected, "same")
        .otherwise("differs")
    )
    latest_df = _pack_comparison_side(
        get_latest_per_customer(history_df.filter("processed")), "expected"
    )
    return latest_df.join(
        _pack_comparison_side(stored, "held"), "customer_id", "full"
    ).select(
        "customer_id",
        status.alias("status"),
        actual.country.alias("stored_country"),
        actual_date.alias("stored_date"),
        expected.country.alias("expected_country"),
        expected_date.alias("expected_date"),
    )


def find_country_ties(history_df: DataFrame) -> DataFrame:
    """Find customers with multiple countries on their latest date, and the country selected."""
    daily_countries_df = (
        filter_country_candidates(history_df)
        .groupBy("customer_id", "last_consulted_date", "country")
        .agg(F.count("*").alias("rows"), F.max("id").alias("id"))
    )
    recency_window = Window.partitionBy("customer_id").orderBy(
        F.desc("last_consulted_date")
    )
    return (
        daily_countries_df.withColumn("day_rank", F.rank().over(recency_window))
        .filter(F.col("day_rank") == 1)
        .groupBy("customer_id", "last_consulted_date")
        .agg(
            F.sum("rows").alias("tied_rows"),
            F.count("*").alias("countries"),
            F.max_by("country", "id").alias("chosen_country"),
        )
        .filter(F.col("countries") > 1)
    )


def replay_upserts(history_df: DataFrame) -> DataFrame:
    """Return each customer's latest record per load alongside the record it replaced.

    Rows are deduplicated to one per customer and load before the window is applied.
    """
    latest_df = get_max_row_per_key(
        filter_country_candidates(history_df),
        ["customer_id", "load_date"],
        RECENCY_ORDER_COLUMNS,
        ["country"],
    )
    load_window = Window.partitionBy("customer_id").orderBy("load_date")
    return latest_df.select(
        "customer_id",
        "load_date",
        F.lag("country").over(load_window).alias("old_country"),
        F.lag("last_consulted_date").over(load_window).alias("old_date"),
        F.col("country").alias("new_country"),
        F.col("last_consulted_date").alias("new_date"),
    )


def find_stale_overwrites(history_df: DataFrame) -> DataFrame:
    """Find upserts where an older consultation overwrote a newer one."""
    stale_df = replay_upserts(history_df).filter(F.col("new_date") < F.col("old_date"))
    return stale_df.withColumn(
        "country_changed", F.col("old_country") != F.col("new_country")
    )


def count_customers_by_country_and_load(history_df: DataFrame) -> DataFrame:
    """Count the customers in each country after every load.

    Uses a running total of net changes per load, which avoids forward-filling customers
    across loads in which they do not appear.
    """
    old = F.col("old_country")
    new = F.col("new_country")
    deltas = F.stack(F.lit(2), new, F.lit(1), old, F.lit(-1)).alias("country", "change")
    net_changes_df = (
        replay_upserts(history_df)
        .filter(~old.eqNullSafe(new))
        .select("load_date", deltas)
        .filter(F.col("country").isNotNull())
        .groupBy("country", "load_date")
        .agg(F.sum("change").alias("change"))
    )
    load_window = Window.partitionBy("country").orderBy("load_date")
    running_totals_df = net_changes_df.select(
        "country",
        F.sum("change").over(load_window).alias("customers"),
        F.col("load_date").alias("since"),
        F.lead("load_date").over(load_window).alias("until"),
    )
    effective_dates = F.filter(
        F.lit(get_load_dates(history_df)).cast("array<date>"),
        lambda day: (day >= F.col("since"))
        & (F.col("until").isNull() | (day < F.col("until"))),
    )
    nonzero_df = running_totals_df.filter(F.col("customers") > 0)
    return nonzero_df.select(
        F.explode(effective_dates).alias("load_date"), "country", "customers"
    )
