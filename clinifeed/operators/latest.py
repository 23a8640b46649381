"""Select each customer's latest consultation and upsert it into the current country table."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.operators.joins import HOT_KEY_ROW_THRESHOLD, build_hot_key_predicate
from clinifeed.operators.numbering import (
    BLOCK_BITS,
    compute_id_blocks,
    add_row_number_by_blocks,
)

RECENCY_ORDER_COLUMNS = ("last_consulted_date", "id")
CURRENT_VALUE_COLUMNS = ("customer_name", "country", "last_consulted_date")


class MergePolicy(StrEnum):
    """How an upsert handles a late-arriving row that is older than the stored row."""

    LAST_BATCH = "last_batch"
    LATEST_DATE = "latest_date"


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the order and value columns of each key's greatest row by ``order_columns``.

    Nulls sort lowest. Uses an aggregate instead of a window, so each task shuffles only one row
    per key, however many rows the key has.
    """
    columns = dict.fromkeys([*order_columns, *value_columns])
    max_df = df.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("_best"))
    return max_df.select(*keys, "_best.*")


def filter_country_candidates(df: DataFrame) -> DataFrame:
    """Keep rows that can set a customer's country: non-null consultation date and country."""
    return df.filter(
        F.col("last_consulted_date").isNotNull() & F.col("country").isNotNull()
    )


def get_latest_per_customer(
    df: DataFrame, value_columns: Sequence[str] = CURRENT_VALUE_COLUMNS
) -> DataFrame:
    """Return each customer's latest candidate row by date, breaking ties by latest arrival."""
    return get_max_row_per_key(
        filter_country_candidates(df),
        ["customer_id"],
        RECENCY_ORDER_COLUMNS,
        value_columns,
    )


def upsert_latest_records(
    stored: DataFrame, updates: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Upsert ``updates`` into ``stored`` by customer id. Both must have the same columns."""
    values = F.struct(*stored.drop("customer_id").columns)
    old_df = stored.select("customer_id", values.alias("old"))
    new_df = updates.select("customer_id", values.alias("new"))
    stored_is_newer = F.col("old.last_consulted_date") > F.col(
        "new.last_consulted_date"
    )
    keep_stored = stored_is_newer & (policy == MergePolicy.LATEST_DATE)
    resolved = (
        F.when(keep_stored, F.col("old"))
        .otherwise(F.coalesce("new", "old"))
        .alias("chosen")
    )
    merged_df = old_df.join(new_df, "customer_id", "full").select(
        "customer_id", resolved
    )
    return merged_df.select("customer_id", "chosen.*")


def rank_by_recency(
    df: DataFrame,
    large_account_rows: int = HOT_KEY_ROW_THRESHOLD,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``recency_rank``: 1 for a customer's latest row, null dates last, ties by highest id.

    Large accounts are ranked in blocks by date and id range; other accounts use a single block.
    """
    descending_date_key = F.coalesce(-F.unix_date("last_consulted_date"), F.lit(2**31))
    return add_row_number_by_blocks(
        df,
        "recency_rank",
        blocks=[
            descending_date_key,
            *compute_id_blocks(F.bitwise_not("id"), block_bits),
        ],
        order=[F.desc_nulls_last("last_consulted_date"), F.desc("id")],
        within=["customer_id"],
        only_split=build_hot_key_predicate(df, "customer_id", large_account_rows),
    )
