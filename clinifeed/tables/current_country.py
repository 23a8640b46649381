"""The table of each customer's current country, one row per customer."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.operators.joins import split_by_keys
from clinifeed.operators.latest import (
    CURRENT_VALUE_COLUMNS,
    RECENCY_ORDER_COLUMNS,
    MergePolicy,
    filter_country_candidates,
    get_max_row_per_key,
    get_latest_per_customer,
    upsert_latest_records,
)
from clinifeed.session import estimate_size_bytes, get_shuffle_partitions
from clinifeed.sources.buckets import BucketSpec
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import materialize, scratch_folder

TABLE = "current_country"
SCHEMA = (
    "customer_id string, customer_name string, country string, last_consulted_date date, "
    "written_on date"
)

# Maximum initial bucket size. The table is rebucketed once it grows past 4x this size per bucket.
BUCKET_BYTES = 2**26

_KEY_COLUMN = "customer_id"
_VALUE_COLUMNS = (*CURRENT_VALUE_COLUMNS, "written_on")


class CurrentCountry:
    """Manage the current country table. ``written_on`` is the load date of a row's last update."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._warehouse.create(TABLE, SCHEMA)

    def adopt(self, path: str) -> None:
        """Initialize from an existing Parquet table without modifying it."""
        self._warehouse.adopt(TABLE, SCHEMA, path)

    def rows(self) -> DataFrame:
        return self._warehouse.read_folders(self._warehouse.folders(TABLE), SCHEMA)

    def upsert(
        self, increment_df: DataFrame, policy: MergePolicy = MergePolicy.LAST_BATCH
    ) -> None:
        """Upsert staging rows. Readers see the previous version until the write completes.

        Only the increment is shuffled. Its latest records are materialized first to determine their
        size. If their keys are too large to broadcast, the table switches to bucketing permanently.
        """
        source_df = increment_df.withColumnRenamed("load_date", "written_on")
        latest_df = get_latest_per_customer(source_df, _VALUE_COLUMNS)
        updates_df = latest_df.select(_KEY_COLUMN, *_VALUE_COLUMNS)
        if not self._warehouse.folders(TABLE):
            self._warehouse.replace(TABLE, updates_df)
            return
        with scratch_folder(self._warehouse.spark) as scratch_dir:
            updates_df = materialize(updates_df, scratch_dir)
            splits = split_by_keys(self.rows(), updates_df.select(_KEY_COLUMN))
            if splits is None or self._warehouse.buckets(TABLE):
                self._merge_in_buckets(updates_df, policy)
                return
            matched_df, unmatched_df = splits
            if policy != MergePolicy.LAST_BATCH:
                updates_df = materialize(
                    upsert_latest_records(matched_df, updates_df, policy), scratch_dir
                )
            self._warehouse.replace(TABLE, unmatched_df.unionByName(updates_df))

    def catch_up(self, batches: Mapping[date, DataFrame]) -> None:
        """Upsert daily batches in date order, committing after each and skipping processed days."""
        for day in sorted(batches):
            self._warehouse.once(
                f"{TABLE}.days", day.isoformat(), self.upsert, batches[day]
            )

    def rebuild(
        self, history_df: DataFrame, policy: MergePolicy = MergePolicy.LAST_BATCH
    ) -> None:
        """Rebuild the table from history, as if replaying one load per load date."""
        self._warehouse.replace(TABLE, _replay_history(history_df, policy))

    def restore(
        self, load_date: date, history_df: DataFrame, policy: MergePolicy
    ) -> None:
        """Restore customers last written on ``load_date`` from history; delete any not in it."""
        in_load = F.col("written_on").eqNullSafe(load_date)
        with scratch_folder(self._warehouse.spark) as scratch_dir:
            affected_keys_df = materialize(
                self.rows().filter(in_load).select(_KEY_COLUMN), scratch_dir
            )
            restored_df = _replay_history(history_df, policy).join(
                affected_keys_df, _KEY_COLUMN, "left_semi"
            )
            self._warehouse.replace(
                TABLE, self.rows().filter(~in_load).unionByName(restored_df)
            )

    def _merge_in_buckets(self, updates_df: DataFrame, policy: MergePolicy) -> None:
        spark = self._warehouse.spark
        bucket_spec = self._warehouse.buckets(TABLE)
        required_buckets = (
            estimate_size_bytes(self.rows()) + estimate_size_bytes(updates_df)
        ) // BUCKET_BYTES + 1
        if bucket_spec and required_buckets <= 4 * bucket_spec.number:
            existing_df = bucket_spec.read(
                spark, *self._warehouse.folders(TABLE), SCHEMA
            )
        else:
            bucket_spec = BucketSpec(
                _KEY_COLUMN, max(required_buckets, get_shuffle_partitions(spark))
            )
            existing_df = bucket_spec.deal(self.rows())
        merged_df = upsert_latest_records(
            existing_df, bucket_spec.deal(updates_df), policy
        )
        self._warehouse.replace(TABLE, merged_df, bucket_spec)


def _replay_history(history_df: DataFrame, policy: MergePolicy) -> DataFrame:
    order_columns = (
        ("written_on", *RECENCY_ORDER_COLUMNS)
        if policy == MergePolicy.LAST_BATCH
        else RECENCY_ORDER_COLUMNS
    )
    df = filter_country_candidates(history_df).withColumnRenamed(
        "load_date", "written_on"
    )
    return get_max_row_per_key(df, [_KEY_COLUMN], order_columns, _VALUE_COLUMNS).select(
        _KEY_COLUMN, *_VALUE_COLUMNS
    )
