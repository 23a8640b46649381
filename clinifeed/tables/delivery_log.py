"""The delivery report: one row per file seen by a run, with its ingestion status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.functions.lookups import create_local_df
from clinifeed.sources.landing import Delivery
from clinifeed.sources.warehouse import Warehouse
from clinifeed.tables.staging import BatchConflict

TABLE = "delivery_report"
SCHEMA = (
    "batch string, batch_number int, folder string, file string, size bigint, modified bigint, "
    "status string, data_lines bigint, valid_rows bigint, header_status string, "
    "first_mismatch int, found_name string, first_undecodable_line bigint, "
    "first_long_line bigint, first_too_wide_line bigint"
)

_LAST_BATCH_NUMBER_PROPERTY = f"{TABLE}.last_number"


class DeliveryLog:
    """Track processed files by the size and modification time last logged for each path."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    @property
    def last_number(self) -> int:
        """The latest batch number, or 0 if no batch has been logged."""
        return self._warehouse.progress(_LAST_BATCH_NUMBER_PROPERTY, 0)

    def rows(self) -> DataFrame:
        return self._warehouse.read_folders(self._warehouse.folders(TABLE), SCHEMA)

    def append(self, batch: str, results_df: DataFrame) -> None:
        """Append per-file validation results under the next batch number."""
        batch_number = self.last_number + 1
        log_df = results_df.withColumns(
            {"batch": F.lit(batch), "batch_number": F.lit(batch_number)}
        )
        with self._warehouse.transaction():
            self._warehouse.append(
                TABLE, log_df.select(*(c.split()[0] for c in SCHEMA.split(",")))
            )
            self._warehouse.record(_LAST_BATCH_NUMBER_PROPERTY, batch_number)

    def versions_taken(
        self, deliveries: Sequence[Delivery], batch: str | None = None
    ) -> dict[str, tuple[int, int]]:
        """Return the last processed version of each file by name, optionally within one batch."""
        if not deliveries or not self.last_number:
            return {}
        file_keys = [
            {"folder": delivery.folder, "file": delivery.name}
            for delivery in deliveries
        ]
        files_df = create_local_df(
            self._warehouse.spark, file_keys, "folder string, file string"
        )
        log_df = (
            self.rows()
            if batch is None
            else self.rows().filter(F.col("batch") == batch)
        )
        latest_version = F.max(F.struct("batch_number", "size", "modified"))
        versions_df = (
            log_df.join(files_df, files_df.columns, "left_semi")
            .groupBy("file")
            .agg(latest_version)
        )
        return {
            name: (version.size, version.modified)
            for name, version in versions_df.collect()
        }

    def pending(
        self, deliveries: Sequence[Delivery], batch: str | None = None
    ) -> list[Delivery]:
        """Return the deliveries that have not been processed yet.

        A new ``batch`` name returns all of them. An existing name is treated as a retry and returns
        none, or raises ``BatchConflict`` if any file is new or modified.
        """
        processed_versions = self.versions_taken(deliveries, batch)
        unprocessed = [
            delivery
            for delivery in deliveries
            if processed_versions.get(delivery.name) != delivery.version
        ]
        if (
            unprocessed
            and batch
            and not self.rows().filter(F.col("batch") == batch).isEmpty()
        ):
            raise BatchConflict(
                f"batch {batch} is stored already, but without this {unprocessed[0].name}"
            )
        return unprocessed

    def compact(self) -> None:
        """Compact small files from repeated runs."""
        self._warehouse.compact(TABLE, self._warehouse.folders(TABLE))
