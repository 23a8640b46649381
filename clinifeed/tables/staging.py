"""The staging history: every valid row ever loaded, in arrival order.

Loads never rewrite rows. Rows are processed in id order, so marking an increment as processed only
advances a high-water mark, from which the ``processed`` flag is derived on read.
"""

from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from clinifeed.functions.lookups import create_local_df
from clinifeed.operators.constraints import (
    STAGING_CONSTRAINTS,
    ConstraintViolation,
    ValidationCounts,
)
from clinifeed.schema import BUSINESS_COLUMNS, TYPED_SCHEMA, to_ddl
from clinifeed.sources.warehouse import Warehouse

TABLE = "staging"
STORED_TABLE = "staging_as_received"
BATCH_NAMES_TABLE = "staged_batches"
SCHEMA = (
    f"id bigint, {to_ddl(TYPED_SCHEMA)}, processed boolean, load_date date, "
    "batch string, source_file string, source_row bigint"
)


class BatchConflict(ValueError):
    """Raised when an existing batch name is reused with different data."""


def high_water_mark() -> Column:
    """Return an aggregate expression for the highest processed id, or 0 if there is none."""
    return F.coalesce(F.max(F.when(F.col("processed"), F.col("id"))), F.lit(0))


@dataclass
class _HighWaterMarks:
    """Load progress of the staging table.

    Rows up to ``mark`` are processed, except for stranded rows: those imported as unprocessed with
    an id at or below the initial high-water mark, ``first_mark``.
    """

    last_id: int = 0
    first_mark: int = 0
    mark: int = 0
    loaded_folders: int = 0
    has_stranded_rows: bool = False
    batches: list[str] = field(default_factory=list)


class Staging:
    """Manage the staging table.

    Always read through this class: the stored ``processed`` flags are not updated after ingestion.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    @property
    def last_id(self) -> int:
        return self._progress().last_id

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._warehouse.create(STORED_TABLE, SCHEMA)

    def adopt(self, path: str) -> None:
        """Import an existing Parquet history without copying it, preserving its ids and flags."""
        with self._warehouse.transaction():
            self._warehouse.adopt(STORED_TABLE, SCHEMA, path)
            unprocessed_id = F.when(~F.col("processed"), F.col("id"))
            max_processed_id, min_unprocessed_id, max_unprocessed_id = (
                self._warehouse.read(STORED_TABLE)
                .agg(high_water_mark(), F.min(unprocessed_id), F.max(unprocessed_id))
                .first()
            )
            progress = _HighWaterMarks(
                last_id=max_processed_id,
                first_mark=max_processed_id,
                mark=max_processed_id,
            )
            if min_unprocessed_id is not None:
                progress.last_id = max(max_processed_id, max_unprocessed_id)
                progress.has_stranded_rows = min_unprocessed_id <= max_processed_id
            self._save(progress)

    def append(
        self, batch: str, df: DataFrame, enforce: bool = True
    ) -> ValidationCounts:
        """Append a batch as unprocessed rows. With ``enforce``, any invalid row fails the batch.

        ``df`` must have the business columns, ``load_date``, ``source_file``, ``source_row`` and
        ``arrival``, a unique positive offset from the last stored id. Rows are validated during
        the write and committed only afterwards.
        """
        progress = self._progress()
        observation = Observation()
        staged_df = df.select(
            (F.col("arrival") + progress.last_id).alias("id"),
            *BUSINESS_COLUMNS,
            F.lit(False).alias("processed"),
            "load_date",
            F.lit(batch).alias("batch"),
            F.col("source_file").cast("string"),
            F.col("source_row").cast("bigint"),
        )
        observed_df = staged_df.observe(
            observation,
            F.max("id").alias("last_id"),
            STAGING_CONSTRAINTS.tally().alias("tally"),
        )
        with self._warehouse.transaction():
            self._warehouse.append(STORED_TABLE, observed_df)
            counts = ValidationCounts(*observation.get["tally"])
            if enforce and counts.broken:
                raise ConstraintViolation(batch, counts)
            if counts.rows:
                self._save(replace(progress, last_id=observation.get["last_id"]))
        return counts

    def append_once(
        self, batch: str, df: DataFrame, enforce: bool = True
    ) -> ValidationCounts:
        """Append a batch idempotently. Reusing a name for other rows raises ``BatchConflict``."""
        if self._is_used(batch):
            stored_checksum = _compute_checksum(
                self.rows().filter(F.col("batch") == batch)
            )
            if stored_checksum == _compute_checksum(df):
                return ValidationCounts()
            if stored_checksum.rows:
                raise BatchConflict(f"batch {batch} is stored already, with other rows")
        with self._warehouse.transaction():
            counts = self.append(batch, df, enforce)
            progress = self._progress()
            self._save(replace(progress, batches=[*progress.batches, batch]))
        return counts

    def remove_load(self, load_date: date) -> None:
        """Delete all rows with the given load date. Their ids are not reused."""
        in_load = F.col("load_date").eqNullSafe(load_date)
        affected_folders = self._warehouse.folders_with(
            self._folders(), SCHEMA, lambda df: df.filter(in_load)
        )
        with self._warehouse.transaction():
            for folder in affected_folders:
                self._warehouse.rewrite(
                    STORED_TABLE, [folder], lambda df: df.filter(~in_load)
                )

    def compact(self) -> None:
        """Compact loaded and pending folders separately, and move the batch names into a table."""
        progress = self._progress()
        folders = self._folders()
        loaded_start = int(progress.has_stranded_rows)
        loaded_end = max(progress.loaded_folders, loaded_start)
        with self._warehouse.transaction():
            remaining_folder_count = self._warehouse.compact(
                STORED_TABLE, folders[loaded_start:loaded_end]
            )
            self._warehouse.compact(STORED_TABLE, folders[loaded_end:])
            if progress.loaded_folders:
                progress.loaded_folders = loaded_start + remaining_folder_count
            if batch_records := [{"batch": name} for name in progress.batches]:
                new_names_df = create_local_df(
                    self._warehouse.spark, batch_records, "batch string"
                )
                all_names_df = self._earlier_names().union(new_names_df)
                self._warehouse.replace(BATCH_NAMES_TABLE, all_names_df.coalesce(1))
            self._save(replace(progress, batches=[]))

    def rows(self) -> DataFrame:
        """Return the full staging history."""
        return self._read(self._folders())

    def received_unprocessed(self) -> DataFrame:
        """Return rows that were unprocessed at ingestion, with their current ``processed`` flag."""
        stored_df = self._warehouse.read_folders(self._folders(), SCHEMA)
        return self._with_current_flag(stored_df.filter(~F.col("processed")))

    def has_increment(self) -> bool:
        progress = self._progress()
        return progress.last_id > progress.mark

    def has_unprocessed(self) -> bool:
        return self.has_increment() or self.has_stranded()

    def has_stranded(self) -> bool:
        return self._progress().has_stranded_rows

    def increment(self) -> DataFrame:
        """Return rows above the high-water mark without scanning already loaded folders."""
        progress = self._progress()
        pending_df = self._read(self._folders()[progress.loaded_folders :])
        return pending_df.filter(F.col("id") > progress.mark)

    def stranded(self) -> DataFrame:
        """Return unprocessed imported rows below the initial high-water mark. Loads skip them."""
        imported_df = self._read(self._folders()[:1] if self.has_stranded() else [])
        return imported_df.filter(
            ~F.col("processed") & (F.col("id") <= self._progress().first_mark)
        )

    def unprocessed(self) -> DataFrame:
        """Return the rows of both ``increment`` and ``stranded`` in a single scan."""
        if not self.has_stranded():
            return self.increment()
        imported_folder, *appended_folders = self._folders()
        folders = [
            imported_folder,
            *appended_folders[max(self._progress().loaded_folders - 1, 0) :],
        ]
        return self._read(folders).filter(~F.col("processed"))

    def flag_stranded(self) -> None:
        """Mark all rows below the high-water mark as processed."""
        self._save(replace(self._progress(), has_stranded_rows=False))

    def flag_increment(self) -> None:
        """Mark the increment as processed by advancing the high-water mark."""
        progress = self._progress()
        progress.mark = progress.last_id
        progress.loaded_folders = len(self._folders())
        self._save(progress)

    def _is_used(self, batch: str) -> bool:
        if batch in self._progress().batches:
            return True
        return not self._earlier_names().filter(F.col("batch") == batch).isEmpty()

    def _earlier_names(self) -> DataFrame:
        return self._warehouse.read_folders(
            self._warehouse.folders(BATCH_NAMES_TABLE), "batch string"
        )

    def _folders(self) -> list[str]:
        return self._warehouse.folders(STORED_TABLE)

    def _read(self, folders: list[str]) -> DataFrame:
        return self._with_current_flag(self._warehouse.read_folders(folders, SCHEMA))

    def _with_current_flag(self, df: DataFrame) -> DataFrame:
        progress = self._progress()
        is_processed = F.col("id") <= progress.mark
        if progress.has_stranded_rows:
            is_processed &= F.col("id") > progress.first_mark
        return df.withColumn("processed", F.col("processed") | is_processed)

    def _progress(self) -> _HighWaterMarks:
        return _HighWaterMarks(**self._warehouse.progress(TABLE, {}))

    def _save(self, progress: _HighWaterMarks) -> None:
        self._warehouse.record(TABLE, asdict(progress))


def _compute_checksum(df: DataFrame) -> Row:
    row_hash = F.xxhash64(F.to_json(F.struct(*BUSINESS_COLUMNS))).cast("decimal(28)")
    return df.agg(F.count("*").alias("rows"), F.sum(row_hash)).first()
