"""A merge-on-read table that supports frequent small upserts without a full rewrite."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinifeed.schema import to_ddl
from clinifeed.sources.files import Location
from clinifeed.sources.warehouse import Warehouse

COMPACTION_RATIO_THRESHOLD = 0.25
COMPACTION_CHANGES_THRESHOLD = 32

_KEYS_PROPERTY = "keyed_tables.keys"


class KeyedTable:
    """A table whose upserts replace all rows for each incoming key.

    A key may have multiple rows but must not be null. Upserts are appended to ``<name>_changes``
    and merged with ``<name>_base`` on read. They are compacted into the base once they reach a
    quarter of its size or become too numerous to list cheaply.
    """

    def __init__(self, warehouse: Warehouse, name: str, keys: list[str]):
        self._warehouse = warehouse
        self._name = name
        self._keys = keys
        self._base = f"{name}_base"
        self._changes = f"{name}_changes"

    def create(self, schema: str) -> None:
        """Create the table if it does not exist."""
        with self._warehouse.transaction():
            self._warehouse.create(self._base, schema)
            self._warehouse.create(self._changes, f"{schema}, change_number int")
            keys_by_table = self._warehouse.progress(_KEYS_PROPERTY, {})
            self._warehouse.record(
                _KEYS_PROPERTY, keys_by_table | {self._name: self._keys}
            )

    def rows(self) -> DataFrame:
        """Return current rows. The base is not shuffled if the changed keys can be broadcast."""
        base_df = self._warehouse.read(self._base)
        changes_df = self._warehouse.read(self._changes)
        unchanged_df = base_df.join(changes_df, self._keys, "left_anti")
        return unchanged_df.unionByName(self._newest(changes_df))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows for each key in ``df``, which is evaluated only once."""
        with self._warehouse.transaction():
            self.create(to_ddl(df.schema))
            change_number = len(self._warehouse.folders(self._changes)) + 1
            updates_df = df.withColumn("change_number", F.lit(change_number))
            size_threshold_reached = self._size(
                self._changes
            ) >= COMPACTION_RATIO_THRESHOLD * self._size(self._base)
            if size_threshold_reached or change_number > COMPACTION_CHANGES_THRESHOLD:
                self._fold(updates_df)
            else:
                self._warehouse.append(self._changes, updates_df)

    def _fold(self, updates_df: DataFrame) -> None:
        base_df = self._warehouse.read(self._base).withColumn("change_number", F.lit(0))
        versions_df = base_df.unionByName(
            self._warehouse.read(self._changes)
        ).unionByName(updates_df)
        self._warehouse.replace(self._base, self._newest(versions_df))
        self._warehouse.clear(self._changes)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        max_change_number = F.max("change_number").over(Window.partitionBy(*self._keys))
        flagged_df = versions_df.withColumn(
            "current", F.col("change_number") == max_change_number
        )
        return flagged_df.filter("current").drop("change_number", "current")

    def _size(self, table: str) -> int:
        spark = self._warehouse.spark
        return sum(
            Location(spark, folder).size() for folder in self._warehouse.folders(table)
        )


def keyed_tables(warehouse: Warehouse) -> dict[str, KeyedTable]:
    """Return all keyed tables in the warehouse, by name."""
    keys_by_table = warehouse.progress(_KEYS_PROPERTY, {})
    return {
        name: KeyedTable(warehouse, name, keys) for name, keys in keys_by_table.items()
    }
