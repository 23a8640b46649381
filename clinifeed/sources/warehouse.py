"""Named Parquet tables with atomic multi-table commits.

A load updates several tables and its own progress, which plain Parquet cannot do atomically.
Data is therefore always written to new folders, and a small versioned JSON manifest lists the
folders in each table. A job that stops before committing its manifest has no visible effect.
This module never deletes data; ``superseded_folders`` lists what an administrator may remove.
"""

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote, urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinifeed.functions.lookups import create_literal_df
from clinifeed.schema import to_ddl
from clinifeed.sources.buckets import BucketSpec
from clinifeed.sources.files import Location, strip_scheme_and_host, scanned_path
from clinifeed.sources.workspace import PARQUET_OPTIONS, new_folder

# Compaction skips folders at least this large, so its cost scales with newly added data.
SETTLED_BYTES = 2**33

Transformation = Callable[[DataFrame], DataFrame]


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has committed to the warehouse since this job opened it."""


class Warehouse:
    """A snapshot of the tables under ``root`` when opened, plus this instance's own changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = Location(spark, f"{self.root}/commits")
        self._in_transaction = False
        self._state = {"version": 0, "tables": {}, "exports": {}, "progress": {}}
        if latest_commit := self._commits.last_name("[0-9]*.json"):
            self._state = json.loads((self._commits / latest_commit).read_text())

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared workspace."""
        return cls(spark, new_folder(spark, "warehouse"))

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether anything has been committed under ``root``."""
        return Location(spark, f"{root}/commits").exists()

    def reopened(self) -> "Warehouse":
        """Return a new instance that sees only the latest committed state."""
        return Warehouse(self.spark, self.root)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically. Nested transactions join the outer one.

        Multiple threads may write within a transaction, provided they write to different tables.
        """
        if self._in_transaction:
            yield
            return
        previous_state = deepcopy(self._state)
        self._in_transaction = True
        try:
            yield
            if self._state != previous_state:
                self._publish()
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = False

    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    def folders(self, table: str) -> list[str]:
        """Return a table's data folders, oldest first, or an empty list if it does not exist."""
        return [
            folder if urlparse(folder).scheme else f"{self.root}/{folder}"
            for folder in self._state["tables"].get(table, {}).get("folders", [])
        ]

    def read(self, table: str) -> DataFrame:
        return self.read_folders(
            self.folders(table), self._state["tables"][table]["schema"]
        )

    def read_folders(self, folders: Sequence[str], schema: str) -> DataFrame:
        """Read part of a table, or several tables with the same schema, in a single scan."""
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def progress(self, key: str, default: Any = None) -> Any:
        """Return the progress value recorded under ``key``, or ``default`` if there is none."""
        return deepcopy(self._state["progress"].get(key, default))

    def record(self, key: str, value: Any) -> None:
        """Record a small JSON progress value, committed with the rest of the transaction."""
        with self.transaction():
            self._state["progress"][key] = value

    def once(
        self, key: str, batch_id: str, operation: Callable[..., None], *args: Any
    ) -> None:
        """Run ``operation`` and record ``batch_id`` under ``key``, unless already recorded."""
        completed_batches = self.progress(key, [])
        if batch_id not in completed_batches:
            with self.transaction():
                operation(*args)
                self.record(key, [*completed_batches, batch_id])

    def create(self, table: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        with self.transaction():
            self._state["tables"].setdefault(table, {"schema": schema, "folders": []})

    def adopt(self, table: str, schema: str, path: str) -> None:
        """Register existing Parquet data as a new table. The files are never copied or modified."""
        if table in self._state["tables"]:
            raise ValueError(f"table {table} exists already")
        self._add_folder(table, schema, Location(self.spark, path).qualified())

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them read back from storage."""
        folder = _new_data_folder(table)
        self._write(df, folder)
        self._add_folder(table, to_ddl(df.schema), folder)
        return self.read_folders([f"{self.root}/{folder}"], to_ddl(df.schema))

    def replace(
        self, table: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from the table itself."""
        folder = _new_data_folder(table)
        entry = {"schema": to_ddl(df.schema), "folders": [folder]}
        if buckets:
            buckets.write(df, f"{self.root}/{folder}")
            entry["buckets"] = list(buckets)
        else:
            self._write(df, folder)
        with self.transaction():
            self._state["tables"][table] = entry
        return self.read(table)

    def buckets(self, table: str) -> BucketSpec | None:
        """Return the bucket spec used by ``replace``, unless data has been added since."""
        entry = self._state["tables"].get(table, {})
        return BucketSpec(*entry["buckets"]) if "buckets" in entry else None

    def clear(self, table: str, only: Collection[str] | None = None) -> None:
        """Remove all or some folders from a table. The files are retained for active readers."""
        entry = self._state["tables"][table]
        folder_paths = zip(entry["folders"], self.folders(table))
        with self.transaction():
            entry["folders"] = [
                name
                for name, path in folder_paths
                if only is not None and path not in only
            ]

    def rewrite(
        self, table: str, folders: Sequence[str], transform: Transformation
    ) -> None:
        """Replace ``folders`` with one folder of transformed rows, at the position of the first."""
        entry = self._state["tables"][table]
        index = self.folders(table).index(folders[0])
        with self.transaction():
            self.append(table, transform(self.read_folders(folders, entry["schema"])))
            entry["folders"].insert(index, entry["folders"].pop())
            self.clear(table, only=set(folders))

    def small_folders(self, folders: Sequence[str]) -> list[str]:
        """Return the folders that are small enough to compact."""
        return [
            folder
            for folder in folders
            if Location(self.spark, folder).size() < SETTLED_BYTES
        ]

    def compact(self, table: str, folders: Sequence[str]) -> int:
        """Compact the small folders among ``folders`` and return the resulting folder count."""
        if len(candidates := self.small_folders(folders)) < 2:
            return len(folders)
        self.rewrite(table, candidates, lambda df: df.hint("rebalance"))
        return len(folders) - len(candidates) + 1

    def folders_with(
        self, folders: Sequence[str], schema: str, row_filter: Transformation
    ) -> list[str]:
        """Return the folders containing at least one row that passes ``row_filter``."""
        if not folders:
            return []
        df = self.read_folders(folders, schema).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        uris = row_filter(df).select("_file").distinct().collect()
        files = [PurePosixPath(scanned_path(uri)) for (uri,) in uris]
        matched_paths = {str(path) for file in files for path in (file, *file.parents)}
        return [
            f
            for f in folders
            if strip_scheme_and_host(Location(self.spark, f).qualified())
            in matched_paths
        ]

    def append_each(self, df: DataFrame, table_column: str) -> list[str]:
        """Append rows to the tables named in ``table_column`` in one write; return those names."""
        folder = _new_data_folder("routed")
        schema = to_ddl(df.schema)
        self._write(
            df.withColumn("destination", F.col(table_column)), folder, "destination"
        )
        partitions = Location(self.spark, f"{self.root}/{folder}").names()
        tables = [
            unquote(partition.removeprefix("destination=")) for partition in partitions
        ]
        with self.transaction():
            for table, partition in zip(tables, partitions):
                self._add_folder(table, schema, f"{folder}/{partition}")
        return tables

    def overwrite_export(self, name: str, write: Callable[[str], None]) -> None:
        """Replace an export (a non-table set of files) by calling ``write`` on a new folder."""
        folder = _new_data_folder(name)
        write(f"{self.root}/{folder}")
        with self.transaction():
            self._state["exports"][name] = folder

    def export_folder(self, name: str) -> str:
        """Return the current folder of an export."""
        return f"{self.root}/{self._state['exports'][name]}"

    def superseded_folders(self) -> list[str]:
        """Return unreferenced data folders. Delete them only while no job is running."""
        table_folders = [
            folder
            for table in self._state["tables"].values()
            for folder in table["folders"]
        ]
        in_use = {
            tuple(f.split("/")[1:3])
            for f in (*table_folders, *self._state["exports"].values())
        }
        data_root = Location(self.spark, f"{self.root}/data")
        return [
            f"{data_root.path}/{table}/{write_id}"
            for table in data_root.names()
            for write_id in (data_root / table).names()
            if (table, write_id) not in in_use
        ]

    def _write(self, df: DataFrame, folder: str, *partition_by: str) -> None:
        writer = df.write.options(**PARQUET_OPTIONS)
        writer.parquet(f"{self.root}/{folder}", partitionBy=list(partition_by) or None)

    def _add_folder(self, table: str, schema: str, folder: str) -> None:
        with self.transaction():
            self.create(table, schema)
            self._state["tables"][table]["folders"].append(folder)
            self._state["tables"][table].pop("buckets", None)

    def _publish(self) -> None:
        self._state["version"] += 1
        commit = self._commits / f"{self._state['version']:012d}.json"
        try:
            commit.publish_text(json.dumps(self._state, indent=1))
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.root} has changed; open it again and retry"
            ) from error


def _new_data_folder(name: str) -> str:
    return f"data/{name}/{uuid4().hex}"
