"""The raw delivery archive, stored as a table of ``line_id, file_id, line_text``.

Checks query the table directly. To replay history through jobs that read a landing directory,
the archive is restored to its original files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from clinifeed.functions.fields import BYTE_ORDER_MARK
from clinifeed.operators import layout
from clinifeed.operators.joins import skew_safe_join
from clinifeed.sources.files import Location
from clinifeed.sources.landing import PARTS_FOLDER
from clinifeed.sources.workspace import (
    cached,
    materialize,
    new_folder,
    scratch_folder,
    materialize_summary,
)

# Use CRLF: with a bare LF, a line that ends in a carriage return would lose it when read back.
LINE_END = "\r\n"

# Deliveries up to this size are restored as one file, larger ones as a directory of part files.
MAX_WHOLE_BYTES = 2**18

# Creating, committing and listing a directory costs more than a small file does, so small
# deliveries with adjacent ids share a shard directory (the ``shelf`` column). Spark's file names
# sort correctly for up to 1,000 files.
FILES_PER_SHARD = 64

_SHARD_PARTITION_COLUMN = "first_file"
_INDEX_COLUMNS = ("shelf", "slot", "line_number", "file_id", "line_id")
_WRITE_OPTIONS = {
    "lineSep": LINE_END,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    # Stop Hadoop from writing a checksum file for every delivery on local or mounted disks.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return the header status, layout and data line count for each ``file_id``."""
    files_df = (
        lines.withColumnRenamed("line_id", "position")
        .groupBy("file_id")
        .agg(
            layout.opening().alias("header_position"),
            F.greatest(layout.text_lines() - 1, F.lit(0)).alias("data_lines"),
        )
    )
    files_df = materialize_summary(
        files_df, new_folder(lines.sparkSession, "header-positions")
    )
    candidates_df = lines.selectExpr(
        "line_id AS header_position", "line_text AS header"
    )
    blank_files_df = files_df.filter("header_position IS NULL")
    return layout.check_headers(
        candidates_df.join(files_df, "header_position").unionByName(
            blank_files_df, True
        )
    )


def text_records(lines: DataFrame) -> DataFrame:
    """Parse the data lines of files with a valid header into string columns."""
    valid_headers_df = parse_file_headers(lines).filter("header_status = 'valid'")
    headers_dir = new_folder(lines.sparkSession, "headers")
    layouts_df = materialize_summary(
        valid_headers_df.select("file_id", *layout.HEADER_LAYOUT_COLUMNS), headers_dir
    )
    parsable_df = skew_safe_join(
        lines, layouts_df, "file_id", "inner", spread_by="line_id"
    )
    return layout.parse_text_records(
        parsable_df.withColumn("position", F.col("line_id"))
    )


def sender() -> Column:
    """Extract a file's sender, which is the directory part of its ``file_name``."""
    return F.regexp_extract("file_name", "(?s)^(.*)/", 1).alias("sender")


@dataclass(frozen=True)
class RestoredArchive:
    """A landing directory of restored deliveries, with indexes that locate each file and line."""

    folder: str
    files: DataFrame
    index: DataFrame

    def days(self) -> dict[date, str]:
        """Map each load date to its landing directory, oldest first."""
        return {
            date.fromisoformat(name.removeprefix("load_date=")): f"{self.folder}/{name}"
            for name in Location(self.index.sparkSession, self.folder).names()
        }

    def with_file_ids(self, reports_df: DataFrame) -> DataFrame:
        """Add the archive's ``file_id`` to delivery reports, looked up by ``file``."""
        return _join_file_index(
            reports_df, self.files.select("shelf", "slot", "file_id")
        )

    def with_archive_ids(self, df: DataFrame) -> DataFrame:
        """Add the archive's ``file_id`` and ``line_id``, looked up by ``file, line_number``."""
        return _join_file_index(df, self.index, "line_number")


@contextmanager
def restored(
    lines: DataFrame, places: DataFrame | None = None
) -> Iterator[RestoredArchive]:
    """Restore archived deliveries to temporary files. The index remains available after exit.

    If ``places`` is given, only its ``file_id`` values are restored, partitioned by its other
    columns. Within a partition, file paths sort in id order.
    """
    spark, partition_columns = lines.sparkSession, []
    size_bytes = F.sum(F.zeroifnull(F.octet_length("line_text")) + len(LINE_END))
    files_df = lines.groupBy("file_id").agg(
        (size_bytes > MAX_WHOLE_BYTES).alias("large")
    )
    if places is not None:
        files_df, partition_columns = (
            files_df.join(places, "file_id"),
            places.drop("file_id").columns,
        )
    files_df = materialize(
        _assign_shards(files_df, partition_columns), new_folder(spark, "file-index")
    )
    small_file_lines_df, large_file_lines_df = (
        skew_safe_join(
            lines, files_df.filter(size_filter), "file_id", "inner", spread_by="line_id"
        )
        for size_filter in ("NOT large", "large")
    )
    with scratch_folder(spark) as scratch_dir:
        landing_dir = f"{scratch_dir}/landing"
        index_df = _write_single_files(
            small_file_lines_df, partition_columns, landing_dir
        )
        if not files_df.filter("large").isEmpty():
            index_df = index_df.union(
                _write_part_files(large_file_lines_df, partition_columns, landing_dir)
            )
        yield RestoredArchive(landing_dir, files_df, index_df)


def order_lines_for_write(lines: DataFrame) -> DataFrame:
    """Sort output lines and add their ``task`` and ``position``. A file may span several tasks."""
    return (
        lines.repartitionByRange("file_id", "line_id")
        .sortWithinPartitions("file_id", "line_id")
        .withColumn("line_text", F.explode(build_output_lines()))
        .withColumns(
            {
                "task": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )


def build_output_lines() -> Column:
    """Build the array of output lines for one ``line_text``.

    Spark strips a byte order mark at the start of a file, so an empty line is inserted before it.
    """
    text = F.col("line_text")
    line_feed_error = F.raise_error(
        F.format_string("archived line %d holds a line feed", "line_id")
    )
    return (
        F.when(text.contains("\n"), line_feed_error)
        .when(text.startswith(BYTE_ORDER_MARK), F.array(F.lit(""), text))
        .otherwise(F.array(text))
    )


def create_delivery_writer(
    ordered_df: DataFrame, partition_columns: Sequence[str]
) -> DataFrameWriter:
    """Create a partitioned text writer that outputs ``line_text`` in ``position`` order."""
    output_df = ordered_df.sortWithinPartitions(*partition_columns, "position").select(
        *partition_columns, "line_text"
    )
    return (
        output_df.write.format("text")
        .partitionBy(*partition_columns)
        .options(**_WRITE_OPTIONS)
    )


def _assign_shards(files_df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Assign each file a shard (``shelf``) and a zero-based position within it (``slot``).

    A shard is identified by its first file id. Each large file gets its own shard, which sorts
    between the shards of the adjacent files.
    """
    partitioned_df = files_df.filter("file_id IS NOT NULL").repartitionByRange(
        *partition_columns, "file_id"
    )
    with_blocks_df = partitioned_df.sortWithinPartitions(
        *partition_columns, "file_id"
    ).selectExpr("*", f"monotonically_increasing_id() div {FILES_PER_SHARD} AS block")
    block_window = Window.partitionBy(*partition_columns, "block").orderBy("file_id")
    shard_window = Window.partitionBy(
        *partition_columns, "block", "large_so_far", "large"
    ).orderBy("file_id")
    shard_exprs = {
        "shelf": F.min("file_id").over(shard_window),
        "slot": F.row_number().over(shard_window) - 1,
    }
    return (
        with_blocks_df.withColumn(
            "large_so_far", F.count_if("large").over(block_window)
        )
        .withColumns(shard_exprs)
        .drop("block", "large_so_far")
    )


def _write_single_files(
    lines: DataFrame, partition_columns: Sequence[str], landing_dir: str
) -> DataFrame:
    """Write each delivery as one file, numbered by its ``slot``, and return the line index."""
    output_lines_df = lines.withColumn("written", build_output_lines())
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "written")))[
        "written"
    ]
    file_contents_df = (
        output_lines_df.repartition("shelf")
        .groupBy(*partition_columns, "shelf", "slot")
        .agg(F.array_join(F.flatten(sorted_lines), LINE_END, "").alias("line_text"))
        .withColumns(
            {_SHARD_PARTITION_COLUMN: _format_shard_name(), "position": F.col("slot")}
        )
    )
    create_delivery_writer(
        file_contents_df, [*partition_columns, _SHARD_PARTITION_COLUMN]
    ).save(landing_dir, maxRecordsPerFile=1)
    file_window = Window.partitionBy(*partition_columns, "shelf", "slot").orderBy(
        "line_id"
    )
    cumulative_lines = F.sum(F.size("written")).over(
        file_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return output_lines_df.withColumn("line_number", cumulative_lines).select(
        *_INDEX_COLUMNS
    )


def _write_part_files(
    lines: DataFrame, partition_columns: Sequence[str], landing_dir: str
) -> DataFrame:
    """Write each delivery as a directory with one part file per task, and return the line index."""
    partition_exprs = {
        _SHARD_PARTITION_COLUMN: _format_shard_name(),
        PARTS_FOLDER: F.col("file_id"),
    }
    with cached(order_lines_for_write(lines)) as ordered_df:
        index_df = ordered_df.select(
            "shelf", "slot", "file_id", "line_id", "task", "position"
        )
        index_df = materialize(index_df, new_folder(lines.sparkSession, "line-index"))
        create_delivery_writer(
            ordered_df.withColumns(partition_exprs),
            [*partition_columns, *partition_exprs],
        ).save(landing_dir, mode="append")
    part_stats_df = index_df.groupBy("file_id", "task").agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("task")
    )
    offsets_df = part_stats_df.select(
        "file_id", "task", (cumulative_lines - F.col("last")).alias("shift")
    )
    with_offsets_df = index_df.join(offsets_df, ["file_id", "task"])
    return with_offsets_df.withColumn("line_number", F.expr("position + shift")).select(
        *_INDEX_COLUMNS
    )


def _format_shard_name() -> Column:
    """Prefix the shard id with a hex key so that names sort in id order, even for negative ids."""
    sort_prefix = F.lpad(F.hex(F.col("shelf").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    return F.concat_ws("_", sort_prefix, F.col("shelf").cast("string"))


def _join_file_index(
    df: DataFrame, index_df: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Join to an index on the shard id and slot parsed from the restored ``file`` path."""
    shard_id = F.regexp_extract(
        "file", f"{_SHARD_PARTITION_COLUMN}=[^_]+_([^/]+)", 1
    ).cast("bigint")
    slot = F.concat(F.lit("0"), F.regexp_extract("file", r"\.c([0-9]+)\.txt", 1)).cast(
        "int"
    )
    keyed_df = df.withColumns({"shelf": shard_id, "slot": slot})
    return keyed_df.join(index_df, ["shelf", "slot", *extra_join_keys]).drop(
        "shelf", "slot"
    )
