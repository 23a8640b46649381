"""Read pipe-delimited deliveries from a landing folder.

Each file under the folder is one delivery, identified by its relative path. A very large delivery
may instead be a ``delivery=<name>`` folder of part files, which are concatenated in name order.
A single file path is also accepted in place of the landing folder.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clinifeed.session import overridden
from clinifeed.sources.files import (
    FileInfo,
    Location,
    strip_scheme_and_host,
    get_compression_suffixes,
    load_files,
)

PARTS_FOLDER = "delivery"

# Most deliveries are a few kilobytes. By default, Spark would over-partition them (4 MB open cost
# per file), launch one listing task per file, and size each entry for a cache that is never reused.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 500,
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": 64,
    "spark.sql.hive.filesourcePartitionFileCacheSize": 0,
}

# Spark packs the largest files into the same few tasks. At the default partition size, those tasks
# would become stragglers.
MAX_TASK_BYTES = 2**24

# Spark's text reader takes longer to open a small file than to read it; the binary reader does not.
# Uncompressed files up to this size are read whole if there are enough to justify a separate scan.
MAX_WHOLE_BYTES = 2**20
MANY_FILES = 32

# Matches in-progress uploads and job marker files, which Spark ignores.
_IN_PROGRESS_FILE_PATTERN = re.compile(r"(?:^|/)[_.]|\._COPYING_$")
_PART_NAME_PATTERN = re.compile(f"((?:^|/){PARTS_FOLDER}=[^/]+)/[^/]+$")
_GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")
_LINE_SCHEMA = "value string"
_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_BYTE_ORDER_MARK = "X'EFBBBF'"


class DeliveryChangedError(RuntimeError):
    """Raised when a file is modified while being read. A rerun picks up the new content."""


class Delivery(NamedTuple):
    """A delivery and its part files, as of the time the landing folder was listed."""

    folder: str
    name: str
    parts: tuple[FileInfo, ...]

    @property
    def version(self) -> tuple[int, int]:
        """Total size and last modification time, which distinguish deliveries of the same name."""
        return sum(part.size for part in self.parts), max(
            part.modified for part in self.parts
        )

    @property
    def skipped(self) -> bool:
        """Whether the name marks the delivery as in progress, so it is reported but not read."""
        return bool(_IN_PROGRESS_FILE_PATTERN.search(self.name))

    @property
    def readable_parts(self) -> list[FileInfo]:
        return [] if self.skipped else [part for part in self.parts if part.size]


def list_deliveries(spark: SparkSession, folder: str) -> list[Delivery]:
    """List all deliveries in a landing folder in name order, including empty and hidden files."""
    location = Location(spark, folder)
    root = location.qualified().rstrip("/")
    parts_by_name = defaultdict(list)
    name_start = len(strip_scheme_and_host(root)) + 1
    # Sort by length first so that part 10 follows part 9.
    for file in sorted(location.files(), key=lambda file: (len(file.path), file.path)):
        name = strip_scheme_and_host(file.path)[name_start:] or root.rpartition("/")[2]
        parts_by_name[
            (
                name
                if _IN_PROGRESS_FILE_PATTERN.search(name)
                else _PART_NAME_PATTERN.sub(r"\1", name)
            )
        ].append(file)
    return [
        Delivery(root, name, tuple(parts_by_name[name]))
        for name in sorted(parts_by_name)
    ]


def require_unchanged(spark: SparkSession, deliveries: Sequence[Delivery]) -> None:
    """Raise ``DeliveryChangedError`` if any delivery has changed since it was listed."""
    folders = {delivery.folder for delivery in deliveries}
    current = {
        delivery for folder in folders for delivery in list_deliveries(spark, folder)
    }
    if changed := set(deliveries) - current:
        raise DeliveryChangedError(
            f"{min(changed).name} changed while it was being read"
        )


def get_scan_settings(spark: SparkSession) -> dict[str, object]:
    """Return session settings that balance small and large deliveries across tasks."""
    task_bytes = min(spark._jconf.filesMaxPartitionBytes(), MAX_TASK_BYTES)
    return SMALL_FILE_SETTINGS | {"spark.sql.files.maxPartitionBytes": task_bytes}


def read_lines(spark: SparkSession, deliveries: Iterable[Delivery]) -> DataFrame:
    """Read deliveries as lines, each tagged with its source ``part`` and ``chunk``."""
    compression_suffixes = get_compression_suffixes(spark)
    small_paths = []
    other_paths = []
    for part in (part for delivery in deliveries for part in delivery.readable_parts):
        is_small = part.size <= MAX_WHOLE_BYTES and not part.path.lower().endswith(
            compression_suffixes
        )
        (small_paths if is_small else other_paths).append(
            _GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", part.path)
        )
    text_reader = (
        spark.read.format("text").schema(_LINE_SCHEMA).options(**_READ_OPTIONS)
    )
    binary_reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    with overridden(spark, SMALL_FILE_SETTINGS):
        if len(small_paths) < MANY_FILES:
            return _add_chunk_metadata(
                load_files(text_reader, other_paths + small_paths)
            )
        small_files_df = _add_chunk_metadata(
            _split_into_lines(load_files(binary_reader, small_paths))
        )
        return (
            _add_chunk_metadata(load_files(text_reader, other_paths)).union(
                small_files_df
            )
            if other_paths
            else small_files_df
        )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files arriving at new paths. Move deliveries into the folder atomically."""
    # A moved file keeps its timestamp, and by default Spark ignores files more than a week old.
    reader = spark.readStream.schema(_LINE_SCHEMA).options(
        **_READ_OPTIONS, maxFileAge="36500d"
    )
    return _add_chunk_metadata(reader.text(str(folder)))


def _split_into_lines(files_df: DataFrame) -> DataFrame:
    """Split each file's binary ``content`` into the same lines the text reader would produce.

    Files with invalid UTF-8 are split as Latin-1, as splitting would replace the invalid bytes.
    """
    bom_length = f"if(startswith(content, {_BYTE_ORDER_MARK}), 3, 0)"
    body = f"substr(content, {bom_length} + 1, length(content) - {bom_length} - int(endswith(content, X'0A')))"
    text = f"if(is_utf8, string({body}), decode({body}, 'ISO-8859-1'))"
    return (
        files_df.filter(f"content != {_BYTE_ORDER_MARK}")
        .selectExpr("_metadata", "content", "is_valid_utf8(string(content)) AS is_utf8")
        .selectExpr("_metadata", "is_utf8", rf"explode(split({text}, '\n')) AS line")
        .selectExpr(
            "_metadata",
            "if(is_utf8, line, string(encode(line, 'ISO-8859-1'))) AS value",
        )
    )


def _add_chunk_metadata(text: DataFrame) -> DataFrame:
    without_last_byte = "string(substr(binary(value), 1, octet_length(value) - 1))"
    return text.selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_size AS part_size",
        "_metadata.file_block_start AS chunk",
        "is_valid_utf8(value) AS is_utf8",
        rf"if(endswith(value, '\r'), {without_last_byte}, value) AS line_text",
    )
