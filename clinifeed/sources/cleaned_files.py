"""Cleaned files: pipe-delimited, with a header, ISO dates and nulls as empty fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinifeed.functions.lookups import create_local_df
from clinifeed.schema import BUSINESS_COLUMNS, FEED_HEADER, TYPED_SCHEMA
from clinifeed.sources.files import (
    SCHEME_AND_HOST_PATTERN,
    strip_scheme_and_host,
    scanned_path,
)
from clinifeed.sources.warehouse import Warehouse

EXPORT_NAME = "cleaned_files"

# Quoted values may span lines, so files are not splittable. Cap the rows one task has to read.
MAX_ROWS_PER_FILE = 1_000_000

# Bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33

# Spark's defaults would trim values and escape quotes with a backslash.
_CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def overwrite_cleaned(warehouse: Warehouse, df: DataFrame) -> None:
    """Overwrite the cleaned files with the business columns, keeping the old files on failure."""
    export_df = df.select(*BUSINESS_COLUMNS).toDF(*FEED_HEADER)
    writer = export_df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    warehouse.overwrite_export(EXPORT_NAME, writer.csv)


def cleaned_folder(warehouse: Warehouse) -> str:
    """Return the directory of the most recently written cleaned files."""
    return warehouse.export_folder(EXPORT_NAME)


def read_cleaned(spark: SparkSession, directory: str) -> DataFrame:
    """Read cleaned files by column position, failing on malformed lines.

    Strings such as ``NA`` are not treated as null. Adds ``source_file`` and an increasing,
    non-consecutive ``arrival`` sequence number ordered by file and row.
    """
    reader = spark.read.schema(TYPED_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    df = reader.csv(str(directory))
    file_ranks = [
        {
            "path": strip_scheme_and_host(uri),
            "source_file": scanned_path(uri).rpartition("/")[2],
            "rank": rank,
        }
        for rank, uri in enumerate(sorted(df.inputFiles(), key=scanned_path))
    ]
    indexed_df = df.withColumns(
        {
            "path": F.regexp_replace(
                "_metadata.file_path", SCHEME_AND_HOST_PATTERN, ""
            ),
            "row": F.monotonically_increasing_id() % 2**_ROW_BITS,
        }
    )
    file_ranks_df = create_local_df(
        spark, file_ranks, "path string, source_file string, rank bigint"
    )
    arrival = F.shiftleft("rank", _ROW_BITS) + F.col("row") + 1
    return (
        indexed_df.join(file_ranks_df, "path")
        .withColumn("arrival", arrival)
        .drop("path", "rank", "row")
    )
