"""File-level data quality checks on the delivery archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.operators import screening
from clinifeed.operators.groups import filter_duplicate_groups
from clinifeed.operators.joins import skew_safe_join
from clinifeed.operators.numbering import add_row_number_by_id
from clinifeed.schema import BUSINESS_COLUMNS
from clinifeed.sources import archive
from clinifeed.sources.workspace import materialize, new_folder

FINGERPRINT_LANES = 3
TRAILER_PATTERN = r"^\|?T\|([0-9]{1,18})\z"


def validate_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each listed file's header status and first mismatched column name, if any."""
    return files.join(archive.parse_file_headers(lines), "file_id", "left").select(
        "file_id",
        "file_name",
        F.coalesce("header_status", F.lit("empty")).alias("status"),
        "first_mismatch",
        "found_name",
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
    )


def validate_trailers(lines: DataFrame) -> DataFrame:
    """Compare each non-empty file's detail line count with the count in its last trailer.

    A first line containing a digit is treated as data rather than a header. If the counts then
    match, the status is ``header_missing`` instead of ``complete``.
    """
    trailer_count = F.regexp_extract("line_text", TRAILER_PATTERN, 1).try_cast("bigint")
    declared_lines = F.col("declared_lines")
    detail_lines = F.col("detail_lines")
    status = (
        F.when(declared_lines.isNull(), "no_trailer")
        .when(~F.col("ends_with_trailer"), "lines_after_trailer")
        .when(detail_lines < declared_lines, "lines_missing")
        .when(detail_lines > declared_lines, "lines_surplus")
        .when(~F.col("has_header"), "header_missing")
        .otherwise("complete")
    )
    return (
        lines.filter("line_text != ''")
        .withColumn(
            "declared", F.when(F.col("line_text").contains("T|"), trailer_count)
        )
        .groupBy("file_id")
        .agg(
            F.expr(
                "max_by(declared, line_id) FILTER (WHERE declared >= 0) AS declared_lines"
            ),
            F.expr("count_if(declared IS NULL) AS detail_lines"),
            F.expr("min_by(line_text NOT RLIKE '[0-9]', line_id) AS has_header"),
            F.expr("max_by(declared IS NOT NULL, line_id) AS ends_with_trailer"),
        )
        .withColumn("detail_lines", detail_lines - F.col("has_header").cast("int"))
        .select("file_id", declared_lines, detail_lines, status.alias("status"))
    )


def dry_run(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Preview each listed file's validation status, failing line and number of rows to stage."""
    headers = validate_headers(files, lines).selectExpr(
        "file_id AS file", "file_name", "status AS header_status", "data_lines"
    )
    records = archive.text_records(lines).selectExpr(
        "file_id AS file", "line_id AS line_number", "shape", *BUSINESS_COLUMNS
    )
    return screening.add_file_status(
        headers, screening.validate_rows(records)
    ).selectExpr(
        "file AS file_id",
        "file_name",
        "status",
        "coalesce(first_long_line, first_too_wide_line) AS faulty_line_id",
        "data_lines",
        f"if(status = '{screening.LOADED}', valid_rows, 0) AS staged_rows",
    )


def summarize_rejections_by_sender(file_report: DataFrame) -> DataFrame:
    """Aggregate a ``dry_run`` report into rejected file counts and line loss rates per sender."""
    total_lines = F.sum("data_lines")
    staged_rows = F.sum("staged_rows")
    return file_report.groupBy(archive.sender()).agg(
        F.count("*").alias("files"),
        F.count_if(F.col("status") != screening.LOADED).alias("refused_files"),
        total_lines.alias("data_lines"),
        staged_rows.alias("staged_rows"),
        F.try_divide(total_lines - staged_rows, total_lines).alias("lost_share"),
    )


def compute_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute each file's ``line_count`` and an order-sensitive 192-bit ``fingerprint``.

    Each line's SHA-256 digest is hashed with its line number and the results are combined by XOR.
    XOR can be aggregated in any order, so no task has to hold a whole file.
    """
    digests = lines.select(
        "file_id", "line_id", F.unhex(F.sha2("line_text", 256)).alias("digest")
    )
    numbered = add_row_number_by_id(digests, "line_number", "line_id", ["file_id"])
    hash_aggs = (
        F.bit_xor(F.xxhash64(F.lit(salt), "line_number", "digest"))
        for salt in range(FINGERPRINT_LANES)
    )
    return numbered.groupBy("file_id").agg(
        F.count("*").alias("line_count"), F.array(*hash_aggs).alias("fingerprint")
    )


def find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the files that exactly duplicate an earlier file, each with the original's id."""
    file_names = files.select("file_id", "file_name")
    fingerprints = compute_fingerprints(_filter_duplicate_candidates(lines)).join(
        file_names, "file_id", "left"
    )
    deliveries = fingerprints.withColumn("delivery", F.struct("file_id", "file_name"))
    duplicates = filter_duplicate_groups(
        deliveries, ["line_count", "fingerprint"], "delivery"
    )
    original = F.col("least_member")
    return duplicates.filter(F.col("file_id") != original.file_id).select(
        "file_id",
        original.file_id.alias("original_file_id"),
        "line_count",
        F.coalesce(F.col("file_name") == original.file_name, F.lit(False)).alias(
            "same_name"
        ),
    )


def _filter_duplicate_candidates(lines: DataFrame) -> DataFrame:
    """Keep the lines of files that share a line count and order-independent checksum.

    Duplicates always match on both, so only these files need line numbering.
    """
    checksums = lines.groupBy("file_id").agg(
        F.count("*").alias("lines"), F.sum(F.hash("line_text")).alias("checksum")
    )
    candidate_ids = filter_duplicate_groups(
        checksums, ["lines", "checksum"], "file_id"
    ).select("file_id")
    materialized_ids = materialize(
        candidate_ids, new_folder(lines.sparkSession, "lookalike-files")
    )
    return skew_safe_join(
        lines, materialized_ids, "file_id", "inner", spread_by="line_id"
    )
