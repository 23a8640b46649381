"""Named jobs that run data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clinifeed.operators import constraints
from clinifeed.operators.routing import filter_unroutable
from clinifeed.quality import deliveries, records, repairs, staged
from clinifeed.schema import BUSINESS_COLUMNS
from clinifeed.sources import inputs
from clinifeed.sources.warehouse import Warehouse


def check_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and report the first mismatched column name."""
    files = inputs.feed_files(spark, data_dir)
    lines = inputs.feed_lines(spark, data_dir)
    return deliveries.validate_headers(files, lines)


def check_trailer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery against its trailer count to detect missing or extra lines."""
    return deliveries.validate_trailers(inputs.feed_lines(spark, data_dir))


def rescue_bad_header_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the lines of files whose header differs only in order, padding or case."""
    return repairs.parse_rows_by_column_name(inputs.feed_lines(spark, data_dir))


def screen_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files would be rejected and on which line, without loading anything."""
    files = inputs.feed_files(spark, data_dir)
    lines = inputs.feed_lines(spark, data_dir)
    return deliveries.dry_run(files, lines)


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each sender's data is lost to rejected files and rows."""
    return deliveries.summarize_rejections_by_sender(screen_deliveries(spark, data_dir))


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deliveries, which would add duplicate rows to the history if loaded."""
    files = inputs.feed_files(spark, data_dir)
    lines = inputs.feed_lines(spark, data_dir)
    return deliveries.find_duplicate_files(files, lines)


def check_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches and columns have values that exceed the staging column widths."""
    return records.find_width_violations(inputs.feed_records(spark, data_dir))


def clean_with_stripping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip whitespace from every field before cleaning, and flag the rows this recovers."""
    cleaned = records.strip_and_clean(inputs.feed_records(spark, data_dir))
    return cleaned.select("record_id", *BUSINESS_COLUMNS, "rescued")


def repair_unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable dates that would load as null, with a suggested repair if unambiguous."""
    return repairs.suggest_date_repairs(inputs.feed_records(spark, data_dir))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows with their rejection reason so that senders can correct them."""
    warehouse = Warehouse.fresh(spark)
    records.quarantine(warehouse, inputs.feed_records(spark, data_dir))
    return warehouse.read(records.REJECTED_ROWS).select(
        "record_id", "load_date", "reason", "customer_name", "customer_id", "open_date"
    )


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's row count with its rejected, routed and unrouted counts."""
    feed = inputs.feed_records(spark, data_dir)
    return records.reconcile_batches(feed, inputs.countries(spark, data_dir))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each batch, including unparseable dates that would load as null."""
    return records.profile_columns(inputs.feed_records(spark, data_dir))


def staging_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the high-water mark and count the pending rows and those incremental loads skip."""
    return staged.backlog(inputs.staging_rows(spark, data_dir))


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows violating key, not-null or width constraints, e.g. after manual edits."""
    staging_violations = constraints.violations(
        inputs.staging_rows(spark, data_dir), constraints.STAGING_CONSTRAINTS
    )
    current = inputs.stored_current_country(spark, data_dir)
    return staging_violations.union(
        constraints.violations(current, constraints.CURRENT_COUNTRY_CONSTRAINTS)
    )


def quarantine_unrouted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows that cannot be routed to a country table, with the reason."""
    unroutable = filter_unroutable(
        inputs.staging_rows(spark, data_dir), inputs.countries(spark, data_dir)
    )
    quarantined = Warehouse.fresh(spark).replace("unrouted_rows", unroutable)
    return quarantined.select("id", "customer_id", "country", "load_date", "reason")


def implausible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with inconsistent dates, which distort the age and recency measures."""
    return staged.find_date_rule_violations(inputs.staging_rows(spark, data_dir))


def arrival_lag_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure consultation arrival lag and count out-of-order arrivals for each load."""
    return staged.compute_arrival_lags(inputs.staging_rows(spark, data_dir))


def dedupe_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the staging history, leaving the original unchanged."""
    deduplicated = staged.deduplicate_consultations(
        inputs.staging_rows(spark, data_dir)
    )
    return Warehouse.fresh(spark).replace("compacted_staging", deduplicated)
