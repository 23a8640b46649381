"""Validation stage: validate delivered files or parsed records and append them to staging."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.countries import DEFAULT_COUNTRIES, Countries
from clinifeed.functions.lookups import create_local_df
from clinifeed.operators import cleaning, layout, screening
from clinifeed.operators.constraints import ValidationCounts
from clinifeed.operators.joins import skew_safe_join
from clinifeed.operators.numbering import add_row_number_by_id
from clinifeed.operators.screening import DEFAULT_RULES, Rules
from clinifeed.schema import BUSINESS_COLUMNS
from clinifeed.session import run_concurrently
from clinifeed.sources import landing
from clinifeed.sources.cleaned_files import (
    cleaned_folder,
    overwrite_cleaned,
    read_cleaned,
)
from clinifeed.sources.landing import Delivery
from clinifeed.sources.outline import open_deliveries
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import materialize, scratch_folder
from clinifeed.tables.country_tables import CountryTables
from clinifeed.tables.current_country import CurrentCountry
from clinifeed.tables.delivery_log import DeliveryLog
from clinifeed.tables.staging import Staging

CLEANED_ROWS = "cleaned_rows"
CLEANING_REPORT = "cleaning_report"
FEED_COUNTRIES = "feed_countries"

# Exclude up to this many rejected files with a filter; above that, use an anti join.
FEW_REFUSALS = 200

_FILE_SCHEMA = (
    "folder string, file string, size bigint, modified bigint, skipped boolean, header string, "
    "valid_header boolean, data_lines bigint, valid_rows bigint, first_undecodable_line bigint, "
    "first_long_line bigint, first_too_wide_line bigint"
)
_ROW_COLUMNS = ("file", "line_number", "arrival", *BUSINESS_COLUMNS)


class RefusedDelivery(ValueError):
    """Raised to fail the batch when a file is rejected and ``fail_on_refusal`` is set."""


def delivery_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per file and batch with its load status and first error location, if any."""
    return DeliveryLog(warehouse).rows()


def validate(
    warehouse: Warehouse,
    landing_folder: str,
    run_date: date,
    countries: Countries = DEFAULT_COUNTRIES,
    batch: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Validate and log the new and changed files in a landing folder, and stage the valid ones.

    A new ``batch`` name processes every file in the folder, including previously ingested ones.
    Reusing a batch name is a no-op, but fails if the folder now contains different files.
    """
    deliveries = landing.list_deliveries(warehouse.spark, landing_folder)
    pending_deliveries = DeliveryLog(warehouse).pending(deliveries, batch)
    stage_deliveries(warehouse, pending_deliveries, run_date, countries, batch, rules)


def stage_deliveries(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    load_date: date | Column,
    countries: Countries,
    batch: str | None = None,
    rules: Rules = DEFAULT_RULES,
    lines: DataFrame | None = None,
) -> None:
    """Log deliveries, stage their valid rows and create missing tables in one transaction.

    Streaming callers pass their micro-batch as ``lines``, which is used if it matches
    ``deliveries``.
    """
    staging = Staging(warehouse)
    delivery_log = DeliveryLog(warehouse)
    batch = batch or f"run-{delivery_log.last_number + 1}"
    lineage = {
        "load_date": F.lit(load_date),
        "source_file": F.col("file"),
        "source_row": F.col("line_number"),
    }
    allowed_countries = countries.allow_listed()
    with warehouse.transaction():
        staging.create()
        CurrentCountry(warehouse).create()
        if not deliveries:
            return
        streamed = lines is not None
        lines = lines or landing.read_lines(warehouse.spark, deliveries)
        validation = _validate_deliveries(
            lines, deliveries, rules, allowed_countries.codes, streamed
        )
        with validation as (valid_rows, file_report, codes):
            rows = cleaning.fit_to_widths(valid_rows).withColumns(lineage)
            CountryTables(warehouse).create(
                c.table for c in allowed_countries if c.code in codes
            )
            run_concurrently(
                warehouse.spark,
                lambda: staging.append(batch, rows, enforce=rules.check_widths),
                lambda: delivery_log.append(batch, file_report),
                lambda: overwrite_cleaned(warehouse, valid_rows),
            )


@dataclass(frozen=True)
class PreprocessResult:
    """The typed rows, cleaned file folder, distinct countries and per-file validation report."""

    rows: DataFrame
    cleaned_folder: str
    countries: DataFrame
    report: DataFrame


def preprocess(warehouse: Warehouse, landing_folder: str) -> PreprocessResult:
    """Clean the deliveries without staging them, overwriting the outputs of the previous call."""
    deliveries = landing.list_deliveries(warehouse.spark, landing_folder)
    lines = landing.read_lines(warehouse.spark, deliveries)
    rules = Rules(check_widths=False)
    with warehouse.transaction(), _validate_deliveries(lines, deliveries, rules) as (
        valid_rows,
        file_report,
        _,
    ):
        rows, countries, report, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(CLEANED_ROWS, valid_rows.drop("arrival")),
            lambda: warehouse.replace(
                FEED_COUNTRIES, valid_rows.select("country").distinct()
            ),
            lambda: warehouse.replace(CLEANING_REPORT, file_report),
            lambda: overwrite_cleaned(warehouse, valid_rows),
        )
    return PreprocessResult(rows, cleaned_folder(warehouse), countries, report)


class _ValidationResult(NamedTuple):
    sound_rows: DataFrame
    verdicts: DataFrame
    codes_seen: set[str]


@contextmanager
def _validate_deliveries(
    lines: DataFrame,
    deliveries: Sequence[Delivery],
    rules: Rules,
    codes: Sequence[str] = (),
    streamed: bool = False,
) -> Iterator[_ValidationResult]:
    """Yield the cleaned rows of valid files, a per-file report and the ``codes`` in those rows.

    The rows are only readable inside the ``with`` block.

    An error on even the last line rejects the whole file. Each line is therefore parsed once into a
    scratch table, one aggregation finds every file's errors, and rejected files are then excluded.
    """
    spark = lines.sparkSession
    with scratch_folder(spark) as scratch_dir:
        with open_deliveries(lines, deliveries, streamed) as (records, file_summaries):
            records = records.selectExpr(*_ROW_COLUMNS, "shape", "bad_header AS header")
            rows = materialize(screening.validate_rows(records, rules), scratch_dir)
        code_aggs = (
            F.when(F.some(F.col("valid") & (F.col("country") == code)), code)
            for code in codes
        )
        by_file = rows.groupBy("file", "header")
        file_stats = by_file.agg(
            *screening.build_error_aggregates(), F.array(*code_aggs).alias("codes")
        )
        _, stats_by_file = run_concurrently(
            spark,
            lambda: landing.require_unchanged(spark, deliveries),
            lambda: {row.file: row.asDict() for row in file_stats.collect()},
        )
        files = [
            _get_delivery_metadata(d)
            | file_summaries[d.name]
            | stats_by_file.get(d.name, {})
            for d in deliveries
        ]
        file_report = _add_validation_status(
            create_local_df(spark, files, _FILE_SCHEMA)
        )
        statuses = dict(file_report.select("file", "status").collect())
        rejected_files = [
            name
            for name, status in statuses.items()
            if status not in screening.NON_ERROR_STATUSES
        ]
        if rules.fail_on_refusal and rejected_files:
            raise RefusedDelivery(
                f"{rejected_files[0]} was refused: {statuses[rejected_files[0]]}"
            )
        loaded_stats = (
            stats
            for name, stats in stats_by_file.items()
            if statuses[name] == screening.LOADED
        )
        yield _ValidationResult(
            _exclude_files(rows.filter("valid").select(*_ROW_COLUMNS), rejected_files),
            file_report.coalesce(1),
            {
                code
                for stats in loaded_stats
                for code in stats["codes"]
                if code is not None
            },
        )


def _get_delivery_metadata(delivery: Delivery) -> dict[str, object]:
    size, modified = delivery.version
    location = {"folder": delivery.folder, "file": delivery.name}
    return dict(
        location, size=size, modified=modified, skipped=delivery.skipped, valid_rows=0
    )


def _add_validation_status(files: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("skipped"), screening.SKIPPED)
        .when(F.col("first_undecodable_line").isNotNull(), "bad_encoding")
        .otherwise(screening.status())
    )
    return (
        layout.check_headers(files)
        .withColumn("header_status", F.expr("if(valid_header, 'valid', header_status)"))
        .withColumn("status", status)
        .drop("skipped", "header", "valid_header", *layout.HEADER_LAYOUT_COLUMNS)
    )


def _exclude_files(rows: DataFrame, file_names: Sequence[str]) -> DataFrame:
    if len(file_names) <= FEW_REFUSALS:
        return rows.filter(~F.col("file").isin(*file_names))
    excluded_files = create_local_df(
        rows.sparkSession, [{"file": name} for name in file_names], "file string"
    )
    return skew_safe_join(
        rows, excluded_files, "file", "left_anti", spread_by="arrival"
    )


def stage_records(
    warehouse: Warehouse, records: DataFrame, batch: str, enforce: bool = True
) -> ValidationCounts:
    """Stage the valid rows of a feed that has already been parsed into string columns."""
    return stage_typed(warehouse, cleaning.clean_records(records), batch, enforce)


def stage_typed(
    warehouse: Warehouse, typed_rows: DataFrame, batch: str, enforce: bool = True
) -> ValidationCounts:
    """Stage typed rows idempotently per batch name, with consecutive ids in ``record_id`` order.

    If ``enforce`` is set, any missing mandatory value or column width violation fails the batch.
    """
    trimmed = (
        cleaning.fit_to_widths(typed_rows)
        if enforce
        else cleaning.trim_codes(typed_rows)
    )
    lineage = {"source_file": F.lit(None), "source_row": F.col("record_id")}
    rows = add_row_number_by_id(trimmed, "arrival", "record_id").withColumns(lineage)
    return Staging(warehouse).append_once(batch, rows, enforce)


def bulk_load(
    warehouse: Warehouse, folder: str, run_date: date, batch: str, enforce: bool = True
) -> ValidationCounts:
    """Stage cleaned files unchanged and in file name order, idempotently per batch name.

    If ``enforce`` is set, any missing mandatory value or column width violation fails the batch.
    """
    lineage = {"load_date": F.lit(run_date), "source_row": F.lit(None)}
    rows = read_cleaned(warehouse.spark, folder).withColumns(lineage)
    return Staging(warehouse).append_once(batch, rows, enforce)
