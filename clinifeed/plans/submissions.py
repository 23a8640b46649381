"""Submit batches to staging unfiltered, and retry rejected batches without their invalid rows."""

import logging
from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame

from clinifeed.operators.cleaning import is_valid
from clinifeed.operators.constraints import ConstraintViolation, ValidationCounts
from clinifeed.plans.validate import bulk_load, stage_typed
from clinifeed.sources.cleaned_files import cleaned_folder, overwrite_cleaned
from clinifeed.sources.warehouse import Warehouse
from clinifeed.tables.staging import Staging

ATTEMPT_SCHEMA = (
    "write_path string, load_date date, attempt int, submitted_rows bigint, null_rows bigint, "
    "wide_rows bigint, accepted boolean, stored_rows bigint"
)

logger = logging.getLogger(__name__)


def _submit_as_records(
    warehouse: Warehouse, typed: DataFrame, day: date
) -> ValidationCounts:
    return stage_typed(warehouse, typed, day.isoformat())


def _submit_as_files(
    warehouse: Warehouse, typed: DataFrame, day: date
) -> ValidationCounts:
    overwrite_cleaned(warehouse, typed)
    return bulk_load(warehouse, cleaned_folder(warehouse), day, day.isoformat())


WRITE_PATHS = {"records": _submit_as_records, "bulk": _submit_as_files}


def submit_batches(
    warehouse: Warehouse, batches: Mapping[date, DataFrame], write_path: str
) -> Iterator[dict]:
    """Submit typed daily batches in date order and yield a summary of each attempt.

    A rejected batch does not block later batches.
    """
    for day, typed in sorted(batches.items()):
        for attempt, rows in enumerate((typed, typed.filter(is_valid())), 1):
            try:
                counts, accepted = WRITE_PATHS[write_path](warehouse, rows, day), True
            except ConstraintViolation as violation:
                logger.error("%s", violation)
                counts, accepted = violation.tally, False
            yield {
                "write_path": write_path,
                "load_date": day,
                "attempt": attempt,
                "submitted_rows": counts.rows,
                "null_rows": counts.null_rows,
                "wide_rows": counts.wide_rows,
                "accepted": accepted,
                "stored_rows": Staging(warehouse.reopened()).rows().count(),
            }
            if accepted:
                break
