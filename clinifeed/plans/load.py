"""The load stage: from unprocessed staging rows to the current countries and country tables."""

import logging
from collections.abc import Callable
from datetime import date
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinifeed.countries import DEFAULT_COUNTRIES, Countries
from clinifeed.operators.latest import MergePolicy
from clinifeed.session import run_concurrently
from clinifeed.sources.warehouse import Warehouse
from clinifeed.tables.country_tables import CountryTables
from clinifeed.tables.current_country import CurrentCountry
from clinifeed.tables.staging import Staging

_MERGED_THROUGH = "current_country.merged_through"

logger = logging.getLogger(__name__)


class Step(StrEnum):
    """The write steps of a run, in order. A listener that raises after a step aborts the run."""

    STAGED = "staged"
    CURRENT_COUNTRY_STORED = "current_country_stored"
    COUNTRY_ROWS_WRITTEN = "country_rows_written"


StepListener = Callable[[Step], None]


def log_step(step: Step) -> None:
    """Log a completed step. This is the default listener."""
    logger.info("finished step %s", step)


def load(
    warehouse: Warehouse,
    run_date: date,
    countries: Countries = DEFAULT_COUNTRIES,
    policy: MergePolicy = MergePolicy.LAST_BATCH,
    on_step: StepListener = log_step,
) -> None:
    """Update all tables. Errors propagate and leave the rows unprocessed for the next load."""
    upsert_current_countries(warehouse, policy, on_step)
    route_increment(warehouse, run_date, countries, on_step)


def get_upsert_high_water_mark(warehouse: Warehouse) -> int | None:
    """Return the last staging id covered by an upsert, or None if no upsert has run."""
    return warehouse.progress(_MERGED_THROUGH)


def upsert_current_countries(
    warehouse: Warehouse,
    policy: MergePolicy = MergePolicy.LAST_BATCH,
    on_step: StepListener = log_step,
) -> None:
    """Upsert unprocessed rows into the current country table, unless they are already merged."""
    staging = Staging(warehouse)
    if (
        not staging.has_unprocessed()
        or get_upsert_high_water_mark(warehouse) == staging.last_id
    ):
        return
    with warehouse.transaction():
        CurrentCountry(warehouse).upsert(staging.unprocessed(), policy)
        warehouse.record(_MERGED_THROUGH, staging.last_id)
    on_step(Step.CURRENT_COUNTRY_STORED)


def route_increment(
    warehouse: Warehouse,
    as_of: date | Column,
    countries: Countries = DEFAULT_COUNTRIES,
    on_step: StepListener = log_step,
) -> None:
    """Append the increment to the country tables and flag all of it, routed or not, at once."""
    staging = Staging(warehouse)
    if not staging.has_increment():
        return
    with warehouse.transaction():
        CountryTables(warehouse).append(staging.increment(), countries, as_of)
        on_step(Step.COUNTRY_ROWS_WRITTEN)
        staging.flag_increment()


def backfill_missed_rows(
    warehouse: Warehouse,
    as_of: date,
    countries: Countries = DEFAULT_COUNTRIES,
    policy: MergePolicy = MergePolicy.LAST_BATCH,
) -> None:
    """Upsert current countries, then route rows missed by earlier loads and mark them processed."""
    staging = Staging(warehouse)
    if not staging.has_stranded():
        return
    upsert_current_countries(warehouse, policy)
    with warehouse.transaction():
        CountryTables(warehouse).append(staging.stranded(), countries, as_of)
        staging.flag_stranded()


def load_history(
    warehouse: Warehouse, countries: Countries = DEFAULT_COUNTRIES
) -> None:
    """Backfill empty tables from all staging rows, as if a load had run on each load date."""
    staging = Staging(warehouse)
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            lambda: CurrentCountry(warehouse).rebuild(staging.rows()),
            lambda: CountryTables(warehouse).append(
                staging.rows(), countries, F.col("load_date")
            ),
        )
        staging.flag_increment()
        staging.flag_stranded()
