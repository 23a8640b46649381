"""End-to-end ETL: validate, then load. A rerun resumes an incomplete run or is a no-op."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clinifeed.countries import DEFAULT_COUNTRIES, Countries
from clinifeed.operators.latest import MergePolicy
from clinifeed.operators.screening import DEFAULT_RULES, Rules
from clinifeed.plans.load import Step, StepListener, load, log_step
from clinifeed.plans.validate import stage_records, validate
from clinifeed.sources.warehouse import Warehouse
from clinifeed.tables.country_tables import CountryTables


def run(
    spark: SparkSession,
    landing_folder: str,
    warehouse_root: str,
    run_date: date | None = None,
    *,
    countries: Countries = DEFAULT_COUNTRIES,
    policy: MergePolicy = MergePolicy.LAST_BATCH,
    batch: str | None = None,
    rules: Rules = DEFAULT_RULES,
    own_ids: bool = False,
    on_step: StepListener = log_step,
) -> Warehouse:
    """Ingest new files from a landing folder into the warehouse. The run date defaults to today.

    If ``own_ids`` is set from the first run, each country table has its own 1-based id sequence.
    """
    run_date = run_date or date.today()
    warehouse = Warehouse(spark, warehouse_root)
    if own_ids:
        CountryTables(warehouse).use_own_sequences()
    validate(warehouse, landing_folder, run_date, countries, batch, rules)
    on_step(Step.STAGED)
    load(warehouse, run_date, countries, policy, on_step)
    return warehouse


def run_records(
    records: DataFrame,
    warehouse_root: str,
    run_date: date,
    *,
    countries: Countries = DEFAULT_COUNTRIES,
    policy: MergePolicy = MergePolicy.LAST_BATCH,
    batch: str | None = None,
    enforce: bool = True,
    on_step: StepListener = log_step,
) -> Warehouse:
    """Like ``run``, but ingest one day's feed from a DataFrame of string columns.

    ``batch`` defaults to the run date, and reusing a batch name with different rows fails. If
    ``enforce`` is set, any value that exceeds its column width also fails the batch.
    """
    warehouse = Warehouse(records.sparkSession, warehouse_root)
    stage_records(warehouse, records, batch or run_date.isoformat(), enforce)
    on_step(Step.STAGED)
    load(warehouse, run_date, countries, policy, on_step)
    return warehouse
