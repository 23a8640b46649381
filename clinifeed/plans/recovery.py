"""Fault injection to verify that interrupted runs lose or duplicate no data on a given store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.plans.load import Step, StepListener
from clinifeed.sources.warehouse import Warehouse
from clinifeed.tables import current_country, staging
from clinifeed.tables.country_tables import CountryTables


class RunStopped(Exception):
    """Raised to deliberately interrupt a run between two writes."""


def stop_after(last_step: Step) -> StepListener:
    """Return a listener that stops the run once the given step completes."""

    def listener(step: Step) -> None:
        if step == last_step:
            raise RunStopped(step)

    return listener


def run_with_stops(run: Callable[..., object], warehouse: Warehouse) -> list[Step]:
    """Interrupt and restart a run after each write step in turn, then run it to completion.

    Returns the steps after which the run was stopped. Raises ``RuntimeError`` if the run staged
    rows but was not stopped after every step.
    """
    last_id_before = staging.Staging(warehouse.reopened()).last_id
    stops = []
    for step in Step:
        try:
            run(on_step=stop_after(step))
        except RunStopped:
            stops.append(step)
    run()
    if staging.Staging(warehouse.reopened()).last_id > last_id_before and stops != list(
        Step
    ):
        raise RuntimeError(
            f"the run was stopped only after {[step.value for step in stops]}"
        )
    return stops


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals per non-empty table to detect lost, duplicated or modified rows."""
    columns = ("table_name", "customer_id", "last_consulted_date")
    history = (
        staging.Staging(warehouse).rows().withColumn("table_name", F.lit(staging.TABLE))
    )
    current = warehouse.read(current_country.TABLE).withColumn(
        "table_name", F.lit(current_country.TABLE)
    )
    derived = current.select(*columns).union(
        CountryTables(warehouse).rows().select(*columns)
    )
    rows = history.select(*columns, "processed").unionByName(
        derived, allowMissingColumns=True
    )
    return rows.groupBy("table_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum(F.unix_date("last_consulted_date")), F.lit(0)).alias(
            "date_total"
        ),
        F.sum((~F.col("processed")).cast("int")).alias("unprocessed_rows"),
    )
