"""Warehouse maintenance: roll back a bad load and compact small files."""

from datetime import date

from pyspark.sql import functions as F

from clinifeed.operators.latest import MergePolicy
from clinifeed.plans.load import get_upsert_high_water_mark
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import materialize, scratch_folder
from clinifeed.tables.country_tables import CountryTables
from clinifeed.tables.current_country import CurrentCountry
from clinifeed.tables.delivery_log import DeliveryLog
from clinifeed.tables.staging import Staging


def retract(
    warehouse: Warehouse, load_date: date, policy: MergePolicy = MergePolicy.LAST_BATCH
) -> None:
    """Atomically roll back the rows of one load date across all tables.

    Other rows keep their ids and measures, and only folders containing rows from the load are
    rewritten. The load's files stay in the delivery report, so they are reloaded only if they
    change. This is a no-op if the load date has no rows.
    """
    staging = Staging(warehouse)
    with warehouse.transaction(), scratch_folder(warehouse.spark) as scratch_dir:
        load_rows = staging.rows().filter(F.col("load_date") == load_date)
        ids = materialize(load_rows.select("id"), scratch_dir)
        if ids.isEmpty():
            return
        CountryTables(warehouse).remove(ids)
        staging.remove_load(load_date)
        was_upsert_candidate = F.col("processed") | (
            F.col("id") <= get_upsert_high_water_mark(warehouse)
        )
        upsert_candidates = staging.rows().filter(was_upsert_candidate)
        CurrentCountry(warehouse).restore(load_date, upsert_candidates, policy)


def compact(warehouse: Warehouse) -> None:
    """Compact small files in all append tables, which also keeps the commit file small."""
    with warehouse.transaction():
        for table_cls in (Staging, DeliveryLog, CountryTables):
            table_cls(warehouse).compact()
