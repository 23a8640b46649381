"""Expose warehouse tables as Spark SQL temporary views."""

from clinifeed.sources.warehouse import Warehouse
from clinifeed.tables import staging
from clinifeed.tables.country_tables import CountryTables
from clinifeed.tables.keyed import keyed_tables

ALL_COUNTRY_ROWS = "country_rows"


def register_views(warehouse: Warehouse) -> list[str]:
    """Register a temporary view of each table's current snapshot and return the view names.

    In addition to per-country views such as ``table_india``, ``country_rows`` covers all countries.
    """
    views = {table: warehouse.read(table) for table in warehouse.tables()}
    views |= {name: table.rows() for name, table in keyed_tables(warehouse).items()}
    views[staging.TABLE] = staging.Staging(warehouse).rows()
    views[ALL_COUNTRY_ROWS] = CountryTables(warehouse).rows()
    for name, df in views.items():
        df.createOrReplaceTempView("`" + name.replace("`", "``") + "`")
    return sorted(views)
