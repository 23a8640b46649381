"""Country tables with one row per customer, routed by the country of their latest consultation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.countries import Countries
from clinifeed.operators.joins import split_by_keys
from clinifeed.operators.latest import RECENCY_ORDER_COLUMNS, get_latest_per_customer
from clinifeed.operators.routing import country_code, with_measures
from clinifeed.schema import BUSINESS_COLUMNS, TYPED_SCHEMA, to_ddl
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import materialize, scratch_folder

UNROUTED_CUSTOMERS_TABLE = "unplaced_customers"
SCHEMA = (
    f"staging_id bigint, {to_ddl(TYPED_SCHEMA)}, age int, days_since_last_consulted int, "
    "table_name string, previous_table_name string"
)

_TABLES_PROPERTY = "latest_tables.tables"
_PASSTHROUGH_COLUMNS = [
    name
    for name in BUSINESS_COLUMNS
    if name not in (*RECENCY_ORDER_COLUMNS, "customer_id")
]


class LatestTables:
    """These tables take the names of the ordinary country tables, so give them their own warehouse.

    A customer whose latest country is not configured waits in ``unplaced_customers``. Without that
    row, a late and older consultation would wrongly put them back into a country.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def rows(self) -> DataFrame:
        """Return routed customers. ``previous_table_name`` is their table before the last merge."""
        return self._read(
            [table for table in self._tables() if table != UNROUTED_CUSTOMERS_TABLE]
        )

    def merge(self, staged_df: DataFrame, countries: Countries, as_of: date) -> None:
        """Merge staging rows and reroute customers whose latest consultation has changed."""
        unmanaged_tables = set(self._warehouse.tables()) - set(self._tables())
        if conflicts := unmanaged_tables & {country.table for country in countries}:
            raise ValueError(
                f"the warehouse holds other tables named {sorted(conflicts)}"
            )
        with self._warehouse.transaction(), scratch_folder(
            self._warehouse.spark
        ) as scratch_dir:
            merged_df = _assign_target_table(
                self._merged(staged_df, scratch_dir), countries, as_of
            )
            for table in self._tables():
                self._warehouse.clear(table)
            written_tables = self._warehouse.append_each(merged_df, "table_name")
            self._warehouse.record(
                _TABLES_PROPERTY, sorted({*self._tables(), *written_tables})
            )

    def _merged(self, staged_df: DataFrame, scratch_dir: str) -> DataFrame:
        """Return merged rows. Unmatched rows are not shuffled if incoming keys can be broadcast."""
        previous_table = F.nullif("table_name", F.lit(UNROUTED_CUSTOMERS_TABLE)).alias(
            "previous_table_name"
        )
        stored_df = self._read(self._tables()).withColumnRenamed("staging_id", "id")
        existing_df = stored_df.select("id", *BUSINESS_COLUMNS, previous_table)
        updates_df = materialize(
            get_latest_per_customer(staged_df, _PASSTHROUGH_COLUMNS), scratch_dir
        )
        if (
            splits := split_by_keys(existing_df, updates_df.select("customer_id"))
        ) is None:
            return _merge_latest_records(existing_df, updates_df)
        matched_df, unmatched_df = splits
        return unmatched_df.unionByName(
            materialize(_merge_latest_records(matched_df, updates_df), scratch_dir)
        )

    def _tables(self) -> list[str]:
        return self._warehouse.progress(_TABLES_PROPERTY, [])

    def _read(self, tables: list[str]) -> DataFrame:
        folders = [
            folder for table in tables for folder in self._warehouse.folders(table)
        ]
        return self._warehouse.read_folders(folders, SCHEMA)


def _merge_latest_records(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    latest_df = (
        existing_df.unionByName(updates_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max(F.struct(*RECENCY_ORDER_COLUMNS, *_PASSTHROUGH_COLUMNS)).alias(
                "latest"
            ),
            F.max("previous_table_name").alias("previous_table_name"),
        )
    )
    return latest_df.select("customer_id", "latest.*", "previous_table_name")


def _assign_target_table(
    latest_df: DataFrame, countries: Countries, as_of: date
) -> DataFrame:
    target_table = F.coalesce(
        countries.table_of(country_code(countries)), F.lit(UNROUTED_CUSTOMERS_TABLE)
    )
    return with_measures(latest_df, as_of).select(
        F.col("id").alias("staging_id"),
        *BUSINESS_COLUMNS,
        "age",
        "days_since_last_consulted",
        target_table.alias("table_name"),
        "previous_table_name",
    )
