"""One append-only table of consultations per country."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.countries import Countries
from clinifeed.functions.lookups import lookup_value
from clinifeed.operators.numbering import add_row_number_by_id
from clinifeed.operators.routing import route, with_measures
from clinifeed.schema import BUSINESS_COLUMNS, TYPED_SCHEMA, to_ddl
from clinifeed.sources.warehouse import Warehouse

MEASURE_COLUMNS = ("age", "days_since_last_consulted")
SCHEMA = (
    f"id bigint, {to_ddl(TYPED_SCHEMA)}, age int, days_since_last_consulted int, measured_on date, "
    "old_age int, old_days int, staging_id bigint, table_name string"
)

_NAMES_PROPERTY = "country_tables.names"
_DAYS_PROPERTY = "country_tables.days"
_LAST_IDS_PROPERTY = "country_tables.last_ids"
_COMPLETE_CODES_PROPERTY = "country_tables.complete_codes"


class CountryTables:
    """Manage the per-country consultation tables.

    ``id`` defaults to the staging id, so routing needs no shuffle; see ``use_own_sequences``.
    Measures are a snapshot as of ``measured_on``. ``old_age`` and ``old_days`` are null until a
    refresh populates them with the previous values.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def names(self) -> list[str]:
        return self._warehouse.progress(_NAMES_PROPERTY, [])

    def rows(self) -> DataFrame:
        """The rows of all country tables. For one alone, use ``Warehouse.read``."""
        return self._read(self.names())

    def use_own_sequences(self) -> None:
        """Enable gapless per-table ids starting at 1, at the cost of one shuffle per load.

        The setting is persisted with the tables and must be enabled before any rows are written.
        """
        if self._warehouse.progress(_LAST_IDS_PROPERTY) is None:
            if any(self._warehouse.folders(table) for table in self.names()):
                raise ValueError("the country tables hold rows already")
            self._warehouse.record(_LAST_IDS_PROPERTY, {})

    def create(self, tables: Iterable[str]) -> None:
        """Create the given tables if they do not exist."""
        names = sorted({*self.names(), *tables})
        with self._warehouse.transaction():
            for table in names:
                self._warehouse.create(table, SCHEMA)
            self._warehouse.record(_NAMES_PROPERTY, names)

    def create_for(self, df: DataFrame, countries: Countries) -> None:
        """Create a table for each allow-listed country whose exact code appears in ``df``."""
        existing = self.names()
        missing_tables = {
            c.code: c.table for c in countries.allow_listed() if c.table not in existing
        }
        if missing_tables:
            codes_df = (
                df.filter(F.col("country").isin(*missing_tables))
                .select("country")
                .distinct()
            )
            self.create(missing_tables[row.country] for row in codes_df.collect())

    def append(
        self, staged: DataFrame, countries: Countries, as_of: date | Column
    ) -> None:
        """Route staging rows to their country tables, creating each table on first write."""
        complete_codes = self._warehouse.progress(
            _COMPLETE_CODES_PROPERTY, countries.codes
        )
        with self._warehouse.transaction():
            self._route(staged, countries, as_of)
            self._warehouse.record(
                _COMPLETE_CODES_PROPERTY, sorted({*complete_codes} & {*countries.codes})
            )

    def catch_up(self, batches: Mapping[date, DataFrame], countries: Countries) -> None:
        """Append daily batches in date order, each as of its own date, skipping processed days."""
        for day in sorted(batches):
            self._warehouse.once(
                _DAYS_PROPERTY,
                day.isoformat(),
                self.append,
                batches[day],
                countries,
                day,
            )

    def backfill(
        self, history_df: DataFrame, countries: Countries, as_of: date
    ) -> Countries:
        """Backfill processed history for countries omitted from any load; return those countries.

        Rows already routed since a country was added are excluded by an anti join on staging id.
        """
        complete_codes = self._warehouse.progress(_COMPLETE_CODES_PROPERTY, [])
        added_countries = Countries(
            country for country in countries if country.code not in complete_codes
        )
        if added_countries.codes:
            routed_ids_df = self._read(
                {country.table for country in added_countries}
            ).selectExpr("staging_id AS id")
            missing_df = history_df.filter("processed").join(
                routed_ids_df, "id", "left_anti"
            )
            with self._warehouse.transaction():
                self._route(missing_df, added_countries, as_of)
                self._warehouse.record(
                    _COMPLETE_CODES_PROPERTY,
                    sorted([*complete_codes, *added_countries.codes]),
                )
        return added_countries

    def refresh(self, as_of: date) -> None:
        """Recompute the measures as of the given date, updating all tables atomically."""
        previous_measures = {
            "old_age": F.col("age"),
            "old_days": F.col("days_since_last_consulted"),
        }
        self._rewrite(with_measures(self.rows().withColumns(previous_measures), as_of))

    def compact(self) -> None:
        """Compact small files from repeated loads, rebalancing large tables across tasks."""
        small_folders = self._warehouse.small_folders(self._folders(self.names()))
        df = self._warehouse.read_folders(small_folders, SCHEMA)
        self._rewrite(df.hint("rebalance", "table_name"), set(small_folders))

    def remove(self, ids: DataFrame) -> None:
        """Delete rows with the given staging ids, rewriting only the affected folders."""
        delete_ids_df = ids.toDF("staging_id")
        in_range = F.col("staging_id").between(
            *ids.agg(F.min("id"), F.max("id")).first()
        )
        affected_folders = self._warehouse.folders_with(
            self._folders(self.names()),
            SCHEMA,
            lambda df: df.filter(in_range).join(
                delete_ids_df, "staging_id", "left_semi"
            ),
        )
        affected_df = self._warehouse.read_folders(affected_folders, SCHEMA)
        self._rewrite(
            affected_df.join(delete_ids_df, "staging_id", "left_anti"),
            set(affected_folders),
        )

    def _folders(self, tables: Iterable[str]) -> list[str]:
        return [folder for table in tables for folder in self._warehouse.folders(table)]

    def _read(self, tables: Iterable[str]) -> DataFrame:
        return self._warehouse.read_folders(self._folders(tables), SCHEMA)

    def _route(
        self, staged: DataFrame, countries: Countries, as_of: date | Column
    ) -> None:
        null_old_measures = dict.fromkeys(
            ("old_age", "old_days"), F.lit(None).cast("int")
        )
        routed_df = route(staged, countries, as_of).withColumns(null_old_measures)
        if (last_ids := self._warehouse.progress(_LAST_IDS_PROPERTY)) is None:
            self._store(routed_df.withColumn("id", F.col("staging_id")))
        else:
            self._store_numbered(routed_df, last_ids)

    def _rewrite(self, df: DataFrame, only: set[str] | None = None) -> None:
        with self._warehouse.transaction():
            for table in self.names():
                self._warehouse.clear(table, only)
            self._store(df)

    def _store(self, df: DataFrame) -> list[str]:
        lineage_columns = (
            "measured_on",
            "old_age",
            "old_days",
            "staging_id",
            "table_name",
        )
        columns = ("id", *BUSINESS_COLUMNS, *MEASURE_COLUMNS, *lineage_columns)
        tables = self._warehouse.append_each(df.select(*columns), "table_name")
        self.create(tables)
        return tables

    def _store_numbered(self, df: DataFrame, last_ids: dict[str, int]) -> None:
        numbered_df = add_row_number_by_id(df, "id", "staging_id", ["table_name"])
        offset_id = F.col("id") + F.zeroifnull(
            lookup_value(last_ids, "table_name", "bigint")
        )
        tables = self._store(numbered_df.withColumn("id", offset_id))
        latest_folders = [self._warehouse.folders(table)[-1] for table in tables]
        max_ids_df = (
            self._warehouse.read_folders(latest_folders, SCHEMA)
            .groupBy("table_name")
            .max("id")
        )
        self._warehouse.record(
            _LAST_IDS_PROPERTY, last_ids | dict(max_ids_df.collect())
        )
