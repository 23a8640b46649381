"""Tests for the write semantics of each warehouse table."""

from datetime import date

import pytest

from clinifeed import DEFAULT_COUNTRIES, CountryTables, CurrentCountry, MergePolicy
from clinifeed.history.upserts import CHANGE_TABLE, publish_changes
from clinifeed.operators import constraints
from clinifeed.quality import records
from clinifeed.quality.staged import deduplicate_consultations
from clinifeed.tables import country_tables
from clinifeed.tables.keyed import KeyedTable
from clinifeed.tables.latest_tables import LatestTables
from clinifeed.tables.period_store import PeriodStore
from tests.support import (
    RUN_DATE,
    to_multiset,
    make_failing_df,
    get_file_mtimes,
    make_df,
    record,
    make_feed_records_df,
    staged,
    make_staging_df,
    values,
)

NEXT_RUN_DATE = date(2025, 1, 1)


@pytest.mark.parametrize("policy", MergePolicy)
def test_upsert_is_idempotent_and_atomic(spark, warehouse, policy):
    increment_df = make_staging_df(
        spark, [staged(1, country="IND"), staged(2, country="AU")]
    )
    current_country = CurrentCountry(warehouse)
    current_country.upsert(increment_df, policy)
    current_country.upsert(increment_df, policy)
    with pytest.raises(Exception, match="made to fail"):
        current_country.upsert(
            make_failing_df(make_staging_df(spark, [staged(3, country="UK")])), policy
        )
    assert values(CurrentCountry(warehouse.reopened()).rows(), "country") == ["AU"]


def test_catch_up_skips_loaded_dates_and_continues_id_sequences(spark, warehouse):
    initial_batches = {
        RUN_DATE: make_staging_df(
            spark, [staged(7), staged(8, country="IND"), staged(9)]
        )
    }
    all_batches = initial_batches | {
        NEXT_RUN_DATE: make_staging_df(spark, [staged(20), staged(21, country="UK")])
    }
    CountryTables(warehouse).use_own_sequences()
    for batches in (initial_batches, all_batches):
        CountryTables(warehouse.reopened()).catch_up(batches, DEFAULT_COUNTRIES)
        CurrentCountry(warehouse.reopened()).catch_up(batches)
    mtimes_before = get_file_mtimes(warehouse.root)
    CountryTables(warehouse.reopened()).catch_up(all_batches, DEFAULT_COUNTRIES)
    CurrentCountry(warehouse.reopened()).catch_up(initial_batches)
    assert get_file_mtimes(warehouse.root) == mtimes_before
    australia_df = warehouse.reopened().read("table_australia")
    assert values(australia_df, "id", "staging_id", "age") == [
        (1, 7, 34),
        (2, 9, 34),
        (3, 20, 35),
    ]
    assert values(warehouse.reopened().read("table_united_kingdom"), "id") == [1]


def test_table_creation_preserves_existing_rows(spark, warehouse):
    staging_df = make_staging_df(spark, [staged(1), staged(2, country="CAN")])
    tables = CountryTables(warehouse)
    tables.append(staging_df.filter("id = 1"), DEFAULT_COUNTRIES, RUN_DATE)
    tables.create_for(staging_df, DEFAULT_COUNTRIES)
    assert tables.names() == ["table_australia", "table_canada"]
    assert values(tables.rows(), "staging_id") == [1]


def test_backfill_adds_only_new_countries_and_is_idempotent(spark, warehouse):
    history_df = make_staging_df(
        spark,
        [
            staged(1, processed=True),
            staged(2, processed=True, country="UK"),
            staged(3, country="UK"),
        ],
    )
    tables = CountryTables(warehouse)
    tables.append(
        history_df.filter("processed"), DEFAULT_COUNTRIES.allow_listed(), RUN_DATE
    )
    australia_dirs_before = warehouse.folders("table_australia")
    for _ in range(2):
        tables.backfill(history_df, DEFAULT_COUNTRIES, NEXT_RUN_DATE)
    assert values(tables.rows(), "staging_id", "measured_on") == [
        (1, RUN_DATE),
        (2, NEXT_RUN_DATE),
    ]
    assert warehouse.folders("table_australia") == australia_dirs_before


def test_backfill_can_run_after_first_load_of_new_country(spark, warehouse):
    history_df = make_staging_df(
        spark, [staged(n, processed=True, country="UK") for n in (1, 2)]
    )
    tables = CountryTables(warehouse)
    tables.append(
        history_df.filter("id = 1"), DEFAULT_COUNTRIES.allow_listed(), RUN_DATE
    )
    tables.append(history_df.filter("id = 2"), DEFAULT_COUNTRIES, RUN_DATE)
    tables.backfill(history_df, DEFAULT_COUNTRIES, NEXT_RUN_DATE)
    assert values(tables.rows(), "staging_id", "measured_on") == [
        (1, NEXT_RUN_DATE),
        (2, RUN_DATE),
    ]


def test_refresh_is_atomic_and_updates_only_measures(spark, warehouse, monkeypatch):
    tables = CountryTables(warehouse)
    tables.append(make_staging_df(spark, [staged(1)]), DEFAULT_COUNTRIES, RUN_DATE)
    row_before = tables.rows().first().asDict()
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(
            country_tables, "with_measures", lambda df, _: make_failing_df(df)
        )
        tables.refresh(NEXT_RUN_DATE)
    assert CountryTables(warehouse.reopened()).rows().first().asDict() == row_before
    tables.refresh(NEXT_RUN_DATE)
    assert tables.rows().first().asDict() == row_before | {
        "measured_on": NEXT_RUN_DATE,
        "old_age": 34,
        "age": 35,
        "old_days": 214,
        "days_since_last_consulted": 580,
    }


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    tables = CountryTables(warehouse)
    for i in range(3):
        rows = [staged(2 * i), staged(2 * i + 1, country="IND")]
        tables.append(make_staging_df(spark, rows), DEFAULT_COUNTRIES, RUN_DATE)
    before_df = tables.rows()
    tables.compact()
    assert to_multiset(tables.rows().collect()) == to_multiset(before_df.collect())
    assert (len(before_df.inputFiles()), len(tables.rows().inputFiles())) == (6, 2)
    assert len(warehouse.superseded_folders()) == 3


def test_country_change_removes_customer_from_previous_table(spark, warehouse):
    tables = LatestTables(warehouse)

    def merge_and_collect(row_id, country, year):
        row = staged(row_id, country=country, last_consulted_date=date(year, 1, 1))
        tables.merge(make_staging_df(spark, [row]), DEFAULT_COUNTRIES, RUN_DATE)
        return values(tables.rows(), "table_name", "previous_table_name")

    assert merge_and_collect(1, "AU", 2020) == [("table_australia", None)]
    assert merge_and_collect(2, "IND", 2021) == [("table_india", "table_australia")]
    assert warehouse.read("table_australia").isEmpty()
    assert merge_and_collect(3, "ZZZ", 2023) == []
    assert merge_and_collect(4, "CAN", 2022) == []


def test_date_range_query_prunes_other_year_partitions(spark, tmp_path):
    dates = [
        date(2022, 12, 31),
        date(2023, 1, 15),
        date(2023, 3, 31),
        date(2023, 4, 1),
        None,
    ]
    rows = [staged(row_id, last_consulted_date=day) for row_id, day in enumerate(dates)]
    store = PeriodStore(spark, tmp_path / "store")
    store.build(make_staging_df(spark, rows))
    [other_year_file] = tmp_path.glob("store/consulted_year=2022/*.parquet")
    # Corrupt the file so that the query fails if this partition is not pruned.
    other_year_file.write_text("no Parquet")
    assert values(store.between(date(2023, 1, 15), date(2023, 3, 31)), "id") == [1, 2]


def test_keyed_table_defers_base_rewrite_until_small_upserts_accumulate(
    spark, warehouse
):
    table = KeyedTable(warehouse, "pairs", ["key"])
    table.upsert(
        spark.range(2_000, numPartitions=1).selectExpr("id AS key", "'old' AS value")
    )
    initial_base_dirs = warehouse.folders("pairs_base")
    rewrite_flags = []
    for i in range(8):
        updates = [(0, f"a{i}"), (0, f"b{i}"), (2_000 + i, "new")]
        table.upsert(make_df(spark, updates, "key bigint, value string").coalesce(1))
        rewrite_flags.append(warehouse.folders("pairs_base") != initial_base_dirs)
        assert values(table.rows().filter("key < 2"), "value") == [
            f"a{i}",
            f"b{i}",
            "old",
        ]
    assert not rewrite_flags[0] and rewrite_flags[-1]
    assert table.rows().count() == 2_009


def test_quarantine_stores_each_record_in_exactly_one_table(spark, warehouse):
    rows = [record(1), record(2, customer_name="NULL", dob="raw")]
    records.quarantine(warehouse, make_feed_records_df(spark, rows))
    snapshot = warehouse.reopened()
    assert values(snapshot.read(records.VALID_ROWS), "record_id") == [1]
    rejected_rows = snapshot.read(records.REJECTED_ROWS).collect()
    assert [row.asDict() for row in rejected_rows] == [
        rows[1] | {"reason": "missing_name"}
    ]


def test_change_table_contains_only_inserts_and_updates(spark, warehouse):
    rows = [
        staged(n, customer_id=customer_id)
        for n, customer_id in enumerate(["same", "moved", "new"])
    ]
    existing_df = make_staging_df(spark, [rows[0], rows[1] | {"country": None}])
    publish_changes(warehouse, existing_df, make_staging_df(spark, rows))
    changes = values(warehouse.read(CHANGE_TABLE), "customer_id", "change_type")
    assert changes == [("moved", "update"), ("new", "insert")]


def test_deduplicate_consultations_is_idempotent(spark):
    rows = [
        staged(1),
        staged(2, processed=True),
        staged(3, state=None),
        staged(4, state=""),
    ]
    deduped_df = deduplicate_consultations(make_staging_df(spark, rows))
    expected = [(1, True, 2), (3, False, 1), (4, False, 1)]
    assert values(deduped_df, "id", "processed", "copies") == expected
    assert to_multiset(deduplicate_consultations(deduped_df).collect()) == to_multiset(
        deduped_df.collect()
    )


def test_counts_constraint_violations(spark):
    rows = [
        staged(1),
        staged(1, state="SIXSIX"),
        staged(1, open_date=None, is_active="A  "),
    ]
    violations_df = constraints.violations(
        make_staging_df(spark, rows), constraints.STAGING_CONSTRAINTS
    )
    assert values(
        violations_df.filter("violations > 0"), "column_name", "rule", "violations"
    ) == [
        ("id", "unique", 2),
        ("open_date", "not_null", 1),
        ("state", "width", 1),
    ]
