"""End-to-end pipeline and load stage tests: stored output and state after a failure."""

from datetime import date
from functools import partial

import pytest

from clinifeed import (
    CountryTables,
    CurrentCountry,
    MergePolicy,
    Staging,
    load,
    register_views,
    run,
    run_records,
)
from clinifeed.plans.load import Step, backfill_missed_rows
from clinifeed.plans.queries import preview_routing
from clinifeed.plans.recovery import RunStopped, run_with_stops, stop_after
from clinifeed.plans.validate import stage_records
from clinifeed.sources import inputs
from tests.support import (
    RUN_DATE,
    write_delivery,
    get_file_mtimes,
    make_data_line,
    record,
    make_feed_records_df,
    staged,
    values,
    write_tables,
)

NEXT_RUN_DATE = date(2024, 2, 1)


def adopt(warehouse, data_dir, rows):
    Staging(warehouse).adopt(
        inputs.path(write_tables(data_dir, staging_rows=rows), "staging_rows")
    )


def test_run_populates_staging_current_country_and_country_tables(
    spark, warehouse, tmp_path
):
    visits = [
        ("moved", "PHL", "20190713"),
        ("moved", "IND", "20231231"),
        ("moved", " AU", "20231231"),
        ("moved", "", "20240101"),
        ("unmapped", "ZZZ", "20230101"),
        ("undated", "DEU", "some day"),
    ]
    lines = (
        make_data_line(customer_id=c, country=code, last_consulted_date=day)
        for c, code, day in visits
    )
    landing_dir = write_delivery(tmp_path / "landing", "feed.txt", *lines)
    register_views(run(spark, landing_dir, warehouse.root, RUN_DATE))
    assert values(spark.table("staging"), "processed") == [True] * 6
    assert values(spark.table("current_country"), "customer_id", "country") == [
        ("moved", " AU"),
        ("unmapped", "ZZZ"),
    ]
    assert values(spark.table("country_rows"), "table_name", "customer_id") == [
        ("table_australia", "moved"),
        ("table_germany", "undated"),
        ("table_india", "moved"),
        ("table_philippines", "moved"),
    ]
    assert values(spark.table("table_india"), "age", "days_since_last_consulted") == [
        (34, 1)
    ]
    assert values(spark.table("table_germany"), "days_since_last_consulted") == [None]


@pytest.mark.parametrize(
    ("policy", "country"),
    [(MergePolicy.LAST_BATCH, "IND"), (MergePolicy.LATEST_DATE, "CAN")],
)
def test_late_arriving_row_follows_merge_policy(spark, warehouse, policy, country):
    recent_row = record(country="CAN", last_consulted_date="20230601")
    late_row = record(country="IND", last_consulted_date="20200601")
    for run_date, row in ((RUN_DATE, recent_row), (NEXT_RUN_DATE, late_row)):
        run_records(
            make_feed_records_df(spark, [row]), warehouse.root, run_date, policy=policy
        )
    assert values(CurrentCountry(warehouse.reopened()).rows(), "country") == [country]


def test_pending_batches_load_as_one_increment(spark, warehouse):
    late_row = record(country="IND", last_consulted_date="20200601")
    stage_records(
        warehouse, make_feed_records_df(spark, [record(country="CAN")]), "first"
    )
    stage_records(warehouse, make_feed_records_df(spark, [late_row]), "second")
    load(warehouse, RUN_DATE)
    assert values(CurrentCountry(warehouse).rows(), "country") == ["CAN"]
    assert values(CountryTables(warehouse).rows(), "staging_id") == [1, 2]


@pytest.mark.parametrize("step", Step)
def test_interrupted_run_commits_no_country_rows_and_completes_on_restart(
    spark, warehouse, step
):
    records_df = make_feed_records_df(
        spark, [record(1), record(2), record(3, country=None)]
    )
    with pytest.raises(RunStopped):
        run_records(records_df, warehouse.root, RUN_DATE, on_step=stop_after(step))
    after_stop = warehouse.reopened()
    assert CountryTables(after_stop).rows().isEmpty()
    assert values(Staging(after_stop).rows(), "processed") == [False] * 3

    after_restart = run_records(records_df, warehouse.root, RUN_DATE).reopened()
    assert values(CountryTables(after_restart).rows(), "staging_id") == [1, 2]
    assert values(Staging(after_restart).rows(), "processed") == [True] * 3
    assert CurrentCountry(after_restart).rows().count() == 1


def test_run_with_stops_raises_if_a_stop_is_missed(spark, warehouse):
    start_run = partial(
        run_records, make_feed_records_df(spark, [record()]), warehouse.root
    )
    assert run_with_stops(partial(start_run, RUN_DATE), warehouse) == list(Step)
    with pytest.raises(RuntimeError, match="stopped only after"):
        run_with_stops(lambda **_: start_run(NEXT_RUN_DATE), warehouse)


def test_preview_routing_returns_pending_warehouse_rows(spark, warehouse):
    loaded = run_records(
        make_feed_records_df(spark, [record()]), warehouse.root, RUN_DATE
    )
    stage_records(
        loaded, make_feed_records_df(spark, [record(country="IND")]), "pending"
    )
    preview_df = preview_routing(spark, warehouse.root)
    assert values(preview_df, "id", "table_name") == [(2, "table_india")]


def test_rerun_and_empty_increment_write_nothing(spark, warehouse):
    records_df = make_feed_records_df(spark, [record()])
    run_records(records_df, warehouse.root, RUN_DATE)
    mtimes_before = get_file_mtimes(warehouse.root)
    run_records(records_df, warehouse.root, RUN_DATE)
    load(warehouse.reopened(), NEXT_RUN_DATE)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_load_does_not_scan_processed_batches(spark, warehouse):
    loaded = run_records(
        make_feed_records_df(spark, [record()]), warehouse.root, RUN_DATE
    )
    processed_files = set(Staging(loaded).rows().inputFiles())
    stage_records(loaded, make_feed_records_df(spark, [record()]), "next")
    assert values(Staging(loaded).unprocessed(), "id") == [2]
    assert processed_files.isdisjoint(Staging(loaded).unprocessed().inputFiles())


def test_missed_row_updates_current_country_but_is_routed_only_by_backfill(
    warehouse, tmp_path
):
    rows = [staged(1, customer_id="missed"), staged(2, processed=True), staged(3)]
    adopt(warehouse, tmp_path / "history", rows)
    load(warehouse, RUN_DATE)
    assert values(CurrentCountry(warehouse).rows(), "customer_id") == ["0001", "missed"]
    assert values(CountryTables(warehouse).rows(), "staging_id") == [3]
    assert values(Staging(warehouse).unprocessed(), "id") == [1]

    for _ in range(2):
        backfill_missed_rows(warehouse.reopened(), RUN_DATE)
    assert values(CountryTables(warehouse.reopened()).rows(), "staging_id") == [1, 3]
    assert values(Staging(warehouse.reopened()).rows(), "processed") == [True] * 3
