"""End-to-end CLI tests, from file ingestion to querying."""

import json

import pytest

from clinifeed import CountryTables, Staging
from clinifeed.catalog import get_named_jobs
from clinifeed.cli import main
from clinifeed.sources import inputs
from tests.support import write_delivery, make_data_line, values, write_tables


@pytest.fixture
def landing(tmp_path):
    write_delivery(
        tmp_path / "landing", "bad.txt", make_data_line(), header="no header"
    )
    return write_delivery(
        tmp_path / "landing", "feed.txt", make_data_line(), make_data_line(country="NZ")
    )


@pytest.fixture
def countries(tmp_path):
    entry = {"code": "NZ", "country_name": "New_Zealand", "allow_listed": True}
    return inputs.path(
        write_tables(tmp_path / "data", country_map=[entry]), "country_map"
    )


def test_run_reports_file_statuses_and_creates_queryable_tables(
    warehouse, landing, capsys
):
    main(["run", landing, warehouse.root, "--run-date", "2024-01-01"])
    assert "|bad_header|1|1|0|\n|loaded|1|2|2|" in capsys.readouterr().out.replace(
        " ", ""
    )
    main(["compact", warehouse.root])
    assert "/data/routed/" in capsys.readouterr().out
    main(["sql", warehouse.root, "SELECT customer_id, age FROM table_australia"])
    assert "|0001|34|" in capsys.readouterr().out.replace(" ", "")
    main(
        ["job", "overdue_customers", warehouse.root, "as_of=2023-06-11", "after_days=9"]
    )
    assert "|UnknownCountry|BoReed|A|2023-06-01|10|" in capsys.readouterr().out.replace(
        " ", ""
    )
    main(["job", "top_doctors_by_country", warehouse.root])
    assert "|AU|1|BoReed|1|1|" in capsys.readouterr().out.replace(" ", "")
    main(["job", "audit_current_country", warehouse.root])
    assert "|0001|same|NZ|" in capsys.readouterr().out.replace(" ", "")


def test_rerun_reports_no_new_files_and_retract_rolls_back_load(
    warehouse, landing, capsys
):
    for _ in range(2):
        main(["run", landing, warehouse.root, "--run-date", "2024-01-01", "--own-ids"])
    assert capsys.readouterr().out.endswith("No new files.\n")
    assert values(warehouse.reopened().read("table_australia"), "id") == [1]
    main(["retract", warehouse.root, "2024-01-01"])
    assert Staging(warehouse.reopened()).rows().isEmpty()


def test_stored_tables_are_backfilled_and_refreshed(warehouse, landing, countries):
    main(["run", landing, warehouse.root])
    main(["backfill", warehouse.root, "--countries", countries])
    main(["refresh", warehouse.root, "--run-date", "2030-06-01"])
    result_df = CountryTables(warehouse.reopened()).rows()
    assert values(result_df, "table_name", "age") == [
        ("table_australia", 40),
        ("table_new_zealand", 40),
    ]


def test_validate_and_load_run_separately_with_custom_country_map(
    warehouse, landing, countries
):
    main(["validate", landing, warehouse.root, "--countries", countries])
    assert values(Staging(warehouse.reopened()).rows(), "processed") == [False, False]
    main(["load", warehouse.root, "--countries", countries, "--policy", "latest_date"])
    assert values(CountryTables(warehouse.reopened()).rows(), "table_name") == [
        "table_new_zealand"
    ]


def test_watch_without_interval_processes_available_files(warehouse, landing):
    main(["watch", landing, warehouse.root])
    assert values(Staging(warehouse.reopened()).rows(), "processed") == [True, True]


def test_named_jobs_are_listed_and_run(spark, small_data, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_jobs()
    )
    main(["job", "staging_backlog", small_data, "--output", str(tmp_path / "backlog")])
    assert "pending_rows" in spark.read.parquet(str(tmp_path / "backlog")).columns
    with pytest.raises(SystemExit, match="no job named"):
        main(["job", "nothing", small_data])
    with pytest.raises(SystemExit, match="no parameter as_of"):
        main(["job", "staging_backlog", small_data, "as_of=2024-01-01"])
