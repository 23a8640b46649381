"""Tests for load rollback and warehouse compaction."""

from datetime import date
from pathlib import Path

import pytest

from clinifeed import (
    CountryTables,
    CurrentCountry,
    Staging,
    compact,
    delivery_report,
    load,
    retract,
    run,
    run_records,
    validate,
)
from clinifeed.plans.validate import stage_records
from tests.support import (
    RUN_DATE,
    write_delivery,
    get_file_mtimes,
    make_data_line,
    record,
    make_feed_records_df,
    values,
)

DAYS = [date(2024, month, 1) for month in (1, 2, 3)]


def test_retract_is_atomic_and_allows_a_corrected_reload(spark, warehouse, monkeypatch):
    def run_daily_load(load_date, *visits):
        rows = [
            record(
                record_id, customer_id=customer_id, country=country, load_date=load_date
            )
            for record_id, (customer_id, country) in enumerate(visits)
        ]
        return run_records(make_feed_records_df(spark, rows), warehouse.root, load_date)

    run_daily_load(DAYS[0], ("moved", "AU"))
    run_daily_load(DAYS[1], ("moved", "IND"), ("only here", "AU"), ("seen later", "AU"))
    loaded = run_daily_load(DAYS[2], ("seen later", "UK"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CurrentCountry, "restore", lambda *_: 1 / 0)
        retract(loaded, DAYS[1])
    assert (
        Staging(loaded).rows().count()
        == CountryTables(loaded.reopened()).rows().count()
        == 5
    )

    uk_dirs_before = loaded.folders("table_united_kingdom")
    retract(loaded, DAYS[1])
    mtimes_before = get_file_mtimes(warehouse.root)
    retract(loaded.reopened(), DAYS[1])
    assert get_file_mtimes(warehouse.root) == mtimes_before
    assert loaded.folders("table_united_kingdom") == uk_dirs_before
    for table_cls in (Staging, CountryTables):
        assert values(table_cls(loaded).rows(), "id") == [1, 5]
    current_countries = values(CurrentCountry(loaded).rows(), "customer_id", "country")
    assert current_countries == [("moved", "AU"), ("seen later", "UK")]
    assert values(
        CountryTables(run_daily_load(DAYS[1], ("moved", "CAN"))).rows(), "id"
    ) == [1, 5, 6]


def test_compaction_shrinks_commit_file_to_near_single_load_size(
    spark, warehouse, tmp_path
):
    def get_latest_commit_size():
        return max(Path(warehouse.root, "commits").glob("*.json")).stat().st_size

    records_df = make_feed_records_df(spark, [record()])
    commit_sizes = []
    for i in range(4):
        stage_records(warehouse.reopened(), records_df, f"records {i}")
        landing_dir = write_delivery(tmp_path / "landing", f"{i}.txt", make_data_line())
        loaded = run(spark, landing_dir, warehouse.root, RUN_DATE)
        commit_sizes.append(get_latest_commit_size())
    compact(loaded)
    assert get_latest_commit_size() < 1.1 * commit_sizes[0] < commit_sizes[-1]

    stage_records(loaded, records_df, "records 0")
    for file_name in ("pending.txt", "pending too.txt"):
        validate(
            loaded, write_delivery(landing_dir, file_name, make_data_line()), RUN_DATE
        )
    compact(loaded)
    assert Staging(loaded).increment().count() == 2
    load(loaded, RUN_DATE)
    assert values(CountryTables(loaded).rows(), "id") == values(
        Staging(loaded).rows(), "id"
    )
    assert (Staging(loaded).rows().count(), delivery_report(loaded).count()) == (10, 6)
