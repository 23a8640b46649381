"""Streaming tests: table updates per micro-batch and exactly-once processing across restarts."""

import os
import shutil
import time
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clinifeed import (
    DEFAULT_COUNTRIES,
    CountryTables,
    Staging,
    Warehouse,
    register_views,
)
from clinifeed.sources import inputs
from clinifeed.streaming import jobs
from clinifeed.streaming.sink import CheckpointMismatch, WarehouseSink
from tests.support import (
    make_arrow_table,
    write_delivery,
    make_data_line,
    record,
    staged,
    make_staging_df,
    values,
)


class StreamHarness:
    """Runs a streaming job one micro-batch at a time, restarting the query for each batch."""

    def __init__(self, warehouse, table, job):
        self._warehouse = warehouse
        self._table = table
        self._job = job
        self._inbox = Path(warehouse.root).with_name("inbox")
        self._inbox.mkdir()

    def send(self, *rows):
        file_name = f"{len(list(self._inbox.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self._table, rows), self._inbox / file_name)
        return self.resume()

    def resume(self):
        reader = self._warehouse.spark.readStream.schema(inputs.SCHEMAS[self._table])
        sink = WarehouseSink(self._warehouse.root)
        self._job(reader.parquet(str(self._inbox)), sink).awaitTermination()
        return self._warehouse.reopened()


def seen(row_id, consulted_date, **overrides):
    return staged(
        row_id, last_consulted_date=date.fromisoformat(consulted_date), **overrides
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize("stream", ["country tables", "weekly counts", "repeats"])
def test_replayed_batch_is_applied_exactly_once(
    warehouse, monkeypatch, stream, published
):
    table, make_row, job, get_total = {
        "country tables": (
            "staging_rows",
            staged,
            partial(jobs.route_staged, countries=DEFAULT_COUNTRIES),
            lambda snapshot: CountryTables(snapshot).rows().count(),
        ),
        "weekly counts": (
            "staging_rows",
            staged,
            partial(jobs.count_weekly, countries=DEFAULT_COUNTRIES),
            lambda snapshot: jobs.get_weekly_counts_table(snapshot)
            .rows()
            .first()
            .consultations,
        ),
        "repeats": (
            "feed_records",
            record,
            jobs.drop_repeats,
            lambda snapshot: snapshot.read(jobs.CONSULTATIONS_TABLE).count(),
        ),
    }[stream]
    harness = StreamHarness(warehouse, table, job)
    original_publish = Warehouse._publish

    def fail_on_publish(self):
        if published:
            original_publish(self)
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(Warehouse, "_publish", fail_on_publish)
        harness.send(make_row(1, customer_id="1"), make_row(2, customer_id="2"))
    assert get_total(harness.resume()) == 2
    assert get_total(harness.send(make_row(3, customer_id="3"))) == 3


def test_file_batch_is_scanned_only_twice(spark, warehouse, tmp_path):
    landing_dir = write_delivery(
        tmp_path / "landing", "feed.txt", *[make_data_line()] * 9
    )
    query = jobs.watch_landing(spark, landing_dir, WarehouseSink(warehouse.root))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 10
    assert Staging(warehouse.reopened()).rows().count() == 9


def copy_without_checkpoints(warehouse):
    copy_root = f"{warehouse.root}-copy"
    shutil.copytree(
        warehouse.root, copy_root, ignore=shutil.ignore_patterns("checkpoints")
    )
    return Warehouse(warehouse.spark, copy_root)


def test_running_landing_stream_detects_overwritten_file(spark, warehouse, tmp_path):
    def wait_for_rows(min_count):
        deadline = time.monotonic() + 120
        while Staging(warehouse.reopened()).rows().count() < min_count:
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    landing_dir = write_delivery(tmp_path / "landing", "feed.txt", make_data_line())
    query = jobs.watch_landing(
        spark, landing_dir, WarehouseSink(warehouse.root, "1 second")
    )
    try:
        wait_for_rows(1)
        write_delivery(tmp_path, "upload.txt", make_data_line(), make_data_line())
        os.replace(tmp_path / "upload.txt", f"{landing_dir}/feed.txt")
        wait_for_rows(3)
    finally:
        query.stop()


def test_row_stream_raises_after_checkpoint_loss(warehouse):
    harness = StreamHarness(
        warehouse,
        "staging_rows",
        partial(jobs.route_staged, countries=DEFAULT_COUNTRIES),
    )
    harness.send(staged(1))
    harness._warehouse = copy_without_checkpoints(warehouse)
    with pytest.raises(Exception, match=CheckpointMismatch.__name__):
        harness.send(staged(2))


def test_older_consultation_does_not_overwrite_newer(spark, warehouse):
    harness = StreamHarness(warehouse, "feed_records", jobs.track_latest_country)
    for row, expected_country in [
        (record(5, country="AU"), "AU"),
        (record(6, country="UK", last_consulted_date="20200101"), "AU"),
        (record(7, country="IND "), "IND"),
    ]:
        register_views(harness.send(row))
        assert values(spark.table("latest_country"), "country") == [expected_country]


def test_deduplicates_consultations_within_and_across_batches(warehouse):
    harness = StreamHarness(warehouse, "feed_records", jobs.drop_repeats)
    snapshot = harness.send(record(1, state=None), record(2, state="NA"))
    assert values(snapshot.read(jobs.CONSULTATIONS_TABLE), "state") == [None]
    snapshot = harness.send(record(3, state=""), record(4, state=" "))
    assert values(snapshot.read(jobs.CONSULTATIONS_TABLE), "state") == [None, " "]


def test_alerts_only_on_later_consultation_in_another_country(spark, warehouse):
    job = partial(
        jobs.alert_on_new_country,
        stored=make_staging_df(spark, [seen(1, "2023-01-01")]),
    )
    snapshot = StreamHarness(warehouse, "feed_records", job).send(
        record(1, country="AU\t"),
        record(2, country="au"),
        record(3, country="UK", last_consulted_date="20230101"),
        record(4, country=" "),
        record(5, country="UK", customer_id="unknown"),
    )
    assert values(snapshot.read(jobs.ALERTS_TABLE), "record_id") == [2]


def test_late_arriving_row_merges_two_episodes(warehouse):
    def collect_episodes(snapshot):
        episodes_df = jobs.care_episodes(snapshot).rows()
        rows = values(episodes_df, "first_date", "last_date", "consultations")
        return [
            (str(first_date), str(last_date), count)
            for first_date, last_date, count in rows
        ]

    harness = StreamHarness(warehouse, "staging_rows", jobs.track_episodes)
    before_merge = harness.send(
        seen(1, "2023-01-01"), seen(2, "2023-03-02"), seen(3, "2023-04-02")
    )
    assert len(collect_episodes(before_merge)) == 3
    assert collect_episodes(
        harness.send(seen(4, "2023-01-31"), seen(5, "2023-01-31"))
    ) == [
        ("2023-01-01", "2023-03-02", 4),
        ("2023-04-02", "2023-04-02", 1),
    ]
