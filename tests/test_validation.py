"""Tests for the validation stage using synthetic delivery files, some deliberately malformed."""

import gzip
import re
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from clinifeed import (
    BatchConflict,
    CountryTables,
    CurrentCountry,
    RefusedDelivery,
    Rules,
    Staging,
    delivery_report,
    preprocess,
    validate,
)
from clinifeed.catalog import expand_sql
from clinifeed.plans.queries import validate_and_stage
from clinifeed.plans.validate import bulk_load
from clinifeed.schema import FEED_HEADER
from clinifeed.session import overridden
from clinifeed.sources import landing, outline
from tests.support import (
    HEADER,
    RUN_DATE,
    assert_matches_sql,
    write_delivery,
    run_reference_sql,
    get_file_mtimes,
    make_data_line,
    parametrize_data_dirs,
    get_physical_plan,
    values,
)

SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": 2_000}


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "landing + 100%")


def read_cleaned_lines(cleaned_folder):
    files = Path(cleaned_folder).glob("*.csv")
    return {line for file in files for line in file.read_text().splitlines()}


@pytest.mark.parametrize("few", [0, 10], ids=["joined", "filtered"])
def test_rejects_invalid_files_without_blocking_valid_files(
    warehouse, folder, monkeypatch, few
):
    monkeypatch.setattr("clinifeed.plans.validate.FEW_REFUSALS", few)
    write_delivery(
        folder,
        "north/sound + ü.txt",
        make_data_line(),
        make_data_line(customer_id=""),
        "|T|2",
    )
    write_delivery(folder, "header only.txt")
    write_delivery(folder, "blank.txt", header="")
    write_delivery(
        folder,
        "misnamed.txt",
        make_data_line(),
        header=HEADER.replace("Dr_Name", "Doctor"),
    )
    write_delivery(folder, "long.txt", make_data_line(), "", make_data_line() + "|")
    write_delivery(folder, "wide.txt", make_data_line(), make_data_line(state="SIXSIX"))
    write_delivery(
        folder,
        "wide but dropped.txt",
        make_data_line(),
        make_data_line(state="SIXSIX", open_date=""),
    )
    validate(warehouse, folder, RUN_DATE)
    error_columns = ("found_name", "first_long_line", "first_too_wide_line")
    assert values(
        delivery_report(warehouse.reopened()), "file", "status", *error_columns
    ) == [
        ("blank.txt", "empty", None, None, None),
        ("header only.txt", "loaded", None, None, None),
        ("long.txt", "long_line", None, 4, None),
        ("misnamed.txt", "bad_header", "Doctor", None, None),
        ("north/sound + ü.txt", "loaded", None, None, None),
        ("wide but dropped.txt", "loaded", None, None, None),
        ("wide.txt", "too_wide", None, None, 3),
    ]
    assert values(
        Staging(warehouse).rows(), "source_file", "source_row", "processed"
    ) == [
        ("north/sound + ü.txt", 2, False),
        ("wide but dropped.txt", 2, False),
    ]


def test_supports_mixed_envelopes_line_endings_and_compression(warehouse, folder):
    write_delivery(
        folder,
        "bare.txt",
        make_data_line().removeprefix("|D|"),
        header="|".join(FEED_HEADER),
    )
    write_delivery(
        folder, "windows.txt", make_data_line(), header="\ufeff" + HEADER, end="\r\n"
    )
    write_delivery(folder, "delivery=large/part-9", "")
    write_delivery(folder, "delivery=large/part-10", make_data_line(), header=None)
    write_delivery(folder, ".uploading.txt", make_data_line())
    Path(folder, "packed.txt.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_data_line()}".encode())
    )
    validate(warehouse, folder, RUN_DATE)
    staged_df = Staging(warehouse).rows()
    expected_files = ["bare.txt", "delivery=large", "packed.txt.gz", "windows.txt"]
    assert values(staged_df, "source_file") == expected_files
    actual = values(staged_df, "customer_id", "vaccination_id", "dob", "is_active")
    assert set(actual) == {("0001", "007", date(1990, 1, 2), "A")}


def test_accepts_single_file_as_input_path(warehouse, folder):
    write_delivery(folder, "feed.txt", make_data_line())
    validate(warehouse, f"{folder}/feed.txt", RUN_DATE)
    assert values(Staging(warehouse).rows(), "source_file") == ["feed.txt"]


@pytest.mark.parametrize("broadcast", [0, 1_000])
def test_preserves_line_order_across_splits(spark, folder, monkeypatch, broadcast):
    monkeypatch.setattr(outline, "MAX_BROADCAST_CHUNKS", broadcast)
    row_counts = {"a": 3, "b": 300, "c": 1, "d": 40, "e": 2}
    for name, count in row_counts.items():
        write_delivery(
            folder,
            name,
            *(make_data_line(customer_id=str(n + 2)) for n in range(count)),
        )
    deliveries = landing.list_deliveries(spark, folder)
    lines_df = landing.read_lines(spark, deliveries)
    with overridden(spark, SMALL_SPLIT_SETTINGS), outline.open_deliveries(
        lines_df, deliveries
    ) as opened:
        actual = values(opened.records, "arrival", "file", "line_number", "customer_id")
    expected = [
        (name, n + 2, str(n + 2))
        for name, count in row_counts.items()
        for n in range(count)
    ]
    assert [row[1:] for row in actual] == expected
    assert len({row[0] for row in actual}) == len(expected)


def test_large_file_partitions_respect_max_task_bytes(spark, folder, monkeypatch):
    monkeypatch.setattr(landing, "MAX_TASK_BYTES", 20 * len(make_data_line()))
    deliveries = landing.list_deliveries(
        spark, write_delivery(folder, "feed.txt", *[make_data_line()] * 200)
    )
    with outline.open_deliveries(
        landing.read_lines(spark, deliveries), deliveries
    ) as opened:
        partition_ids = values(
            opened.records.selectExpr("spark_partition_id() AS task"), "task"
        )
    assert (
        len(partition_ids) == 200 and max(map(partition_ids.count, partition_ids)) <= 20
    )


def test_many_small_files_use_binary_reader_and_are_staged_in_order(
    warehouse, folder, monkeypatch
):
    monkeypatch.setattr(landing, "MAX_WHOLE_BYTES", 2_000)
    row_counts = {f"{n:02d}.txt": 100 if n == 7 else n % 3 for n in range(40)}
    for name, count in row_counts.items():
        write_delivery(folder, name, *[make_data_line()] * count)
    Path(folder, "latin.txt").write_bytes(
        f"{HEADER}\n\n{make_data_line(state='é')}".encode("latin-1")
    )
    lines_df = landing.read_lines(
        warehouse.spark, landing.list_deliveries(warehouse.spark, folder)
    )
    assert re.findall(r"\) Scan (\w+)", get_physical_plan(lines_df)) == [
        "text",
        "binaryFile",
    ]
    with overridden(warehouse.spark, SMALL_SPLIT_SETTINGS):
        validate(warehouse, folder, RUN_DATE)
    source_lines = [
        (name, n + 1) for name, count in row_counts.items() for n in range(count + 1)
    ]
    expected = [
        (row_id, name, n) for row_id, (name, n) in enumerate(source_lines, 1) if n > 1
    ]
    assert (
        values(Staging(warehouse).rows(), "id", "source_file", "source_row") == expected
    )
    rejected_df = delivery_report(warehouse).filter("status != 'loaded'")
    assert values(rejected_df, "status", "first_undecodable_line") == [
        ("bad_encoding", 3)
    ]


def test_whole_file_reader_matches_text_reader(spark, folder, monkeypatch):
    fragments = [
        b"",
        b"a",
        b"\n",
        b"\r",
        b"\0",
        b"\xe9",
        b"\xef\xbb\xbf",
        "\x85\ufffd😀".encode(),
    ]
    Path(folder).mkdir()
    for index, content in enumerate(product(fragments, repeat=3)):
        Path(folder, f"[{index}] *.txt").write_bytes(b"".join(content))
    for name in ("packed.gz", "packed.GZIP"):
        Path(folder, name).write_bytes(gzip.compress(b"a\nb\n"))
    deliveries = landing.list_deliveries(spark, folder)

    def collect_lines(file_threshold):
        monkeypatch.setattr(landing, "MANY_FILES", file_threshold)
        lines_df = landing.read_lines(spark, deliveries)
        hex_df = lines_df.selectExpr("* EXCEPT (line_text)", "hex(line_text)")
        return sorted(hex_df.collect(), key=lambda row: row.part)

    assert collect_lines(file_threshold=1) == collect_lines(
        file_threshold=len(deliveries) + 1
    )


def test_passes_all_file_paths_in_one_jvm_call(spark, folder, monkeypatch):
    for index in range(600):
        write_delivery(folder, f"{index}.txt", make_data_line())
    all_deliveries = landing.list_deliveries(spark, folder)
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send_command = client.send_command

    def record_and_send_command(command, *args, **kwargs):
        commands.append(command)
        return original_send_command(command, *args, **kwargs)

    def count_calls_with_paths(deliveries):
        commands.clear()
        assert landing.read_lines(spark, deliveries).count() == 2 * len(deliveries)
        return sum(folder in command for command in commands)

    monkeypatch.setattr(client, "send_command", record_and_send_command)
    assert (
        count_calls_with_paths(all_deliveries[:3])
        == count_calls_with_paths(all_deliveries)
        == 1
    )


def test_stages_each_named_batch_once_with_increasing_ids(warehouse, folder):
    write_delivery(
        folder,
        "feed.txt",
        make_data_line(customer_id="1"),
        make_data_line(customer_id="2"),
    )
    for batch in ("first", "first", "again"):
        validate(warehouse.reopened(), folder, RUN_DATE, batch=batch)
    actual = values(Staging(warehouse.reopened()).rows(), "id", "batch", "customer_id")
    expected = [("first", "1"), ("first", "2"), ("again", "1"), ("again", "2")]
    assert [row[1:] for row in actual] == expected


def test_ingests_each_new_same_day_delivery_exactly_once(warehouse, folder, tmp_path):
    def stage_and_get_ids(path):
        validate(warehouse.reopened(), path, RUN_DATE)
        return values(Staging(warehouse.reopened()).rows(), "customer_id")

    Path(folder).mkdir()
    assert stage_and_get_ids(folder) == []
    assert stage_and_get_ids(
        write_delivery(folder, "feed.txt", make_data_line(customer_id="1"))
    ) == ["1"]
    mtimes_before = get_file_mtimes(warehouse.root)
    assert (
        stage_and_get_ids(folder) == ["1"]
        and get_file_mtimes(warehouse.root) == mtimes_before
    )
    other_folder = write_delivery(
        tmp_path / "other", "feed.txt", make_data_line(customer_id="2")
    )
    assert stage_and_get_ids(other_folder) == ["1", "2"]
    assert stage_and_get_ids(
        write_delivery(folder, "[new] *.txt", make_data_line(customer_id="3"))
    ) == [*"123"]
    assert stage_and_get_ids(
        write_delivery(folder, "feed.txt", make_data_line(customer_id="1"))
    ) == [*"1123"]


def test_reusing_batch_name_with_different_files_raises_conflict(warehouse, folder):
    validate(
        warehouse,
        write_delivery(folder, "a.txt", make_data_line()),
        RUN_DATE,
        batch="monday",
    )
    with pytest.raises(BatchConflict, match="b.txt"):
        validate(
            warehouse,
            write_delivery(folder, "b.txt", make_data_line()),
            RUN_DATE,
            batch="monday",
        )


def test_reports_hidden_empty_and_undecodable_files(warehouse, folder):
    for name in ("_north/feed.txt", ".uploading.txt", "sound.txt"):
        write_delivery(folder, name, make_data_line())
    Path(folder, "nothing.txt").touch()
    latin1_bytes = (
        f"{HEADER}\r\n{make_data_line()}\r\n{make_data_line(is_active='é')}\r\n".encode(
            "latin-1"
        )
    )
    Path(folder, "latin.txt").write_bytes(latin1_bytes)
    validate(warehouse, folder, RUN_DATE)
    assert values(
        delivery_report(warehouse), "file", "status", "first_undecodable_line"
    ) == [
        (".uploading.txt", "skipped", None),
        ("_north/feed.txt", "skipped", None),
        ("latin.txt", "bad_encoding", 3),
        ("nothing.txt", "empty", None),
        ("sound.txt", "loaded", None),
    ]
    assert values(Staging(warehouse).rows(), "source_file") == ["sound.txt"]


def test_file_modified_during_read_fails_then_loads_on_next_run(
    warehouse, folder, monkeypatch
):
    original_read_lines = landing.read_lines

    def read_then_modify_file(spark, deliveries):
        lines_df = original_read_lines(spark, deliveries)
        write_delivery(folder, "feed.txt", make_data_line(), make_data_line())
        return lines_df

    with monkeypatch.context() as patch, pytest.raises(landing.DeliveryChangedError):
        patch.setattr(landing, "read_lines", read_then_modify_file)
        validate(
            warehouse, write_delivery(folder, "feed.txt", make_data_line()), RUN_DATE
        )
    validate(warehouse, folder, RUN_DATE)
    assert Staging(warehouse).rows().count() == 2


def test_supports_landing_folder_on_hadoop_filesystem(spark, warehouse, tmp_path):
    write_delivery(tmp_path / "landing", "north/feed.txt", make_data_line())
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./in", tmp_path.as_uri()
    )
    validate(warehouse, "viewfs://store/in/landing", RUN_DATE)
    assert values(Staging(warehouse).rows(), "source_file") == ["north/feed.txt"]


def test_bulk_load_orders_ids_by_file_name_and_row_regardless_of_size(
    warehouse, folder
):
    for name, count in {"a b+.csv": 1, "b.csv": 300, "c.csv": 20}.items():
        rows = (f"Ada|{name[0]}{n:03d}|2020-01-01|||||||" for n in range(count))
        write_delivery(folder, name, *rows, header="|".join(FEED_HEADER))
    bulk_load(warehouse, folder, RUN_DATE, "files")
    customer_ids = [
        customer_id
        for _, customer_id in values(Staging(warehouse).rows(), "id", "customer_id")
    ]
    assert customer_ids == sorted(customer_ids) and len(customer_ids) == 321


def test_creates_tables_for_allowlisted_countries_in_staged_rows(warehouse, folder):
    write_delivery(
        folder,
        "feed.txt",
        *(make_data_line(country=code) for code in ("AU", "DEU", "ind", "ZZZ", "")),
    )
    write_delivery(folder, "refused.txt", make_data_line(country="CAN") + "|")
    validate(warehouse, folder, RUN_DATE)
    assert CountryTables(warehouse.reopened()).names() == ["table_australia"]
    assert warehouse.read("table_australia").isEmpty()
    assert CurrentCountry(warehouse).rows().isEmpty()


def test_fail_on_refusal_aborts_batch_with_one_invalid_file(warehouse, folder):
    write_delivery(folder, "sound.txt", make_data_line())
    write_delivery(folder, "lower.txt", make_data_line(), header=HEADER.lower())
    with pytest.raises(RefusedDelivery, match="lower.txt was refused: bad_header"):
        validate(warehouse, folder, RUN_DATE, rules=Rules(fail_on_refusal=True))
    assert warehouse.reopened().tables() == []


def test_accepts_padded_fields_only_with_strip_fields_enabled(warehouse, folder):
    write_delivery(
        folder, "feed.txt", make_data_line(customer_id=" 7\t", open_date="20200101 ")
    )
    validate(warehouse, folder, RUN_DATE, batch="as is")
    validate(
        warehouse, folder, RUN_DATE, batch="stripped", rules=Rules(strip_fields=True)
    )
    assert values(Staging(warehouse).rows(), "batch", "customer_id") == [
        ("stripped", "7")
    ]


def test_preprocess_overwrites_cleaned_files_and_lists_countries(warehouse, folder):
    write_delivery(folder, "feed.txt", make_data_line(country="USA"))
    preprocess(warehouse, folder)
    write_delivery(
        folder,
        "feed.txt",
        make_data_line(customer_name='" A|""B"', state="NA"),
        "|D|Short|2|20200101",
    )
    result = preprocess(warehouse, folder)
    assert read_cleaned_lines(result.cleaned_folder) == {
        "|".join(FEED_HEADER),
        '" A|""B"|0001|2020-01-01|2023-06-01|007|Bo Reed||AU|1990-01-02|A',
        "Short|2|2020-01-01|||||||",
    }
    assert values(result.countries, "country") == [None, "AU"]
    assert values(result.report, "file", "status", "valid_rows") == [
        ("feed.txt", "loaded", 2)
    ]


def test_malformed_cleaned_file_aborts_bulk_load(warehouse, folder):
    header = "|".join(FEED_HEADER)
    write_delivery(folder, "a.csv", "Ada|1|2020-01-01|||||||", header=header)
    write_delivery(folder, "b.csv", "Ada|2|some day|||||||", header=header)
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        bulk_load(warehouse, folder, RUN_DATE, "files")
    assert Staging(warehouse.reopened()).rows().isEmpty()


@parametrize_data_dirs("typical", "awkward")
def test_stages_archived_deliveries_in_order_after_max_existing_id(spark, data_dir):
    appended_df = validate_and_stage(spark, data_dir)
    sql = expand_sql("SELECT *, false AS processed FROM ({{plans/staged_lines}})")
    assert_matches_sql(appended_df.drop("id"), sql, data_dir)
    ids = [row[-1] for row in values(appended_df, "file_id", "line_id", "id")]
    assert ids == sorted(set(ids))
    assert (
        ids[0] > run_reference_sql(data_dir, "SELECT max(id) FROM staging_rows")[0][0]
    )
