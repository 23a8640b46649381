"""Tests that warehouse changes commit atomically and are written only to shared storage."""

from pathlib import Path

import pytest

from clinifeed.session import overridden, run_concurrently
from clinifeed.sources.warehouse import ConcurrentModificationError
from clinifeed.sources.workspace import new_folder, scratch_folder
from tests.support import make_failing_df, get_file_mtimes, values


def test_transaction_commits_atomically(spark, warehouse):
    with warehouse.transaction():
        warehouse.append("first", spark.range(1))
        warehouse.append("second", spark.range(2))
        warehouse.record("done", True)
        assert warehouse.reopened().tables() == []
    assert warehouse.reopened().tables() == ["first", "second"]
    assert warehouse.reopened().progress("done")


def test_failed_write_rolls_back_all_tables(spark, warehouse):
    warehouse.append("numbers", spark.range(2))
    with pytest.raises(Exception, match="made to fail"), warehouse.transaction():
        run_concurrently(
            spark,
            lambda: warehouse.replace("numbers", make_failing_df(spark.range(5))),
            lambda: warehouse.append("other", spark.range(1)),
        )
    for snapshot in (warehouse, warehouse.reopened()):
        assert snapshot.tables() == ["numbers"]
        assert values(snapshot.read("numbers"), "id") == [0, 1]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    warehouse.append("numbers", spark.range(2))
    reader = warehouse.reopened()
    warehouse.replace("numbers", warehouse.read("numbers").selectExpr("id + 10 AS id"))
    assert values(reader.read("numbers"), "id") == [0, 1]
    assert values(reader.reopened().read("numbers"), "id") == [10, 11]
    assert warehouse.superseded_folders() == reader.folders("numbers")


def test_stale_writer_raises_concurrent_modification_error(warehouse):
    stale_writer = warehouse.reopened()
    warehouse.record("writer", "first")
    with pytest.raises(ConcurrentModificationError):
        stale_writer.record("writer", "second")
    assert warehouse.reopened().progress("writer") == "first"


def test_replacing_external_table_leaves_source_files_unchanged(
    spark, warehouse, tmp_path
):
    folder = str(tmp_path / "given")
    spark.range(3).write.parquet(folder)
    mtimes_before = get_file_mtimes(folder)
    warehouse.adopt("numbers", "id bigint", folder)
    warehouse.replace("numbers", warehouse.read("numbers").filter("id > 0"))
    assert values(warehouse.read("numbers"), "id") == [1, 2]
    assert get_file_mtimes(folder) == mtimes_before


def test_workspace_uses_checkpoint_dir_and_removes_only_scratch_folder(spark, tmp_path):
    (tmp_path / "kept.txt").touch()
    with overridden(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with overridden(spark, {"spark.checkpoint.dir": tmp_path}), scratch_folder(
            spark
        ) as folder:
            assert (
                Path(folder).parent
                == Path(new_folder(spark, "test")).parent
                == tmp_path
            )
            spark.range(1).write.parquet(f"{folder}/rows")
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]
