"""Tests for restoring archived deliveries to files. All deliveries are synthetic."""

from pathlib import Path

from clinifeed.functions.fields import BYTE_ORDER_MARK
from clinifeed.sources import archive, inputs, landing, outline
from tests.support import HEADER, get_file_mtimes, make_df, make_data_line, values


def archived(spark, line_counts, header=HEADER):
    """Build ``feed_lines`` from per-file data line counts, using ``line_id`` as the customer ID."""
    rows = []
    for file_id, line_count in line_counts.items():
        rows.append((len(rows), file_id, header))
        rows += [
            (line_id, file_id, make_data_line(customer_id=str(line_id)))
            for line_id in range(len(rows), len(rows) + line_count)
        ]
    return make_df(spark, rows[::-1], inputs.SCHEMAS["feed_lines"])


def test_small_deliveries_are_restored_as_single_files_in_shared_directories(spark):
    with archive.restored(archived(spark, dict.fromkeys(range(200), 2))) as restored:
        restored_files = get_file_mtimes(restored.folder)
    assert len(restored_files) == 200
    assert len({path.parent for path in restored_files}) <= 10


def test_restore_preserves_order_and_lineage_of_large_and_small_deliveries(spark):
    line_counts = dict.fromkeys([-(2**63), *range(-70, 70), 2**63 - 1], 2) | {
        -3: 5_000,
        9: 5_000,
    }
    lines_df = archived(spark, line_counts, BYTE_ORDER_MARK + HEADER)
    with archive.restored(lines_df) as restored:
        deliveries = landing.list_deliveries(spark, restored.folder)
        assert (
            sum(
                Path(restored.folder, delivery.name).is_dir() for delivery in deliveries
            )
            == 2
        )
        with outline.open_deliveries(
            landing.read_lines(spark, deliveries), deliveries
        ) as opened:
            lineage_df = restored.with_archive_ids(opened.records)
            actual = values(lineage_df, "arrival", "file_id", "line_id", "customer_id")
    expected = values(lines_df.filter("line_text LIKE '|D|%'"), "file_id", "line_id")
    assert [row[1:] for row in actual] == [(*ids, str(ids[1])) for ids in expected]
    file_names_df = make_df(
        spark, [(delivery.name,) for delivery in deliveries], "file string"
    )
    assert [
        row[1]
        for row in values(restored.with_file_ids(file_names_df), "file", "file_id")
    ] == [*line_counts]
