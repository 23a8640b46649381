"""Tests for data quality checks and repairs, using synthetic, deliberately malformed deliveries."""

from datetime import date

from clinifeed.quality import deliveries, repairs
from tests.support import (
    HEADER,
    make_df,
    make_data_line,
    record,
    make_feed_records_df,
    values,
)


def archived(spark, *file_contents):
    file_lines = [
        (file_id, text) for file_id, lines in enumerate(file_contents) for text in lines
    ]
    rows = [(line_id, *fields) for line_id, fields in enumerate(file_lines)]
    return make_df(spark, rows, "line_id bigint, file_id bigint, line_text string")


def test_trailer_validation_detects_missing_and_extra_lines(spark):
    files = {
        "complete": [HEADER, make_data_line(), "", make_data_line(), "|T|2", ""],
        "lines_missing": [HEADER, make_data_line(), "T|2"],
        "lines_surplus": [HEADER, make_data_line(), "|T|0"],
        "lines_after_trailer": [HEADER, "|T|1", make_data_line()],
        "header_missing": [make_data_line(), make_data_line(), "|T|2"],
        "no_trailer": [HEADER, make_data_line()],
    }
    status_df = deliveries.validate_trailers(archived(spark, *files.values()))
    assert values(status_df, "file_id", "status") == list(enumerate(files))


def test_duplicate_files_require_same_lines_in_same_order(spark):
    lines_df = archived(spark, "aab", "aba", "abb", "aab", ["aa", "b", ""], "aab")
    files_df = make_df(
        spark, [(0, "x"), (3, "x"), (5, "y")], "file_id bigint, file_name string"
    )
    duplicates_df = deliveries.find_duplicate_files(files_df, lines_df)
    assert values(duplicates_df, *duplicates_df.columns) == [
        (3, 0, 3, True),
        (5, 0, 3, False),
    ]


def test_parsing_by_column_name_requires_each_column_once_in_header(spark):
    swapped_header = (
        HEADER.replace("Customer_Name|Customer_Id", "customer_id | CUSTOMER_NAME")
        + "|Ward"
    )
    lines_df = archived(
        spark,
        [
            swapped_header,
            make_data_line(customer_name="0007", customer_id="Cy Moss"),
            make_data_line() + "|ward|too long",
        ],
        [
            HEADER.lower(),
            make_data_line(state="SIXSIX"),
            "",
            make_data_line(open_date=""),
        ],
        [HEADER, make_data_line()],
        [HEADER + "|dob", make_data_line()],
        [HEADER.replace("DOB", "Birth_Day"), make_data_line()],
    )
    parsed_df = repairs.parse_rows_by_column_name(lines_df)
    assert values(parsed_df, "line_id", "file_id", "customer_id", "status") == [
        (1, 0, "0007", "rescued"),
        (2, 0, "Ada Quill", "long_line"),
        (4, 1, "0001", "too_wide"),
        (6, 1, "0001", "invalid"),
    ]


def test_repairs_only_unambiguous_dates(spark):
    expected_date = date(2023, 6, 1)
    cases = [
        ("open_date", "2023-06-01", expected_date),
        ("open_date", " 20230601.0", expected_date),
        ("open_date", "２０２３０６０１", expected_date),
        ("open_date", "2023611", None),
        ("open_date", "01/06/2023", None),
        ("open_date", "2023-02-30", None),
        ("dob", "01/06/2023", expected_date),
        ("dob", "2023-06-01", None),
    ]
    rows = [
        record(record_id, **{column: text})
        for record_id, (column, text, _) in enumerate(cases)
    ]
    repairs_df = repairs.suggest_date_repairs(
        make_feed_records_df(spark, [*rows, record(99, dob="NULL")])
    )
    assert values(repairs_df, "record_id", "column_name", "delivered", "repaired") == [
        (record_id, *case) for record_id, case in enumerate(cases)
    ]
