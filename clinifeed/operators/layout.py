"""Parse lines from many files at once, using each file's own header.

Input lines have the columns ``position, line_text``. A file's header is its first non-empty line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinifeed.functions import fields
from clinifeed.schema import TEXT_SCHEMA

HEADER_LAYOUT_COLUMNS = ("header_position", "header_fields", "blanks", "type_index")


def text_lines() -> Column:
    """Build an aggregate that counts non-empty lines."""
    return F.expr("count_if(line_text != '')")


def opening() -> Column:
    """Build an aggregate that returns the ``position`` of the first non-empty line."""
    return F.expr("min(position) FILTER (WHERE line_text != '')")


def check_headers(files: DataFrame) -> DataFrame:
    """Validate each file's ``header`` and add its status and field layout.

    ``header_status`` is ``empty``, ``valid`` or ``invalid``. For invalid headers,
    ``first_mismatch`` and ``found_name`` identify the mismatched field.
    """
    layout_columns = {
        "header_fields": F.size("names"),
        "blanks": fields.count_leading_blanks("names"),
        "type_index": fields.record_type_index("names"),
    }
    return (
        files.withColumn(
            "header", F.regexp_replace("header", f"^{fields.BYTE_ORDER_MARK}", "")
        )
        .withColumn("names", fields.split_fields("header"))
        .withColumns(layout_columns)
        .withColumn(
            "names", fields.drop_envelope_fields("names", "blanks", "type_index")
        )
        .withColumn("first_mismatch", fields.first_mismatch("names"))
        .selectExpr(
            "* EXCEPT (names)",
            "get(names, first_mismatch - 1) AS found_name",
            """CASE WHEN names IS NULL THEN 'empty' WHEN first_mismatch IS NULL THEN 'valid'
               ELSE 'invalid' END AS header_status""",
        )
    )


def parse_text_records(lines: DataFrame) -> DataFrame:
    """Parse lines into ``TEXT_SCHEMA`` columns using a valid header's ``HEADER_LAYOUT_COLUMNS``.

    Also adds ``record_type``, ``field_count`` and a ``shape`` of ``short``, ``complete`` or
    ``long`` to each data line. Missing fields are null.
    """
    values = (
        fields.get_business_field("fields", "blanks", "type_index", index)
        for index in range(len(TEXT_SCHEMA))
    )
    return (
        lines.filter("line_text != '' AND position IS DISTINCT FROM header_position")
        .withColumn("fields", fields.split_fields("line_text"))
        .withColumn("record", F.struct(*values).cast(TEXT_SCHEMA))
        .selectExpr(
            "* EXCEPT (line_text, fields, record)",
            "size(fields) AS field_count",
            """CASE WHEN size(fields) < header_fields THEN 'short'
               WHEN size(fields) > header_fields THEN 'long' ELSE 'complete' END AS shape""",
            "get(fields, type_index) AS record_type",
            "record.*",
        )
    )
