"""Expressions for parsing feed lines and headers. Columns are passed by name.

Spark's CSV reader applies one header to all files and does not expose per-line field counts. File
validation needs each file's header and field counts, so lines are read as text and split here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinifeed.schema import FEED_HEADER, RECORD_TYPE_HEADER

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def split_fields(line: str) -> Column:
    """Split a pipe-delimited line into an array of values.

    Quoted fields may contain pipes and escape quotes by doubling them. Quotes are treated as
    literals unless the closing quote immediately precedes a pipe or the end of the line.
    """
    return F.expr(rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, r'\|')
        ELSE transform(
            regexp_extract_all('|' || {line}, r'\|({_QUOTED_FIELD_PATTERN}(?=\||\z)|[^|]*+)'),
            field -> CASE WHEN field RLIKE r'^{_QUOTED_FIELD_PATTERN}\z'
                THEN replace(substr(field, 2, length(field) - 2), '""', '"') ELSE field END)
        END
        """)


def count_leading_blanks(header: str) -> Column:
    """Return 1 if the header starts with the envelope's unnamed column, otherwise 0."""
    return F.expr(f"int({header}[0] = '')")


def record_type_index(header: str) -> Column:
    """Return the 0-based index of the envelope's record type column, or null if absent."""
    return F.expr(
        f"int(nullif(array_position({header}, '{RECORD_TYPE_HEADER}'), 0)) - 1"
    )


def drop_envelope_fields(fields: str, leading_blanks: str, type_index: str) -> Column:
    """Drop the envelope's leading blank and record type fields from the array."""
    return F.expr(
        f"filter({fields}, (_, i) -> i >= {leading_blanks} AND NOT i <=> {type_index})"
    )


def get_business_field(
    fields: str, leading_blanks: str, type_index: str, position: int
) -> Column:
    """Return ``drop_envelope_fields(...)[position]`` (0-based) without building the array."""
    index = f"{leading_blanks} + {position}"
    return F.expr(f"get({fields}, {index} + if({index} >= {type_index}, 1, 0))")


def first_mismatch(header: str) -> Column:
    """Return the first 1-based position that differs from the expected header, or null."""
    expected = ", ".join(f"'{name}'" for name in FEED_HEADER)
    matches = (
        f"zip_with({header}, array({expected}), (found, wanted) -> found <=> wanted)"
    )
    return F.expr(f"int(nullif(array_position({matches}, false), 0))")
