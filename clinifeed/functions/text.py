"""String helpers for whitespace, missing-value markers and name normalization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# All whitespace characters, in code point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders for missing values in source spreadsheets and exports.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def strip(column: Column | str) -> Column:
    """Strip whitespace from both ends. Spark's ``trim`` would leave tabs and no-break spaces."""
    return F.btrim(column, F.lit(WHITESPACE))


def has_text(column: Column | str) -> Column:
    """Check for non-whitespace characters, propagating nulls. Cheaper than ``strip``."""
    return F.ltrim(column, F.lit(WHITESPACE)) != ""


def is_missing(column: str) -> Column:
    """Check for null or an exact missing-value marker. Whitespace-only values are not missing."""
    return F.expr(f"{column} IS NULL OR {column} IN ({_MARKER_LIST})")


def null_if_missing(column: str) -> Column:
    """Replace missing-value markers with null."""
    return F.expr(f"CASE WHEN {column} NOT IN ({_MARKER_LIST}) THEN {column} END")


def stored_length(column: Column | str) -> Column:
    """Return the length excluding trailing spaces, which do not count toward column width."""
    return F.length(F.rtrim(column))


def exceeds_width_sql(column: str, width: int) -> str:
    """Build SQL for ``stored_length > width``. Short values need only a byte-length check."""
    return f"(octet_length({column}) > {width} AND length(rtrim({column})) > {width})"


def comparable_name(name: Column | str) -> Column:
    """Trim and lowercase a name for comparison. Accents and Unicode form are not normalized."""
    return F.lower(strip(name))


def upper_ascii(column: Column) -> Column:
    """Uppercase ASCII letters only, so look-alikes such as a dotless i never match a code."""
    return F.translate(column, string.ascii_lowercase, string.ascii_uppercase)
