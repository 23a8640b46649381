"""Schemas for the consultation feed and column width limits for the stored tables."""

from pyspark.sql.types import DateType, StringType, StructField, StructType

# Required header columns for a delivered file. Order and case must match.
FEED_HEADER = (
    "Customer_Name",
    "Customer_Id",
    "Open_Date",
    "Last_Consulted_Date",
    "Vaccination_Id",
    "Dr_Name",
    "State",
    "Country",
    "DOB",
    "Is_Active",
)
RECORD_TYPE_HEADER = "H"

BUSINESS_COLUMNS = tuple(name.lower() for name in FEED_HEADER)
DATE_COLUMNS = ("open_date", "last_consulted_date", "dob")

# Maximum length, in characters, of each stored string column.
CUSTOMER_ID_WIDTH = 18
NAME_WIDTHS = {"customer_name": 255, "dr_name": 255}
CODE_WIDTHS = {"vaccination_id": 5, "state": 5, "country": 5, "is_active": 1}
COLUMN_WIDTHS = NAME_WIDTHS | CODE_WIDTHS

# Read every delivery column as a string to preserve leading zeros, as in '007' and '06031987'.
TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in BUSINESS_COLUMNS])
TYPED_SCHEMA = StructType(
    [
        StructField(name, DateType() if name in DATE_COLUMNS else StringType())
        for name in BUSINESS_COLUMNS
    ]
)


def to_ddl(schema: StructType) -> str:
    """Format a schema as a DDL column list, without nullability or metadata."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
