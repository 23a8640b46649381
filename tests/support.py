"""Builders for test rows and files. All personal details and values are synthetic."""

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clinifeed import DEFAULT_COUNTRIES
from clinifeed.catalog import expand_sql
from clinifeed.schema import BUSINESS_COLUMNS, FEED_HEADER
from clinifeed.sources import inputs

HEADER = "|H|" + "|".join(FEED_HEADER)
RUN_DATE = date(2024, 1, 1)

_ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "date": "date32",
    "boolean": "bool",
}
_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def parametrize_data_dirs(*names):
    """Run a test once for each named data directory, passed as ``data_dir``."""
    return pytest.mark.parametrize("data_dir", names, indirect=True)


def record(record_id=1, **changes):
    """Build a valid feed record with string business fields, applying ``changes`` as overrides."""
    return {
        "record_id": record_id,
        "load_date": RUN_DATE,
        "record_type": "D",
        "customer_name": "Ada Quill",
        "customer_id": "0001",
        "open_date": "20200101",
        "last_consulted_date": "20230601",
        "vaccination_id": "007",
        "dr_name": "Bo Reed",
        "state": "VIC",
        "country": "AU",
        "dob": "02011990",
        "is_active": "A",
    } | changes


def make_data_line(**changes):
    """Build a valid pipe-delimited data line with the ``|D|`` record-type prefix."""
    fields = record(**changes)
    return "|D|" + "|".join(fields[name] for name in BUSINESS_COLUMNS)


def staged(row_id=1, **changes):
    """Build an unprocessed staging row, applying ``changes`` as overrides."""
    typed_fields = {
        "id": row_id,
        "open_date": date(2020, 1, 1),
        "last_consulted_date": date(2023, 6, 1),
        "dob": date(1990, 1, 2),
        "processed": False,
    }
    return record() | typed_fields | changes


def write_delivery(folder, file_name, *lines, header=HEADER, end="\n"):
    """Write a feed file to a landing directory and return the directory path."""
    path = Path(folder) / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(line + end for line in (header, *lines) if line is not None).encode()
    )
    return str(folder)


def get_file_mtimes(folder):
    """Map each file under ``folder``, recursively, to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _to_arrow_schema(ddl):
    columns = (column.replace("`", "").split() for column in ddl.split(","))
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), _to_arrow_schema(inputs.SCHEMAS[table_name])
    )


def make_df(spark, rows, ddl):
    schema = _to_arrow_schema(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_failing_df(df):
    """Return a DataFrame with the same schema that fails any task that evaluates a row."""
    return df.filter(F.assert_true(F.spark_partition_id() < 0, "made to fail").isNull())


def make_staging_df(spark, rows):
    return spark.createDataFrame(make_arrow_table("staging_rows", rows))


def make_feed_records_df(spark, rows):
    return spark.createDataFrame(make_arrow_table("feed_records", rows))


def write_tables(folder, **tables):
    """Write all input tables as Parquet. Omitted tables are empty, except for the country map."""
    columns = ("code", "country_name", "allow_listed")
    tables.setdefault(
        "country_map", [dict(zip(columns, entry)) for entry in DEFAULT_COUNTRIES]
    )
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in inputs.SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            inputs.path(folder, table_name),
        )
    return str(folder)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_reference_sql(data_dir, sql):
    """Expand any library SQL file includes, run the query in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_sql(sql)).fetchall()


def to_multiset(rows):
    """Return a row multiset, rounding floats to 10 significant digits to compare across engines."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written inside the ``with`` block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capture_plan)
        yield plans


def assert_matches_sql(result_df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        reference = connection.sql(sql)
        expected_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in reference.types
        ]
        assert result_df.dtypes == list(zip(reference.columns, expected_types)), (
            result_df.dtypes,
            expected_types,
        )
        actual = to_multiset(result_df.collect())
        expected = to_multiset(reference.fetchall())
    extra_rows = list(actual - expected)[:3]
    missing_rows = list(expected - actual)[:3]
    assert actual == expected, f"surplus rows {extra_rows}, lacking rows {missing_rows}"
