"""Helpers for embedding small driver-side data in a query plan.

Data is passed as a single JSON literal or Arrow table, avoiding Python workers and per-value calls.
"""

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def lookup_value(
    mapping: Mapping[str, object], key: Column | str, value_type: str
) -> Column:
    """Look up a string key in ``mapping``, returning null if it is absent."""
    map_col = F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>")
    return F.try_element_at(map_col, key)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from dictionaries using a JSON literal."""
    structs = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return (
        spark.range(1, numPartitions=1)
        .where(F.lit(bool(rows)))
        .select(F.inline(structs))
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Like ``create_literal_df``, but for any row count and with accurate size statistics."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
