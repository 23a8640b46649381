"""Deterministic fixed-size sampling, stratified by country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinifeed.functions.lookups import lookup_value


def sample_per_country(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows per country with the lowest seeded id hash, adding ``country_rows``.

    For sizes up to 1,000, Spark applies the per-country limit in each task before the shuffle.
    """
    country_counts = dict(df.groupBy("country_code").count().collect())
    id_hash = F.xxhash64(F.lit(seed), "id")
    sample_rank = F.row_number().over(
        Window.partitionBy("country_code").orderBy(id_hash, "id")
    )
    return (
        df.withColumn(
            "country_rows",
            lookup_value(country_counts, F.col("country_code"), "bigint"),
        )
        .withColumn("_draw", sample_rank)
        .filter(F.col("_draw") <= size)
        .drop("_draw")
    )
