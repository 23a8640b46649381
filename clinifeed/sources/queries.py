"""Named jobs for inspecting raw deliveries."""

from pyspark.sql import DataFrame, SparkSession

from clinifeed.functions.text import null_if_missing
from clinifeed.schema import BUSINESS_COLUMNS
from clinifeed.sources import archive, inputs, landing
from clinifeed.sources.outline import open_deliveries
from clinifeed.sources.workspace import materialize, new_folder


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries as string columns, keeping and flagging lines with the wrong field count."""
    text_columns = ("record_type", *BUSINESS_COLUMNS)
    values = [null_if_missing(name).alias(name) for name in text_columns]
    with archive.restored(inputs.feed_lines(spark, data_dir)) as files:
        deliveries = landing.list_deliveries(spark, files.folder)
        with open_deliveries(
            landing.read_lines(spark, deliveries), deliveries
        ) as parsed:
            records = parsed.records.filter("bad_header IS NULL")
            text_df = records.select(
                "file", "line_number", "field_count", "shape", *values
            )
            with_ids_df = files.with_archive_ids(
                materialize(text_df, new_folder(spark, "feed-text"))
            )
    return with_ids_df.select(
        "line_id", "file_id", "field_count", "shape", *text_columns
    )
