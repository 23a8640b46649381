"""Streaming jobs. Each takes a streaming source and a sink, and returns the started query."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinifeed.countries import DEFAULT_COUNTRIES, Countries
from clinifeed.functions.text import strip
from clinifeed.operators import episodes
from clinifeed.operators.cleaning import clean_records, trim_codes
from clinifeed.operators.joins import skew_safe_join
from clinifeed.operators.latest import (
    CURRENT_VALUE_COLUMNS,
    MergePolicy,
    get_latest_per_customer,
)
from clinifeed.operators.routing import filter_routable
from clinifeed.plans.load import upsert_current_countries, route_increment
from clinifeed.plans.validate import stage_deliveries
from clinifeed.schema import BUSINESS_COLUMNS
from clinifeed.sources import landing
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import materialize, scratch_folder
from clinifeed.streaming.sink import WarehouseSink
from clinifeed.tables.country_tables import CountryTables
from clinifeed.tables.delivery_log import DeliveryLog
from clinifeed.tables.keyed import KeyedTable

CONSULTATIONS_TABLE = "distinct_consultations"
ALERTS_TABLE = "country_alerts"
ALERT_COLUMNS = (
    "record_id",
    "customer_id",
    "stored_country",
    "seen_country",
    "last_consulted_date",
)

logger = logging.getLogger(__name__)


def get_latest_countries_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``track_latest_country``."""
    return KeyedTable(warehouse, "latest_country", ["customer_id"])


def get_weekly_counts_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``count_weekly``."""
    return KeyedTable(warehouse, "weekly_consultations", ["country_code", "week_start"])


def care_episodes(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``track_episodes``."""
    return KeyedTable(warehouse, "care_episodes", ["customer_id"])


def watch_landing(
    spark: SparkSession,
    folder: str,
    sink: WarehouseSink,
    countries: Countries = DEFAULT_COUNTRIES,
    policy: MergePolicy = MergePolicy.LATEST_DATE,
) -> StreamingQuery:
    """Validate, stage and load each incoming file. Rejected files are reported and skipped.

    Files under a ``load_date=yyyy-MM-dd`` folder use that load date; others use the ingestion date.
    Batch boundaries are arbitrary, so by default the latest date determines a customer's country.
    For many files, keep ``landing.get_scan_settings`` applied to the session while the stream runs.

    New files are identified by the delivery log, not the checkpoint. Spark's file source emits each
    path once and skips empty and hidden files, so every batch also compares the folder to the log.
    """
    path_date = F.regexp_extract("file", r"(?:^|/)load_date=([^/]+)/", 1).try_cast(
        "date"
    )

    def ingest(
        warehouse: Warehouse, pending: list[landing.Delivery], lines: DataFrame | None
    ) -> None:
        load_date = F.coalesce(path_date, F.lit(date.today()))
        with warehouse.transaction():
            stage_deliveries(warehouse, pending, load_date, countries, lines=lines)
            upsert_current_countries(warehouse, policy)
            route_increment(warehouse, F.col("load_date"), countries)

    def process_batch(warehouse: Warehouse, lines: DataFrame) -> None:
        if pending := DeliveryLog(warehouse).pending(
            landing.list_deliveries(warehouse.spark, folder)
        ):
            try:
                ingest(warehouse, pending, lines)
            except landing.DeliveryChangedError as error:
                if not sink.interval:
                    raise
                logger.warning("%s; trying again in the next interval", error)

    lines_stream = landing.stream_lines(spark, folder)
    if sink.interval:
        # An empty rate stream triggers a batch every interval, even when there are no new paths.
        heartbeat = (
            spark.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
            .filter("value < 0")
        )
        lines_with_heartbeat = lines_stream.unionByName(
            heartbeat.select(), allowMissingColumns=True
        )
        return sink.start_repeatable(
            "landing-with-clock", lines_with_heartbeat, process_batch
        )
    initial_warehouse = Warehouse(spark, sink.root)
    deliveries = landing.list_deliveries(spark, folder)
    ingested_versions = DeliveryLog(initial_warehouse).versions_taken(deliveries)
    ignored_by_stream = (
        d for d in deliveries if d.name in ingested_versions or not d.readable_parts
    )
    ingest(
        initial_warehouse,
        [d for d in ignored_by_stream if ingested_versions.get(d.name) != d.version],
        None,
    )
    return sink.start_repeatable("landing", lines_stream, process_batch)


def route_staged(
    staged: DataFrame, sink: WarehouseSink, countries: Countries
) -> StreamingQuery:
    """Append arriving staging rows to their country tables, measured as of their load date."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        CountryTables(warehouse).append(batch_df, countries, F.col("load_date"))

    return sink.start("country_tables", staged, process_batch)


def track_latest_country(records: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Upsert each customer's latest country from the raw feed, regardless of arrival order."""
    cleaned_df = trim_codes(clean_records(records)).withColumnRenamed("record_id", "id")
    latest_df = get_latest_per_customer(cleaned_df).select(
        "customer_id", *CURRENT_VALUE_COLUMNS, F.col("id").alias("record_id")
    )

    def process_batch(warehouse: Warehouse, updates_df: DataFrame) -> None:
        get_latest_countries_table(warehouse).upsert(updates_df)

    return sink.start("latest_country", latest_df, process_batch, stateful=True)


def drop_repeats(records: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Deduplicate cleaned consultations, appending each in the batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a consultation to one task. Aggregating combines
    them before the shuffle; a consultation is new if its first and last batch timestamps match.
    """
    deduplicated_df = (
        clean_records(records)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*BUSINESS_COLUMNS)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )

    def process_batch(warehouse: Warehouse, updates_df: DataFrame) -> None:
        new_df = updates_df.filter(F.col("first_seen") == F.col("last_seen"))
        warehouse.append(CONSULTATIONS_TABLE, new_df.select(*BUSINESS_COLUMNS))

    return sink.start(
        CONSULTATIONS_TABLE, deduplicated_df, process_batch, stateful=True
    )


def alert_on_new_country(
    records: DataFrame, sink: WarehouseSink, stored: DataFrame
) -> StreamingQuery:
    """Append an alert when a customer in ``stored`` has a newer consultation in another country."""
    known_customers_df = stored.select(
        "customer_id",
        strip("country").alias("stored_country"),
        F.col("last_consulted_date").alias("stored_date"),
    ).filter(F.col("stored_country") != "")
    incoming_df = (
        clean_records(records)
        .withColumn("seen_country", strip("country"))
        .select("record_id", "customer_id", "last_consulted_date", "seen_country")
        .filter(F.col("seen_country") != "")
    )
    is_newer = F.col("last_consulted_date") > F.col("stored_date")
    country_changed = F.col("seen_country") != F.col("stored_country")

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        joined_df = skew_safe_join(
            batch_df, known_customers_df, "customer_id", "inner", spread_by="record_id"
        )
        warehouse.append(
            ALERTS_TABLE,
            joined_df.filter(is_newer & country_changed).select(*ALERT_COLUMNS),
        )

    return sink.start(ALERTS_TABLE, incoming_df, process_batch)


def count_weekly(
    staged: DataFrame, sink: WarehouseSink, countries: Countries
) -> StreamingQuery:
    """Count consultations per country and week (starting Monday). Late rows update past weeks."""
    consulted_date = F.col("last_consulted_date")
    counts_df = (
        filter_routable(staged.filter(consulted_date.isNotNull()), countries)
        .groupBy("country_code", F.trunc(consulted_date, "week").alias("week_start"))
        .agg(
            F.count("*").alias("consultations"),
            F.max("load_date").alias("last_load_date"),
        )
    )

    def process_batch(warehouse: Warehouse, updates_df: DataFrame) -> None:
        get_weekly_counts_table(warehouse).upsert(updates_df)

    return sink.start("weekly_consultations", counts_df, process_batch, stateful=True)


def track_episodes(
    staged: DataFrame, sink: WarehouseSink, max_gap_days: int = episodes.MAX_GAP_DAYS
) -> StreamingQuery:
    """Maintain each customer's episodes of care. A late row may extend an episode or merge two.

    Without a watermark, Spark's session windows would emit every episode in every batch. Instead,
    the stored table holds the state, and only customers in the batch are merged and upserted.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        table = care_episodes(warehouse)
        table.create(episodes.SCHEMA)
        with scratch_folder(warehouse.spark) as scratch:
            new_df = materialize(episodes.build_single_day_episodes(batch_df), scratch)
            existing_df = table.rows().join(
                new_df.select("customer_id"), "customer_id", "left_semi"
            )
            table.upsert(
                episodes.merge_episodes(existing_df.unionByName(new_df), max_gap_days)
            )

    return sink.start(
        "care_episodes",
        staged.select("customer_id", "last_consulted_date"),
        process_batch,
    )
