"""Replay historical data through a stream to backfill its tables or test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinifeed.session import overridden, get_shuffle_partitions
from clinifeed.sources.files import Location
from clinifeed.sources.warehouse import Warehouse
from clinifeed.sources.workspace import scratch_folder
from clinifeed.streaming.sink import WarehouseSink

NUM_BATCHES = 3
BYTES_PER_PARTITION = 2**20


def deliver_with_restart(
    spark: SparkSession,
    pending_path: str,
    inbox_path: str,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Move pending files to the inbox in two halves, running the query to completion after each."""
    pending = Location(spark, pending_path)
    inbox = Location(spark, inbox_path)
    inbox.make_folder()
    names = pending.names()
    midpoint = (len(names) + 1) // 2
    for run_names in (names[:midpoint], names[midpoint:]):
        for name in run_names:
            (pending / name).move_to(inbox / name)
        start_query().awaitTermination()


def replay(
    df: DataFrame,
    id_column: str,
    job: Callable[[DataFrame, WarehouseSink], StreamingQuery],
    num_batches: int = NUM_BATCHES,
) -> Warehouse:
    """Stream all rows of ``df`` through ``job``, out of order and with a restart midway."""
    spark = df.sparkSession
    warehouse = Warehouse.fresh(spark)
    with scratch_folder(spark) as scratch:
        pending = Location(spark, f"{scratch}/held")
        inbox_path = f"{scratch}/inbox"
        batched_df = df.withColumn(
            "batch", F.pmod(F.xxhash64(id_column), F.lit(num_batches))
        )
        batched_df.write.parquet(pending.path, partitionBy="batch")
        if not pending.names():
            # Write one empty batch for empty input so that the job still creates its tables.
            df.write.parquet(f"{pending.path}/batch=0")
        files_per_batch = max(len((pending / name).names()) for name in pending.names())
        reader = spark.readStream.schema(df.schema).options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        sink = WarehouseSink(warehouse.root)
        # Spark never coalesces streaming partitions, and each writes its state after every batch.
        num_partitions = min(
            pending.size() // BYTES_PER_PARTITION + 1, get_shuffle_partitions(spark)
        )
        with overridden(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            deliver_with_restart(
                spark,
                pending.path,
                inbox_path,
                lambda: job(reader.parquet(inbox_path), sink),
            )
    return warehouse.reopened()
