"""A streaming sink that applies each micro-batch to a warehouse exactly once."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clinifeed.sources.files import Location
from clinifeed.sources.warehouse import Warehouse

BatchHandler = Callable[[Warehouse, DataFrame], None]


class CheckpointMismatch(RuntimeError):
    """Raised when a stream's checkpoint does not match the progress recorded in the warehouse."""


@dataclass(frozen=True)
class WarehouseSink:
    """The target warehouse and trigger interval for a stream.

    With an ``interval`` such as ``"5 minutes"``, the stream runs until stopped. Without one, it
    processes the available data and terminates.
    """

    root: str
    interval: str | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        handler: BatchHandler,
        stateful: bool = False,
    ) -> StreamingQuery:
        """Start or resume the named stream.

        Each batch is committed atomically with its batch ID and the stream ID. If Spark stops
        before checkpointing a committed batch, it replays the batch and the sink skips it. If the
        checkpoint is lost or rolled back, batch IDs cannot identify new data, so the stream fails.
        """
        stream_id_key = f"streams.{name}.id"
        last_batch_key = f"streams.{name}.last_batch"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            warehouse = Warehouse(batch_df.sparkSession, self.root)
            metadata = Location(
                batch_df.sparkSession, f"{self._checkpoint(name)}/metadata"
            )
            stream_id = json.loads(metadata.read_text())["id"]
            last_batch_id = warehouse.progress(last_batch_key, -1)
            if (
                batch_id < last_batch_id
                or warehouse.progress(stream_id_key, stream_id) != stream_id
            ):
                raise CheckpointMismatch(
                    f"{self._checkpoint(name)} does not match the tables"
                )
            if batch_id > last_batch_id:
                with warehouse.transaction():
                    handler(warehouse, batch_df)
                    warehouse.record(stream_id_key, stream_id)
                    warehouse.record(last_batch_key, batch_id)
            elif stateful:
                # Force evaluation: Spark's state store only advances when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        return self._run(
            name, stream, process_batch, "update" if stateful else "append"
        )

    def start_repeatable(
        self, name: str, stream: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a stream with an idempotent handler that tracks its progress in the warehouse."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            handler(Warehouse(batch_df.sparkSession, self.root), batch_df)

        return self._run(name, stream, process_batch, "append")

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def _run(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self._checkpoint(name))
            .trigger(**trigger)
            .start()
        )
