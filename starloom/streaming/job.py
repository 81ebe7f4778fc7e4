"""Common streaming job logic: checkpointing, triggers, and exactly-once table writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import month_start
from starloom.storage.keyed import KeyedTable
from starloom.storage.scratch import scratch_scope
from starloom.storage.table import Batch
from starloom.storage.warehouse import Warehouse

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that processes each micro-batch.

    On restart, Spark replays the uncommitted micro-batch. `apply` receives the same `Batch` on
    replay, so a table that has already committed it skips the write.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    apply: Callable[[DataFrame, Batch], None]
    output_mode: str = "append"

    @property
    def checkpoint(self) -> str:
        return f"{self.warehouse.location}/streams/{self.name}"

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start().awaitTermination()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query in the background; a trigger interval (`5 minutes`) keeps it running."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so pair them with the query ID, which also changes.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        with scratch_scope():
            self.apply(batch_df, Batch(query_id or self.name, batch_id))


def create_aggregate_job(
    warehouse: Warehouse, name: str, aggregate_df: DataFrame, time_column: str
) -> StreamJob:
    """Create a job that upserts a streaming aggregate, rewriting the affected monthly partitions.

    There is no watermark, so late rows are never dropped. This suits aggregates with one group per
    date or window in `time_column`, where the calendar bounds the group count and the state size.
    """
    table = KeyedTable(warehouse.table(name), [time_column], month_start(time_column))
    # Replayed batches are upserted again: this is idempotent, and Spark needs it to rebuild state.
    return StreamJob(
        warehouse, name, aggregate_df, lambda df, _: table.upsert(df), "update"
    )
