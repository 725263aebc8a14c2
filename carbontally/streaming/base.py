"""Base classes for streaming jobs, covering the query lifecycle and writing aggregate updates."""

import threading
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carbontally.operators.checkpoints import short_lived_checkpoints
from carbontally.sources.sinks import KeyedSink
from carbontally.sources.warehouse import Warehouse

# PySpark starts its callback server with the first stream, and that startup is not thread-safe.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that writes both its output and its checkpoint to a warehouse."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose updated rows are passed to :meth:`store`."""
        [stream] = streams
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent on replay, even after a partial write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's output tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or process available data and stop."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived_checkpoints():
                self.store(batch, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _START_LOCK:
            return (
                self.transform(*streams)
                .writeStream.outputMode("update")
                .option(
                    "checkpointLocation", f"{self.warehouse.root}/_streams/{self.name}"
                )
                .trigger(**trigger)
                .foreachBatch(process_batch)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


class AggregatingJob(StreamJob):
    """A job that aggregates in Spark's state store and upserts the updated rows."""

    def __init__(self, warehouse: Warehouse, sink: KeyedSink):
        super().__init__(warehouse)
        self.sink = sink

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.sink.awaits(batch_id):
            self.sink.add(batch_id, batch)
        else:
            # The batch is already committed, but must be evaluated to advance the state store.
            batch.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.sink.read()
