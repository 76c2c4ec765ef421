"""Base classes for streaming jobs: checkpointing, triggers and idempotent micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.sources.location import Location


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder`` and resumes from there on restart."""

    def __init__(self, folder: Location):
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute". If omitted, process available input and stop."""
        writer = self.writer(stream).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input in micro-batches and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class MicroBatchJob(StreamJob):
    """A streaming job that merges each micro-batch into stored tables.

    Spark replays the last batch after an interruption. Passing ``batch_tag`` to every write skips those already
    committed, which gives exactly-once semantics even if the job stopped between writes to two tables.
    """

    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the stream passed to ``process``: all input rows, or the rows updated by a stateful operator.

        Spark only updates its state store as a batch is consumed. With a stateful operator, ``process`` must
        therefore consume the full batch exactly once, even on replay, using an untagged, idempotent write.
        """
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_tag: str) -> None:
        """Apply one micro-batch to the stored tables."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        update_writer = self.changes(stream).writeStream.outputMode("update")
        return update_writer.foreachBatch(
            lambda batch_df, batch_id: self.process(batch_df, f"batch {batch_id}")
        )
