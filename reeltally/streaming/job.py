"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltally.sources.batch_table import BatchTable
from reeltally.sources.tables import stream_table


class StreamJob(ABC):
    """Reads one raw table as a stream and maintains output tables under ``location``.

    Spark logs each micro-batch's input files in ``location``/checkpoint before processing it, and
    on restart replays an unfinished batch with the same number and rows. Each table commits a
    batch number only once, which gives exactly-once semantics.

    Attributes:
        table: The name of the raw source table.
        stateful: Whether ``prepare`` aggregates. If so, batches contain only the updated groups.
    """

    table: str
    stateful = False

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the raw stream into the rows passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write a micro-batch to the tables. Must be idempotent, even after a partial write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the output tables."""

    def start(self, data_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` like "1 minute", or ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_table(self.spark, data_dir, self.table))
            .writeStream.outputMode("update" if self.stateful else "append")
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, data_dir: str) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        self.start(data_dir).awaitTermination()
        return self.result()


def store_changes(table: BatchTable, changes_df: DataFrame, batch_no: int) -> DataFrame:
    """Append a stateful job's micro-batch to a table and read the stored batch back."""
    if not table.append(changes_df, batch_no):
        # A replayed batch must still be evaluated so that Spark commits its state store.
        changes_df.write.format("noop").mode("append").save()
    return table.read_batch(batch_no)
