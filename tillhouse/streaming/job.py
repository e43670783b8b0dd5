"""Base class for streaming jobs, which run with a processing-time or available-now trigger."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.workspace import ScratchTables


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder and resumes from that checkpoint."""

    name: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.scratch = ScratchTables(spark)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless transformations in the streaming plan, where they can prune the scan."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. Implementations must be idempotent."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval``, such as ``10 seconds``.

        Without an interval, the query processes all available input and then stops.
        """
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.apply)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{self.name}"
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()
