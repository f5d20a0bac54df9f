"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``.

    On restart, Spark replays the unfinished micro-batch with the same batch id. That id is the load
    id for every table the batch writes, so writes that were already committed are not applied again.
    """

    OUTPUT_MODE = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def select(self, source_df: DataFrame) -> DataFrame:
        """Define the streaming transformation. Its filters and projections are pushed down to the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Update the job's tables with one micro-batch of output from ``select``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def start(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, running every ``trigger_interval`` or, by default, until caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.select(source_df)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
            )
            .outputMode(self.OUTPUT_MODE)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(source_df).awaitTermination()
        return self.result()
