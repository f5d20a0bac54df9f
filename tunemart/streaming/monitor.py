"""Streaming hourly delivery metrics for detecting low-volume, late or invalid deliveries before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tunemart.functions.clock import DAY_MS, HOUR_MS, epoch_ms, utc_time
from tunemart.functions.numbers import floor_to
from tunemart.operators.records import is_play, missing_field_reason
from tunemart.plans.star import FACT_REQUIRED_FIELDS
from tunemart.schemas import BIGINT, TIME, columns
from tunemart.storage.parquet import rebalance_for_write
from tunemart.storage.table import Table
from tunemart.streaming.job import StreamJob


class DeliveryMonitor(StreamJob):
    """Counts delivered rows, including duplicates, by arrival hour.

    ``unloadable_plays`` counts plays the fact table would reject, and ``late_rows`` counts rows that arrived over
    a day after their event time. The counts are held in Spark's state store, which grows by one small row per hour.
    """

    OUTPUT_MODE = "complete"
    FIELDS = columns(
        delivery_hour=TIME,
        delivered_rows=BIGINT,
        plays=BIGINT,
        unloadable_plays=BIGINT,
        late_rows=BIGINT,
        oldest_event=TIME,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.hours = Table(spark, f"{root}/deliveries", self.FIELDS).create_if_missing()

    def select(self, source_df: DataFrame) -> DataFrame:
        is_unloadable = (
            is_play() & missing_field_reason(*FACT_REQUIRED_FIELDS).isNotNull()
        )
        return (
            source_df.withColumn("arrived_ms", epoch_ms("arrived_at"))
            .groupBy(floor_to("arrived_ms", HOUR_MS).alias("hour"))
            .agg(
                count("*").alias("delivered_rows"),
                count_if(is_play()).alias("plays"),
                count_if(is_unloadable).alias("unloadable_plays"),
                count_if(col("ts") < col("arrived_ms") - DAY_MS).alias("late_rows"),
                utc_time(F.min("ts")).alias("oldest_event"),
            )
            .withColumn("delivery_hour", utc_time("hour"))
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        # Spark commits its state as the batch is consumed, so a replayed batch is rewritten rather than skipped.
        self.hours.replace(rebalance_for_write(batch_df))

    def result(self) -> DataFrame:
        return self.hours.read()
