"""Streaming sessionization of each user's plays. A gap of more than 30 minutes starts a new session."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tunemart.functions.clock import MINUTE_MS, to_partition_date, utc_time
from tunemart.functions.numbers import floor_to, positive_sum
from tunemart.operators.records import filter_plays
from tunemart.schemas import BIGINT, DOUBLE, columns
from tunemart.streaming.dated_table import (
    DAY,
    DatePartitionedTable,
    DeduplicatedLog,
    prepare_log_records,
    log_schema,
    with_adjacent_days,
)
from tunemart.streaming.job import StreamJob

SESSION_GAP_MS = 30 * MINUTE_MS


class ListeningSessions(StreamJob):
    """Maintains one row per session, including open sessions. A late play can extend a session or merge two.

    Sessions are partitioned by end date, so a batch can only affect its own users' sessions from the
    day before its earliest play onward. Only partitions containing a changed session are rewritten.
    """

    FIELDS = columns(
        userid=BIGINT,
        first_ts=BIGINT,
        last_ts=BIGINT,
        plays=BIGINT,
        track_seconds=DOUBLE,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.plays = DeduplicatedLog(
            spark, f"{root}/plays", log_schema("userid", "ts", "length")
        )
        self.spells = DatePartitionedTable(spark, f"{root}/spells", self.FIELDS, DAY)

    def select(self, source_df: DataFrame) -> DataFrame:
        return prepare_log_records(
            filter_plays(source_df, "userid"), "userid", "ts", "length"
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        play_days = self.plays.add(batch_df, load_id)
        if not play_days:
            return
        affected_days = play_days | self.spells.days_from(
            min(with_adjacent_days(play_days, by=-1))
        )
        # A user's plays in one 30-minute bucket always share a session, so pre-aggregate to at most 48 rows a day.
        partial_sessions_df = (
            self.plays.added_by(load_id)
            .groupBy("userid", floor_to("ts", SESSION_GAP_MS).alias("half_hour"))
            .agg(F.min("ts"), F.max("ts"), count("*"), positive_sum("length"))
            .drop("half_hour")
        )
        old_df = self.spells.on_days(affected_days).join(
            partial_sessions_df, "userid", "left_semi"
        )
        merged_df = _merge_sessions(
            old_df.select(*self.FIELDS.names).union(partial_sessions_df)
        )
        new_df = merged_df.withColumn("event_date", to_partition_date("last_ts"))
        self.spells.revise(old_df, new_df, ("userid", "first_ts", "plays"), load_id)

    def result(self) -> DataFrame:
        return self.spells.read().select(
            col("userid").alias("user_id"),
            utc_time("first_ts").alias("started_at"),
            utc_time("last_ts").alias("ended_at"),
            "plays",
            "track_seconds",
        )


def _merge_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("userid").orderBy("first_ts")
    previous_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_ts") - previous_end_ts > SESSION_GAP_MS
    return (
        partial_sessions_df.withColumn("starts_anew", is_new_session)
        .withColumn("spell", count_if("starts_anew").over(user_window))
        .groupBy("userid", "spell")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("plays").alias("plays"),
            F.sum("track_seconds").alias("track_seconds"),
        )
    )
