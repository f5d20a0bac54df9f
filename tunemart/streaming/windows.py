"""Streaming event-time window aggregations: hourly play counts and 24-hour trending songs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    try_add,
)

from tunemart.functions.clock import DAY_MS, HOUR_MS, to_partition_date, utc_time
from tunemart.functions.numbers import floor_to, positive_sum
from tunemart.operators.ordered import top_n_per_group
from tunemart.operators.records import TRACK_KEY, filter_plays
from tunemart.schemas import BIGINT, DOUBLE, INT, TEXT, TIME, columns
from tunemart.session import run_concurrently
from tunemart.sources.deliveries import SCHEMAS
from tunemart.storage.parquet import rebalance_for_write
from tunemart.storage.table import Table
from tunemart.streaming.dated_table import (
    DatePartitionedTable,
    DeduplicatedLog,
    prepare_log_records,
    log_schema,
    with_adjacent_days,
)
from tunemart.streaming.job import StreamJob


class HourlyPlays(StreamJob):
    """Counts deduplicated plays by hour and level. Rows more than ``lateness_hours`` late are written to ``too_late``.

    Lateness is based on each row's arrival time, so the counts do not depend on micro-batch boundaries.
    """

    MEASURES = columns(plays=BIGINT, anonymous_plays=BIGINT, track_seconds=DOUBLE)

    def __init__(
        self, spark: SparkSession, root: str, lateness_hours: int = 24
    ) -> None:
        super().__init__(spark, root)
        self.plays = DeduplicatedLog(
            spark, f"{root}/plays", log_schema("ts", "level", "userid", "length")
        )
        self.hours = DatePartitionedTable(
            spark,
            f"{root}/hours",
            columns(*columns(hour_start=TIME, level=TEXT), *self.MEASURES),
        )
        self.too_late = Table(
            spark, f"{root}/too_late", SCHEMAS["log_records"]
        ).create_if_missing()
        self._lateness_ms = lateness_hours * HOUR_MS

    def select(self, source_df: DataFrame) -> DataFrame:
        return filter_plays(source_df, "ts")

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        deadline = utc_time(try_add("ts", lit(self._lateness_ms)))
        is_late = coalesce(col("arrived_at") > deadline, lit(False))
        on_time_df = prepare_log_records(
            batch_df.filter(~is_late), "ts", "level", "userid", "length"
        )
        self.too_late.compact()
        affected_days, _ = run_concurrently(
            self.spark,
            lambda: self.plays.add(on_time_df, load_id),
            lambda: self.too_late.append(
                rebalance_for_write(batch_df.filter(is_late)), load_id
            ),
        )

        group_keys = ("event_date", "hour_start", "level")
        increments_df = (
            self.plays.added_by(load_id)
            .withColumn("hour_start", utc_time(floor_to("ts", HOUR_MS)))
            .groupBy(*group_keys)
            .agg(count("*"), count_if(isnull("userid")), positive_sum("length"))
        )
        existing_df = self.hours.on_days(affected_days).select(
            *group_keys, *self.MEASURES.names
        )
        totals_df = (
            existing_df.union(increments_df)
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in self.MEASURES.names))
        )
        self.hours.replace_days(totals_df, affected_days, load_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class TrendingSongs(StreamJob):
    """Ranks the most played tracks in 24-hour windows that slide every six hours.

    Each batch appends play counts per six-hour slot and track. Every window the batch could affect,
    however old, is then re-ranked from those pre-aggregated counts rather than from individual plays.
    """

    SLIDE_MS = 6 * HOUR_MS
    FIELDS = columns(
        window_start=TIME, chart_rank=INT, artist=TEXT, song=TEXT, plays=BIGINT
    )

    def __init__(self, spark: SparkSession, root: str, size: int = 5) -> None:
        super().__init__(spark, root)
        self.plays = DeduplicatedLog(
            spark, f"{root}/plays", log_schema("ts", *TRACK_KEY)
        )
        self.slots = DatePartitionedTable(
            spark,
            f"{root}/slots",
            columns(slot=BIGINT, artist=TEXT, song=TEXT, count=BIGINT),
        )
        self.chart = DatePartitionedTable(spark, f"{root}/chart", self.FIELDS)
        self._size = size

    def select(self, source_df: DataFrame) -> DataFrame:
        return prepare_log_records(
            filter_plays(source_df, *TRACK_KEY), "ts", *TRACK_KEY
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        start_days = with_adjacent_days(self.plays.add(batch_df, load_id), by=-1)
        slot = floor_to("ts", self.SLIDE_MS).alias("slot")
        self.slots.append(
            self.plays.added_by(load_id)
            .groupBy("event_date", slot, *TRACK_KEY)
            .count(),
            load_id,
        )
        window_starts = sequence(
            col("slot") - (DAY_MS - self.SLIDE_MS), "slot", lit(self.SLIDE_MS)
        )
        window_counts_df = (
            self.slots.on_days(with_adjacent_days(start_days, by=1))
            .withColumn("start", explode(window_starts))
            .groupBy("start", *TRACK_KEY)
            .agg(F.sum("count").alias("plays"))
        )
        top_tracks_df = top_n_per_group(
            window_counts_df,
            ["start"],
            [desc("plays"), *TRACK_KEY],
            self._size,
            "chart_rank",
        )
        chart_df = top_tracks_df.withColumns(
            {
                "window_start": utc_time("start"),
                "event_date": to_partition_date("start"),
            }
        )
        self.chart.replace_days(chart_df, start_days, load_id)

    def result(self) -> DataFrame:
        return self.chart.read()
