"""First-hour play metrics for new subscribers, computed from streaming subscription and play events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from tunemart.functions.clock import HOUR_MS, epoch_ms, to_partition_date, utc_time
from tunemart.functions.numbers import floor_to
from tunemart.operators.joins import lookup_join
from tunemart.operators.records import (
    PLAY_PAGE,
    SUBSCRIBE_PAGE,
    filter_not_null,
    filter_plays,
)
from tunemart.schemas import BIGINT, TIME, columns
from tunemart.streaming.dated_table import (
    DatePartitionedTable,
    DeduplicatedLog,
    prepare_log_records,
    log_schema,
    with_adjacent_days,
)
from tunemart.streaming.job import StreamJob

_EVENT_COLUMNS = ("userid", "ts", "page", "artist")
_GROUP_KEYS = ("userid", "hour")


class PlaysAfterUpgrade(StreamJob):
    """Maintains one row per upgrade. Upgrades and plays are both stored, so they can arrive in any order."""

    FIELDS = columns(
        user_id=BIGINT,
        upgraded_at=TIME,
        plays=BIGINT,
        distinct_artists=BIGINT,
        first_play_at=TIME,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.events = DeduplicatedLog(
            spark, f"{root}/events", log_schema(*_EVENT_COLUMNS)
        )
        self.upgrades = DatePartitionedTable(spark, f"{root}/upgrades", self.FIELDS)

    def select(self, source_df: DataFrame) -> DataFrame:
        return prepare_log_records(
            filter_not_null(source_df, "userid").filter(
                col("page").isin(PLAY_PAGE, SUBSCRIBE_PAGE)
            ),
            *_EVENT_COLUMNS,
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        affected_days = with_adjacent_days(self.events.add(batch_df, load_id), by=-1)
        users_df = self.events.added_by(load_id).select("userid").distinct()
        upgrades_df = (
            self.events.on_days(affected_days)
            .filter(col("page") == SUBSCRIBE_PAGE)
            .join(users_df, "userid", "left_semi")
        )
        plays_df = filter_plays(
            self.events.on_days(with_adjacent_days(affected_days, by=1))
        ).join(users_df, "userid", "left_semi")
        new_df = aggregate_plays_after_upgrade(upgrades_df, plays_df).withColumn(
            "event_date", to_partition_date(epoch_ms("upgraded_at"))
        )
        old_df = self.upgrades.on_days(affected_days).join(
            users_df.toDF("user_id"), "user_id", "left_semi"
        )
        self.upgrades.revise(old_df, new_df, self.FIELDS.names, load_id)

    def result(self) -> DataFrame:
        return self.upgrades.read()


def aggregate_plays_after_upgrade(
    upgrades_df: DataFrame, plays_df: DataFrame
) -> DataFrame:
    """Aggregate the user's plays in the hour after each distinct upgrade (end inclusive).

    Plays are joined to the user's hourly upgrade buckets, rather than to each upgrade, to avoid join
    fan-out on busy accounts. A play counts toward upgrades in the preceding hour, so it emits a positive
    delta at the start of that interval and a negative one at the end. Running sums give each upgrade's totals.
    """
    upgrades_df = upgrades_df.select(
        "userid", "ts", floor_to("ts", HOUR_MS).alias("hour")
    ).distinct()
    play_hour = floor_to("ts", HOUR_MS)
    candidate_plays_df = plays_df.withColumn(
        "hour", explode(array(play_hour - HOUR_MS, play_hour))
    )
    upgrade_hours_df = upgrades_df.select(*_GROUP_KEYS).distinct()
    play_counts_df = (
        lookup_join(candidate_plays_df, upgrade_hours_df, _GROUP_KEYS, "inner")
        .groupBy(*_GROUP_KEYS, "artist", "ts")
        .count()
    )

    # Only an artist's first play after the upgrade counts, so its interval starts no earlier than their previous play.
    previous_play_ts = lag("ts").over(
        Window.partitionBy(*_GROUP_KEYS, "artist").orderBy("ts")
    )
    artist_start_ts = greatest(col("ts") - HOUR_MS, previous_play_ts)
    artist_delta = isnotnull("artist").cast("int")
    deltas = array(
        _delta_struct(col("ts") - HOUR_MS, col("count"), lit(0)),
        _delta_struct(col("artist_from"), lit(0), artist_delta),
        _delta_struct(col("ts"), -col("count"), -artist_delta),
    )
    timeline_df = (
        play_counts_df.withColumn("artist_from", artist_start_ts)
        .select(*_GROUP_KEYS, inline(deltas))
        .unionByName(
            upgrades_df.withColumn("is_upgrade", lit(True)), allowMissingColumns=True
        )
    )

    running_window = Window.partitionBy(*_GROUP_KEYS).orderBy("ts")
    lookahead_window = (
        Window.partitionBy(*_GROUP_KEYS)
        .orderBy(desc("ts"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_play_ts = F.min(when(col("play_step") < 0, col("ts"))).over(lookahead_window)
    return (
        timeline_df.select(
            "is_upgrade",
            col("userid").alias("user_id"),
            utc_time("ts").alias("upgraded_at"),
            coalesce(F.sum("play_step").over(running_window), lit(0)).alias("plays"),
            coalesce(F.sum("artist_step").over(running_window), lit(0)).alias(
                "distinct_artists"
            ),
            utc_time(when(next_play_ts <= col("ts") + HOUR_MS, next_play_ts)).alias(
                "first_play_at"
            ),
        )
        .filter("is_upgrade")
        .drop("is_upgrade")
    )


def _delta_struct(ts: Column, play_delta: Column, artist_delta: Column) -> Column:
    return struct(
        ts.alias("ts"), play_delta.alias("play_step"), artist_delta.alias("artist_step")
    )
