"""Traffic reports: usage by time and client platform."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    floor,
    grouping_id,
    inline,
    lit,
    month,
    pmod,
    struct,
    try_add,
    try_divide,
    when,
    year,
)

from tunemart.functions.clock import HOUR_MS, SECOND_MS, utc_date, utc_month, utc_time
from tunemart.functions.numbers import floor_to, positive_sum
from tunemart.functions.text import client_platform
from tunemart.operators.joins import lookup_join
from tunemart.operators.records import (
    SESSION_KEY,
    distinct_plays,
    play_and_listener_counts,
    filter_valid_timestamps,
)
from tunemart.storage.scratch import materialize

MAX_TRACK_SECONDS = 86_400

_HOURS_PER_WEEK = 7 * 24
_EPOCH_HOUR_OF_WEEK = (
    4 * 24
)  # The Unix epoch falls on a Thursday, four days into a week that starts on Sunday.


def count_plays_by_hour_of_week(log: DataFrame) -> DataFrame:
    """Count total, free and paid plays for all 168 hours of the week, zero-filling gaps. Sunday is weekday 1."""
    hour_of_week = pmod(
        floor(col("ts") / HOUR_MS) + _EPOCH_HOUR_OF_WEEK, lit(_HOURS_PER_WEEK)
    )
    counts = (
        distinct_plays(log, "userid", "level", required=("ts",))
        .groupBy(hour_of_week.alias("slot"))
        .agg(
            count("*").alias("plays"),
            count_if(col("level") == "free").alias("free_plays"),
            count_if(col("level") == "paid").alias("paid_plays"),
            count_distinct("userid").alias("listeners"),
        )
    )
    slot = col("id")
    hour_spine = log.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).select(
        slot.alias("slot"),
        (slot / 24 + 1).cast("int").alias("weekday"),
        (slot % 24).cast("int").alias("hour"),
    )
    zero_filled_counts = hour_spine.join(counts, "slot", "left").drop("slot").fillna(0)
    return zero_filled_counts.withColumn(
        "paid_share", try_divide("paid_plays", "plays")
    )


def build_calendar_rollup(log: DataFrame) -> DataFrame:
    """Roll up exact play, listener and session counts by day, month and year, with a grand total."""
    session_days = (
        distinct_plays(
            filter_valid_timestamps(log), *SESSION_KEY, "length", required=("ts",)
        )
        .groupBy(utc_date("ts").alias("date"), *SESSION_KEY)
        .agg(count("*").alias("plays"), positive_sum("length").alias("track_seconds"))
        .withColumns(
            {"year": year("date"), "month": month("date"), "day": dayofmonth("date")}
        )
    )
    grain = lit(["day", "month", "year", "total"])[bit_count(grouping_id())]
    return (
        session_days.rollup("year", "month", "day")
        .agg(
            grain.alias("grain"),
            F.sum("plays").alias("plays"),
            count_distinct("userid").alias("listeners"),
            count_distinct(*SESSION_KEY).alias("sessions"),
            F.sum("track_seconds").alias("track_seconds"),
        )
        .select(
            "grain",
            "year",
            "month",
            "day",
            "plays",
            "listeners",
            "sessions",
            "track_seconds",
        )
    )


def compute_platform_shares(log: DataFrame) -> DataFrame:
    """Compute monthly play counts and shares by client platform, parsed from the user agent."""
    group_cols = {
        "month_start": utc_month("ts"),
        "platform": client_platform("useragent"),
    }
    plays = distinct_plays(
        filter_valid_timestamps(log).withColumns(group_cols), "userid", *group_cols
    )
    # Platform cardinality is unbounded, so join the monthly totals instead of using a window.
    counts = materialize(plays.groupBy(*group_cols).agg(*play_and_listener_counts()))
    totals = counts.groupBy("month_start").agg(F.sum("plays").alias("month_plays"))
    share = col("plays") / col("month_plays")
    return lookup_join(counts, totals, ["month_start"]).select(
        *counts.columns, share.alias("play_share")
    )


def compute_peak_concurrency(log: DataFrame) -> DataFrame:
    """Compute peak concurrent plays per hour and the time each peak was first reached.

    A play lasts for its track length, rounded down to whole seconds. A sweep line over start (+1) and
    end (-1) events gives the concurrency as a running total, avoiding pairwise comparisons.
    """
    plays = distinct_plays(
        filter_valid_timestamps(log).filter(
            col("length").between(1, MAX_TRACK_SECONDS)
        ),
        "ts",
        "length",
    )
    end_ts = try_add("ts", floor("length") * SECOND_MS)
    boundary_events = array(
        struct("ts", lit(1).alias("step")),
        struct(end_ts.alias("ts"), lit(-1).alias("step")),
    )
    deltas = (
        plays.select(inline(boundary_events))
        .groupBy("ts")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("started"))
    )
    hourly_stats = (
        deltas.withColumn("hour", floor_to("ts", HOUR_MS))
        .withColumn(
            "gain", F.sum("step").over(Window.partitionBy("hour").orderBy("ts"))
        )
        .groupBy("hour")
        .agg(
            F.sum("started").alias("plays_started"),
            F.sum("step").alias("net_gain"),
            F.min(when(col("started") > 0, struct(-col("gain"), "ts", "gain"))).alias(
                "peak"
            ),
        )
    )
    active_at_hour_start = F.sum("net_gain").over(Window.orderBy("hour")) - col(
        "net_gain"
    )  # One row per hour.
    return hourly_stats.select(
        utc_time("hour").alias("hour_start"),
        "plays_started",
        (active_at_hour_start + col("peak.gain")).alias("peak_plays"),
        utc_time("peak.ts").alias("peak_at"),
    ).filter(col("plays_started") > 0)
