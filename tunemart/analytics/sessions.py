"""Session reports. Sessions are keyed by user ID and session ID, since session IDs are not unique across users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_add,
    try_subtract,
    when,
)

from tunemart.functions.clock import HOUR_MS, utc_month, utc_time
from tunemart.functions.numbers import floor_to
from tunemart.operators.ordered import with_next, with_running_total
from tunemart.operators.records import (
    SESSION_KEY,
    distinct_records,
    filter_not_null,
    is_play,
    filter_valid_timestamps,
)
from tunemart.storage.scratch import materialize

# The relative rank error of percentile_approx is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def summarize_sessions(log: DataFrame) -> DataFrame:
    """Return each session's time range, entry and exit pages, and record, play, error and artist counts."""
    records = distinct_records(
        filter_not_null(log, *SESSION_KEY, "ts"),
        *SESSION_KEY,
        "ts",
        "iteminsession",
        "page",
        "status",
        "artist",
    )
    sort_key = struct("ts", "iteminsession", "page")
    return records.groupBy(
        col("userid").alias("user_id"), col("sessionid").alias("session_id")
    ).agg(
        utc_time(F.min("ts")).alias("started_at"),
        utc_time(F.max("ts")).alias("ended_at"),
        count("*").alias("records"),
        count_if(is_play()).alias("plays"),
        count_if(col("status") >= 400).alias("errors"),
        count_distinct(when(is_play(), col("artist"))).alias("distinct_artists"),
        F.min(sort_key)["page"].alias("entry_page"),
        F.max(sort_key)["page"].alias("exit_page"),
    )


def estimate_duration_percentiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles by start month and subscription status, using bounded-size sketches."""
    sessions = _aggregate_session_bounds(
        filter_valid_timestamps(log),
        bool_or(col("level").eqNullSafe("paid")).alias("paid"),
    )
    duration_percentiles = percentile_approx(
        try_subtract("end", "start"), [p / 100 for p in percentiles], _SKETCH_ACCURACY
    )
    return (
        sessions.groupBy(utc_month("start").alias("month_start"), "paid")
        .agg(count("*").alias("sessions"), duration_percentiles.alias("spans"))
        .select(
            "*",
            inline(arrays_zip(lit(list(percentiles)), "spans")).alias(
                "percentile", "span_ms"
            ),
        )
        .select("month_start", "paid", "percentile", "sessions", "span_ms")
    )


def find_concurrent_sessions(log: DataFrame) -> DataFrame:
    """Find accounts with concurrent sessions and return their overlapping session count and peak concurrency.

    A sweep line avoids pairwise comparisons. The running count of open sessions gives the peak, and
    a session has no overlap if that count is one at its start and the next event is its end.
    """
    boundary_events = array(
        struct(col("start").alias("ts"), lit(True).alias("opens")),
        struct(try_add("end", lit(1)).alias("ts"), lit(False).alias("opens")),
    )
    boundary_counts = materialize(
        _aggregate_session_bounds(log)
        .select("userid", inline(boundary_events))
        .groupBy("userid", "ts")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    hour = floor_to("ts", HOUR_MS)
    running_counts = with_running_total(
        boundary_counts, ["userid"], ["ts"], hour, col("opened") - col("closed"), "open"
    )
    has_no_overlap = (
        (col("opened") == 1) & (col("open") == 1) & (col("next.closed") == 1)
    )
    return (
        with_next(running_counts, ["userid"], ["ts"], hour, ["closed"])
        .groupBy(col("userid").alias("user_id"))
        .agg(
            F.sum("opened").alias("sessions"),
            (F.sum("opened") - count_if(has_no_overlap)).alias("overlapping_sessions"),
            F.max("open").alias("peak_sessions"),
            utc_time(min_by("ts", struct(-col("open"), "ts"))).alias("peak_at"),
        )
        .filter(col("peak_sessions") > 1)
    )


def _aggregate_session_bounds(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    sessions = filter_not_null(log, *SESSION_KEY, "ts").groupBy(*SESSION_KEY)
    return sessions.agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), *extra_aggs
    )
