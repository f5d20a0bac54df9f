"""Engagement reports: active users, retention, streaks and subscriptions.

Most reports first deduplicate the log to one row per user and day. This bounds each user's window
partition by the number of days, regardless of play volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    min_by,
    nullif,
    row_number,
    sequence,
    stack,
    struct,
    trunc,
    try_subtract,
    unix_date,
    when,
)

from tunemart.functions.clock import HOUR_MS, utc_date, utc_month, utc_week
from tunemart.functions.numbers import sum_if
from tunemart.operators.joins import lookup_join, union_with_label
from tunemart.operators.records import (
    OFFER_PAGE,
    SUBSCRIBE_PAGE,
    filter_not_null,
    filter_plays,
    filter_valid_timestamps,
)
from tunemart.storage.scratch import materialize


def rolling_active_users(log: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users, new users and stickiness for each active date.

    On any date, only a user's most recent active day is counted. Each active day therefore covers
    the interval until that user's next one, so sums can replace windowed distinct counts.
    """
    user_window = Window.partitionBy("userid").orderBy("date")
    interval_days = least(datediff(lead("date").over(user_window), "date"), lit(28))
    intervals = (
        _get_active_days(log)
        .select(
            "date",
            interval_days.alias("days"),
            (row_number().over(user_window) == 1).alias("is_first"),
        )
        .groupBy("date", "days", "is_first")
        .count()
    )
    days_since_active = col("age")
    return (
        intervals.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("date", days_since_active).alias("activity_date"))
        .agg(
            sum_if(days_since_active == 0, "count").alias("daily_users"),
            sum_if(days_since_active < 7, "count").alias("users_7d"),
            F.sum("count").alias("users_28d"),
            sum_if((days_since_active == 0) & col("is_first"), "count").alias(
                "new_users"
            ),
        )
        .filter(col("daily_users") > 0)
        .withColumn("stickiness", col("daily_users") / col("users_28d"))
    )


def compute_weekly_retention(log: DataFrame) -> DataFrame:
    """Compute weekly retention for listener cohorts defined by the week of their first play."""
    user_weeks = (
        filter_plays(filter_valid_timestamps(log), "userid")
        .select("userid", utc_week("ts").alias("week"))
        .distinct()
    )
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("userid"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def streaks(log: DataFrame) -> DataFrame:
    """Return each listener's longest streak of consecutive active days (earliest on ties) and longest gap."""
    user_window = Window.partitionBy("userid").orderBy("date")
    gap_days = nullif(datediff("date", lag("date").over(user_window)) - 1, lit(0))
    user_streaks = (
        _get_active_days(log)
        .withColumns(
            {
                "streak": unix_date("date") - row_number().over(user_window),
                "pause": gap_days,
            }
        )
        .groupBy("userid", "streak")
        .agg(
            count("*").cast("int").alias("days"),
            F.min("date").alias("start"),
            F.max("pause").alias("pause"),
        )
    )
    return user_streaks.groupBy(col("userid").alias("user_id")).agg(
        count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        min_by("start", struct(-col("days"), "start")).alias("longest_start"),
        F.max("pause").alias("longest_pause_days"),
    )


def build_subscription_funnel(log: DataFrame) -> DataFrame:
    """Count users who go on to view the offer, subscribe and make a paid play, by month of first free play.

    Only each user's first free play and last paid play are needed, so individual plays are never joined.
    """
    events = filter_not_null(filter_valid_timestamps(log), "userid")
    play_times = (
        filter_plays(events)
        .groupBy("userid")
        .agg(
            F.min(when(col("level") == "free", col("ts"))).alias("began"),
            F.max(when(col("level") == "paid", col("ts"))).alias("last_paid"),
        )
    )
    free_listeners = materialize(filter_not_null(play_times, "began")).withColumn(
        "reached", col("began")
    )
    offer_viewers = _join_next_funnel_step(free_listeners, events, OFFER_PAGE)
    subscribers = _join_next_funnel_step(offer_viewers, events, SUBSCRIBE_PAGE)

    steps = {
        "free_listeners": free_listeners,
        "viewed_offer": offer_viewers,
        "subscribed": subscribers,
    }
    subscribed_at = when(col("step") == "subscribed", col("reached"))
    return (
        union_with_label(steps, "step")
        .groupBy(utc_month("began").alias("cohort_month"))
        .agg(
            *(count_if(col("step") == name).alias(name) for name in steps),
            count_if(col("last_paid") > subscribed_at).alias("played_paid"),
            avg(try_subtract(subscribed_at, "began") / HOUR_MS).alias(
                "mean_hours_to_subscribe"
            ),
        )
    )


def compute_subscriber_movements(level_history: DataFrame) -> DataFrame:
    """Compute subscriber gains and losses from the subscription level history, for each month with a change.

    ``paying_at_end`` is the running total of ``first_seen_paying`` plus ``upgrades`` minus ``downgrades``.
    """
    gain_type = when(col("version") == 1, "first_seen_paying").otherwise("upgrades")
    movements = stack(
        lit(2), gain_type, "valid_from", lit("downgrades"), "valid_to"
    ).alias("movement", "moved_at")
    movement_types = ("first_seen_paying", "upgrades", "downgrades")
    net_gain = col("first_seen_paying") + col("upgrades") - col("downgrades")
    return (
        filter_not_null(
            level_history.filter(col("level") == "paid").select(movements), "moved_at"
        )
        .groupBy(trunc("moved_at", "month").alias("month_start"))
        .agg(
            *(
                count_if(col("movement") == movement_type).alias(movement_type)
                for movement_type in movement_types
            )
        )
        .withColumn(
            "paying_at_end", F.sum(net_gain).over(Window.orderBy("month_start"))
        )  # One row per month.
    )


def _join_next_funnel_step(users: DataFrame, events: DataFrame, page: str) -> DataFrame:
    page_views = lookup_join(
        events.filter(col("page") == page), users, ["userid"], "inner"
    )
    subsequent_views = page_views.filter(col("ts") > col("reached"))
    return subsequent_views.groupBy("userid", "began", "last_paid").agg(
        F.min("ts").alias("reached")
    )


def _get_active_days(log: DataFrame) -> DataFrame:
    return (
        filter_plays(filter_valid_timestamps(log), "userid")
        .select("userid", utc_date("ts").alias("date"))
        .distinct()
    )
