"""Popularity reports: song and artist charts, and the catalog's long-tail distribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    date_add,
    desc,
    lit,
    struct,
    try_divide,
)

from tunemart.functions.clock import utc_week, year_and_month
from tunemart.operators.joins import lookup_join
from tunemart.operators.ordered import top_n_per_group, with_global_row_number
from tunemart.operators.records import (
    distinct_plays,
    distinct_records,
    fingerprinted_plays,
    filter_not_null,
    play_and_listener_counts,
    filter_valid_timestamps,
)
from tunemart.operators.song_match import SONG_JOIN_KEY, song_id_per_key, with_song_id
from tunemart.storage.scratch import materialize


def build_monthly_song_chart(
    log: DataFrame, songs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each month's most played catalog songs, taking title and artist from each song's latest record."""
    matched = with_song_id(
        fingerprinted_plays(filter_valid_timestamps(log), *SONG_JOIN_KEY),
        songs,
        "inner",
    )
    plays = distinct_records(matched, "ts", "userid", "song_id")
    counts = plays.groupBy(*year_and_month("ts"), "song_id").agg(
        *play_and_listener_counts()
    )
    chart = top_n_per_group(
        counts, ["year", "month"], _order_by_plays_desc("song_id"), top_n, "chart_rank"
    )
    latest_songs = songs.groupBy("song_id").agg(
        F.max(struct("arrived_at", "title", "artist_name")).alias("record")
    )
    return chart.join(latest_songs, "song_id").select(
        "year",
        "month",
        "chart_rank",
        "song_id",
        "record.title",
        "record.artist_name",
        "plays",
        "listeners",
    )


def build_weekly_artist_chart(log: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank each week's most played artists and include their previous week's rank among all artists.

    The previous rank is computed by counting higher-ranked artists, which avoids a full sort of each week.
    """
    plays = distinct_plays(filter_valid_timestamps(log), required=("ts", "artist"))
    counts = materialize(
        plays.groupBy(utc_week("ts").alias("week_start"), "artist").agg(
            count("*").alias("plays")
        )
    )
    totals = counts.groupBy("week_start").agg(F.sum("plays").alias("week_plays"))
    chart = top_n_per_group(
        counts, ["week_start"], _order_by_plays_desc("artist"), top_n, "chart_rank"
    )

    sort_key = struct((-col("plays")).alias("fewer"), "artist")
    previous_week = counts.select(
        date_add("week_start", 7).alias("week_start"),
        "artist",
        sort_key.alias("standing"),
    )
    all_sort_keys = previous_week.select("week_start", col("standing").alias("rival"))
    chart_sort_keys = previous_week.join(chart, ["week_start", "artist"], "left_semi")
    previous_ranks = (
        lookup_join(all_sort_keys, chart_sort_keys, ["week_start"], "inner")
        .filter(col("rival") <= col("standing"))
        .groupBy("week_start", "artist")
        .agg(count("*").alias("previous_rank"))
    )
    return (
        chart.join(totals, "week_start")
        .join(previous_ranks, ["week_start", "artist"], "left")
        .select(
            "week_start",
            "chart_rank",
            "artist",
            "plays",
            (col("plays") / col("week_plays")).alias("play_share"),
            "previous_rank",
            (col("previous_rank") - col("chart_rank")).alias("rank_gain"),
        )
    )


def rank_artists_by_location(log: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the most played artists per listener location. ``lift`` is the ratio of local to overall play share."""
    plays = distinct_plays(log, "userid", required=("location", "artist"))
    counts = materialize(
        plays.groupBy("location", "artist").agg(*play_and_listener_counts())
    )
    location_totals = counts.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    artist_totals = counts.groupBy("artist").agg(F.sum("plays").alias("artist_plays"))
    overall_share = col("artist_plays") / counts.agg(F.sum("plays")).scalar()
    top_artists = top_n_per_group(
        counts, ["location"], _order_by_plays_desc("artist"), top_n, "local_rank"
    )
    return lookup_join(
        top_artists.join(location_totals, "location"), artist_totals, ["artist"]
    ).select(
        "location",
        "local_rank",
        "artist",
        "plays",
        "listeners",
        (col("plays") / col("location_plays") / overall_share).alias("lift"),
    )


def compute_long_tail(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the play count, popularity rank and cumulative play share of every catalog song."""
    counts_by_key = (
        distinct_plays(log, required=SONG_JOIN_KEY)
        .groupBy(*SONG_JOIN_KEY)
        .agg(count("*").alias("plays"))
    )
    matched_counts = counts_by_key.join(
        song_id_per_key(songs), list(SONG_JOIN_KEY)
    ).select("song_id", "plays")
    zero_filled_counts = matched_counts.union(songs.select("song_id", lit(0)))
    counts = materialize(
        filter_not_null(zero_filled_counts, "song_id")
        .groupBy("song_id")
        .agg(F.sum("plays").alias("plays"))
    )

    # Group songs into tiers by play count. N plays yield at most sqrt(2N) tiers, so a single-partition window is safe.
    cumulative_window = Window.orderBy(desc("plays"))
    tier_plays = col("plays") * col("count")
    tiers = (
        counts.groupBy("plays")
        .count()
        .select(
            "plays",
            F.sum("count").over(cumulative_window).alias("last_rank"),
            F.sum(tier_plays).over(cumulative_window).alias("plays_to_last_rank"),
            F.sum(tier_plays).over(Window.partitionBy()).alias("all_plays"),
        )
    )
    ranked = lookup_join(
        with_global_row_number(
            counts, _order_by_plays_desc("song_id"), "popularity_rank"
        ),
        tiers,
        ["plays"],
    )
    cumulative_plays = col("plays_to_last_rank") - (
        col("last_rank") - col("popularity_rank")
    ) * col("plays")
    return ranked.select(
        "song_id",
        "plays",
        "popularity_rank",
        try_divide(cumulative_plays, "all_plays").alias("cumulative_share"),
    )


def _order_by_plays_desc(tiebreaker: str) -> list[Column]:
    return [desc("plays"), asc(tiebreaker)]
