"""Audience reports: listener profiles and play counts by listener, song and artist attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping_id,
    min_by,
    struct,
    when,
)

from tunemart.catalog.artists import has_valid_coordinates
from tunemart.functions.clock import utc_date, utc_time
from tunemart.functions.numbers import floor_to, positive_sum
from tunemart.operators.joins import lookup_join
from tunemart.operators.records import (
    distinct_plays,
    distinct_records,
    fingerprinted_plays,
    filter_not_null,
    filter_plays,
    play_and_listener_counts,
)
from tunemart.operators.song_match import SONG_JOIN_KEY, match_plays, aggregate_per_key


def build_listener_profiles(log: DataFrame) -> DataFrame:
    """Return one row per listener with activity metrics, distinct song and artist counts, and top artist."""
    user_artist_stats = (
        distinct_plays(log, *SONG_JOIN_KEY, "level", required=("userid",))
        .groupBy("userid", "artist")
        .agg(
            count("*").alias("plays"),
            count_distinct("song").alias("songs"),
            count_if(col("level") == "paid").alias("paid_plays"),
            positive_sum("length").alias("track_seconds"),
        )
    )
    has_artist = col("artist").isNotNull()
    user_stats = user_artist_stats.groupBy("userid").agg(
        F.sum("plays").alias("plays"),
        F.sum(when(has_artist, col("songs")).otherwise(0)).alias("distinct_songs"),
        count("artist").alias("distinct_artists"),
        F.sum("track_seconds").alias("track_seconds"),
        F.min(when(has_artist, struct(-col("plays"), "artist")))["artist"].alias(
            "top_artist"
        ),
        (F.sum("paid_plays") / F.sum("plays")).alias("paid_share"),
    )
    activity = (
        filter_plays(log, "userid")
        .groupBy("userid")
        .agg(
            count_distinct(utc_date("ts")).alias("active_days"),
            utc_time(F.max("ts")).alias("last_play"),
        )
    )
    return user_stats.join(activity, "userid").select(
        col("userid").alias("user_id"),
        "plays",
        "distinct_songs",
        "distinct_artists",
        "active_days",
        "last_play",
        "track_seconds",
        "top_artist",
        "paid_share",
    )


def build_audience_cube(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Build a cube of matched play and listener counts by gender, level and release decade.

    ``totalled`` is the grouping ID (gender = 4, level = 2, decade = 1), which distinguishes subtotals from nulls.
    """
    songs_with_id = filter_not_null(songs, "song_id")
    release_year = F.max(when(col("year") > 0, col("year")))
    decades = songs_with_id.groupBy("song_id").agg(
        floor_to(release_year, 10).alias("decade")
    )
    catalog = aggregate_per_key(
        lookup_join(songs_with_id, decades, ["song_id"]),
        min_by("decade", "song_id").alias("decade"),
    )
    matched = match_plays(
        fingerprinted_plays(log, "userid", *SONG_JOIN_KEY), catalog, "inner"
    )
    user_counts = (
        distinct_records(matched, "userid", "level", "decade")
        .groupBy("userid", "level", "decade")
        .count()
    )
    genders = (
        filter_plays(log, "userid")
        .groupBy("userid")
        .agg(F.max("gender").alias("gender"))
    )
    return (
        user_counts.join(genders, "userid")
        .cube("gender", "level", "decade")
        .agg(
            grouping_id().cast("int").alias("totalled"),
            F.sum("count").alias("plays"),
            count_distinct("userid").alias("listeners"),
        )
        .select("totalled", "gender", "level", "decade", "plays", "listeners")
    )


def build_artist_origin_grid(
    log: DataFrame, songs: DataFrame, cell_degrees: int = 10
) -> DataFrame:
    """Aggregate plays by the grid cell of the artist's coordinates. Plays without coordinates get a null cell."""

    def snap_to_grid(coordinate_col: str) -> Column:
        return floor_to(floor(coordinate_col), cell_degrees).cast("int")

    coordinates = F.min(struct("artist_latitude", "artist_longitude")).alias("home")
    cell_cols = {
        "cell_latitude": snap_to_grid("home.artist_latitude"),
        "cell_longitude": snap_to_grid("home.artist_longitude"),
    }
    catalog = aggregate_per_key(
        songs.filter(has_valid_coordinates()), coordinates
    ).withColumns(cell_cols)
    plays = distinct_records(
        match_plays(fingerprinted_plays(log), catalog), "userid", "artist", *cell_cols
    )
    play_count, listener_count = play_and_listener_counts()
    return plays.groupBy(*cell_cols).agg(
        play_count, count_distinct("artist").alias("artists"), listener_count
    )
