"""Diagnostics for unmatched plays, and approximate matching against the song catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from tunemart.functions.text import match_form
from tunemart.operators.edit_distance import edit_distance_join
from tunemart.operators.joins import lookup_join
from tunemart.operators.nearest import with_nearest
from tunemart.operators.records import (
    TRACK_KEY,
    distinct_plays,
    distinct_records,
    fingerprinted_plays,
    filter_not_null,
    play_and_listener_counts,
)
from tunemart.operators.song_match import SONG_JOIN_KEY, rename_to_join_key, match_plays


def classify_unmatched_plays(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Count unmatched plays by artist, title and the first of the three join keys that fails to match."""
    catalog = rename_to_join_key(songs)
    plays = match_plays(
        fingerprinted_plays(log), catalog.select(*SONG_JOIN_KEY).distinct(), "left_anti"
    )
    has_null_key = isnull("artist") | isnull("song") | isnull("length")
    unmatched = (
        distinct_records(plays, "userid", *SONG_JOIN_KEY)
        .groupBy(*TRACK_KEY, has_null_key.alias("incomplete"))
        .agg(*play_and_listener_counts())
    )
    reason = (
        when(col("incomplete"), "missing_field")
        .when(~col("artist_known"), "unknown_artist")
        .when(~col("title_known"), "unknown_title")
        .otherwise("other_duration")
    )
    flagged = _with_match_flag(unmatched, catalog, ("artist",), "artist_known")
    flagged = _with_match_flag(flagged, catalog, TRACK_KEY, "title_known")
    return flagged.select(*TRACK_KEY, reason.alias("reason"), "plays", "listeners")


def match_songs_with_tolerance(
    log: DataFrame, songs: DataFrame, tolerance_seconds: float = 2.0
) -> DataFrame:
    """Match each played (artist, title, length) to a song, ignoring case, spacing and Unicode form.

    Selects the song with the nearest duration within the tolerance. ``exact_match`` indicates
    whether the exact join would also have found a song.
    """
    normalized_keys = {
        "artist_form": match_form("artist"),
        "song_form": match_form("song"),
    }
    catalog = filter_not_null(rename_to_join_key(songs), "song_id", *SONG_JOIN_KEY)
    play_counts = (
        distinct_plays(log, required=SONG_JOIN_KEY)
        .groupBy(*SONG_JOIN_KEY)
        .agg(count("*").alias("plays"))
    )
    matched = with_nearest(
        play_counts.withColumns(normalized_keys),
        catalog.withColumns(normalized_keys),
        list(normalized_keys),
        "length",
        "song_id",
        tolerance_seconds,
    )
    return _with_match_flag(
        matched.drop(*normalized_keys), catalog, SONG_JOIN_KEY, "exact_match"
    )


def suggest_title_corrections(
    log: DataFrame, songs: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each unmatched title, return the same artist's closest catalog title within ``max_edits`` edits."""
    play_counts = (
        distinct_plays(log, required=TRACK_KEY)
        .groupBy(*TRACK_KEY)
        .agg(count("*").alias("plays"))
    )
    unmatched = play_counts.join(
        rename_to_join_key(songs).select(*TRACK_KEY).distinct(),
        list(TRACK_KEY),
        "left_anti",
    )
    titles = (
        filter_not_null(songs, "song_id", "artist_name", "title")
        .groupBy(col("artist_name").alias("artist"), "title")
        .agg(F.min("song_id").alias("song_id"))
    )
    return (
        edit_distance_join(unmatched, titles, ["artist"], "song", "title", max_edits)
        .groupBy(*TRACK_KEY, "plays")
        .agg(F.min(struct("distance", "song_id", "title")).alias("best"))
        .select(*TRACK_KEY, "best.song_id", "best.title", "best.distance", "plays")
    )


def _with_match_flag(
    df: DataFrame, catalog: DataFrame, join_keys: tuple[str, ...], flag_col: str
) -> DataFrame:
    catalog_keys = catalog.select(*join_keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, catalog_keys, join_keys).fillna(False, [flag_col])
