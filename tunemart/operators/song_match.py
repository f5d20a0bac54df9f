"""Match plays to the song catalog on artist, title and length, since the event log has no song ID.

Prefer matching plays right after the scan, before deduplication, to keep titles out of later
shuffles. If the catalog is too large to broadcast, the join salts its hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tunemart.functions.numbers import drop_fraction
from tunemart.operators.joins import salted_lookup_join
from tunemart.operators.records import filter_not_null

SONG_JOIN_KEY = ("artist", "song", "length")


def rename_to_join_key(songs: DataFrame) -> DataFrame:
    """Rename the catalog's three join key columns to match the event log."""
    return songs.withColumnsRenamed(
        {"artist_name": "artist", "title": "song", "duration": "length"}
    )


def truncate_length_to_seconds(df: DataFrame) -> DataFrame:
    """Truncate play or song lengths to whole seconds, which is how the warehouse compares them."""
    length_col = "length" if "length" in df.columns else "duration"
    return df.withColumn(length_col, drop_fraction(length_col))


def aggregate_per_key(songs: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the catalog to one row per join key, so duplicate songs cannot cause join fan-out."""
    return rename_to_join_key(songs).groupBy(*SONG_JOIN_KEY).agg(*aggregates)


def song_id_per_key(songs: DataFrame) -> DataFrame:
    """Return the smallest ``song_id`` for each join key.

    Already aggregated input is returned unchanged, so a job can aggregate once and reuse the result across joins.
    """
    if songs.columns == [*SONG_JOIN_KEY, "song_id"]:
        return songs
    return aggregate_per_key(
        filter_not_null(songs, "song_id"), F.min("song_id").alias("song_id")
    )


def count_matches_per_key(songs: DataFrame) -> DataFrame:
    """Count the song records for each join key as ``matches``."""
    return aggregate_per_key(songs, count("*").alias("matches"))


def fact_rows() -> Column:
    """Return the number of rows a left join produces for a play: ``matches``, or 1 if it is unmatched."""
    return coalesce("matches", lit(1))


def match_plays(
    plays: DataFrame,
    catalog: DataFrame,
    how: str = "left",
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Join plays to a catalog whose join key columns are named as in the event log."""
    return salted_lookup_join(plays, catalog, SONG_JOIN_KEY, "ts", how, sampled_from)


def with_all_matches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join plays to all matching song records. Unmatched plays get null ``song_id`` and ``artist_id``."""
    return match_plays(
        plays, rename_to_join_key(songs).select(*SONG_JOIN_KEY, "song_id", "artist_id")
    )


def with_song_id(
    plays: DataFrame,
    songs: DataFrame,
    how: str = "left",
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Add a single ``song_id`` to each play. Unmatched plays get null, or are dropped by an inner join."""
    return match_plays(plays, song_id_per_key(songs), how, sampled_from)
