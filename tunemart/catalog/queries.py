"""Catalog queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.catalog import artists, matching
from tunemart.catalog.songs import SongCatalog, join_plays_as_of, build_version_history
from tunemart.sources.deliveries import read_log, read_songs
from tunemart.sources.feeds import SONGS
from tunemart.sources.raw_files import read_texts
from tunemart.storage.scratch import create_scratch_folder
from tunemart.storage.table import overwrite_table


def songs_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from typed song records, then upsert the raw song files into it."""
    catalog = SongCatalog(spark, create_scratch_folder(spark, "catalog"))
    catalog.merge_records(read_songs(spark, data_dir))
    catalog.merge_files(read_texts(spark, data_dir, SONGS))
    return catalog.read()


def songs_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 song dimension, with a validity period for each version."""
    return overwrite_table(
        build_version_history(read_songs(spark, data_dir)),
        create_scratch_folder(spark, "versions"),
    )


def songplays_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to the song version that was current at play time."""
    return join_plays_as_of(read_log(spark, data_dir), read_songs(spark, data_dir))


def artists_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an artist dimension with one canonical row per artist id."""
    return overwrite_table(
        artists.build_canonical_artists(read_songs(spark, data_dir)),
        create_scratch_folder(spark, "artists"),
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mapping from artist id to identity group, linking ids that share a name."""
    return overwrite_table(
        artists.resolve_artist_identities(read_songs(spark, data_dir)),
        create_scratch_folder(spark, "acts"),
    )


def unmatched_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays with no catalog match and the join key that failed."""
    return matching.classify_unmatched_plays(
        read_log(spark, data_dir), read_songs(spark, data_dir)
    )


def tolerant_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match plays to songs, ignoring case, spacing, Unicode form and small duration differences."""
    return matching.match_songs_with_tolerance(
        read_log(spark, data_dir), read_songs(spark, data_dir)
    )


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog song for each misspelled title in the log."""
    return matching.suggest_title_corrections(
        read_log(spark, data_dir), read_songs(spark, data_dir)
    )
