"""Definitions of the seven warehouse tables and the transformations from staging to the star schema.

The warehouse stores whole numbers, so plays are matched to songs on duration in whole seconds. Input
is not deduplicated: duplicate plays produce duplicate fact rows, while dimensions hold distinct rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, when
from pyspark.sql.types import StructType

from tunemart.functions.clock import calendar_fields, utc_second
from tunemart.functions.keys import play_id
from tunemart.functions.numbers import whole_number
from tunemart.operators.records import missing_field_reason, filter_plays
from tunemart.operators.song_match import truncate_length_to_seconds, with_all_matches
from tunemart.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    LOG_FIELDS,
    LOG_RECORD,
    SONG_RECORD,
    TEXT,
    TIME,
    USER,
    WHOLE_DECIMAL,
    columns,
)
from tunemart.sources.raw_files import SOURCE_LOCATION


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. Loads enforce ``not_null``; ``primary_key`` is only audited."""

    schema: StructType
    not_null: tuple[str, ...] = ()
    primary_key: str | None = None


def _build_staging_spec(record_schema: StructType) -> TableSpec:
    fields = columns(
        **{
            field.name: WHOLE_DECIMAL if field.dataType == DOUBLE else field.dataType
            for field in record_schema
        }
    )
    return TableSpec(columns(*fields, *SOURCE_LOCATION))


TABLES = {
    "staging_events": _build_staging_spec(LOG_RECORD),
    "staging_songs": _build_staging_spec(SONG_RECORD),
    "songplays": TableSpec(
        columns(
            playid=TEXT,
            start_time=TIME,
            userid=BIGINT,
            level=TEXT,
            songid=TEXT,
            artistid=TEXT,
            sessionid=BIGINT,
            location=TEXT,
            user_agent=TEXT,
        ),
        not_null=("playid", "start_time", "userid"),
        primary_key="playid",
    ),
    "users": TableSpec(USER, not_null=("userid",), primary_key="userid"),
    "songs": TableSpec(
        columns(
            songid=TEXT, title=TEXT, artistid=TEXT, year=INT, duration=WHOLE_DECIMAL
        ),
        not_null=("songid",),
        primary_key="songid",
    ),
    "artists": TableSpec(
        columns(
            artistid=TEXT,
            name=TEXT,
            location=TEXT,
            latitude=WHOLE_DECIMAL,
            longitude=WHOLE_DECIMAL,
        ),
        not_null=("artistid",),
    ),
    "time": TableSpec(
        columns(
            start_time=TIME,
            hour=INT,
            day=INT,
            week=INT,
            month=TEXT,
            year=INT,
            weekday=TEXT,
        ),
        not_null=("start_time",),
        primary_key="start_time",
    ),
}

FACT_REQUIRED_FIELDS = ("ts", "userid", "sessionid")
USER_FIELDS = ("userid", "firstname", "lastname", "gender", "level")
SONG_FIELDS = ("song_id", "title", "artist_id", "year", "duration")
ARTIST_FIELDS = (
    "artist_id",
    "artist_name",
    "artist_location",
    "artist_latitude",
    "artist_longitude",
)


def build_keyed_plays(events: DataFrame) -> DataFrame:
    """Return plays with ``start_time`` and ``playid``, plus a reject ``reason`` if a required field is missing."""
    plays = filter_plays(events).withColumns(
        {
            "start_time": utc_second("ts"),
            "reason": missing_field_reason(*FACT_REQUIRED_FIELDS, "start_time"),
        }
    )
    return plays.withColumns(
        {
            "playid": play_id("sessionid", "start_time"),
            "raw_text": when(col("reason").isNotNull(), to_json(struct(*LOG_FIELDS))),
        }
    )


def build_songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join plays to songs, returning one row per match and one per unmatched or rejected play."""
    # Null out the length join key of rejected plays so they match no songs and appear exactly once.
    plays = build_keyed_plays(events).withColumn(
        "length", when(col("reason").isNull(), col("length"))
    )
    joined_df = with_all_matches(
        truncate_length_to_seconds(plays), truncate_length_to_seconds(songs)
    )
    renamed_df = joined_df.withColumnsRenamed(
        {"song_id": "songid", "artist_id": "artistid", "useragent": "user_agent"}
    )
    return renamed_df.select(*TABLES["songplays"].schema.names, "reason", "raw_text")


def user_rows(events: DataFrame) -> DataFrame:
    """Return distinct user attributes from plays; a user with two levels or names has two rows."""
    return filter_plays(events).select(*USER_FIELDS).distinct()


def song_rows(songs: DataFrame) -> DataFrame:
    """Return distinct songs; a corrected song has one row per version."""
    return songs.select(*SONG_FIELDS).distinct()


def artist_rows(songs: DataFrame) -> DataFrame:
    """Return distinct artists; an artist with multiple names or locations has multiple rows."""
    return songs.select(*ARTIST_FIELDS).distinct()


def time_rows(facts: DataFrame) -> DataFrame:
    """Return the calendar fields for each distinct start time. Sunday is weekday 0."""
    return (
        facts.select("start_time")
        .distinct()
        .select("start_time", *calendar_fields("start_time", sunday=0))
    )


def cast_to_staging_types(records: DataFrame) -> DataFrame:
    """Cast double columns to whole numbers to match the staging schema."""
    return records.withColumns(
        {f.name: whole_number(f.name) for f in records.schema if f.dataType == DOUBLE}
    )
