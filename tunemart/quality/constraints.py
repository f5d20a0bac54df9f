"""Constraint checks for the star schema tables, run before any data is loaded.

A frequently played song with many catalog rows causes join fan-out in the fact table. These checks
count the resulting rows without materializing them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    sort_array,
    when,
)

from tunemart.functions.clock import utc_second, utc_time
from tunemart.functions.keys import play_id
from tunemart.functions.numbers import drop_fraction, whole_number
from tunemart.operators.joins import lookup_join, union_with_label
from tunemart.operators.records import (
    distinct_records,
    distinct_songs,
    fingerprinted_plays,
    filter_not_null,
    filter_plays,
)
from tunemart.operators.song_match import (
    SONG_JOIN_KEY,
    rename_to_join_key,
    fact_rows,
    match_plays,
    count_matches_per_key,
)
from tunemart.plans import star
from tunemart.quality.rules import ROW_WEIGHT_COLUMN, count_nulls
from tunemart.schemas import DOUBLE
from tunemart.storage.scratch import materialize


def build_tables_for_checks(log: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """Build the inputs for null and count rules: the staged records, their exact-match fact and the dimensions."""
    play_counts = _count_by_key_and_nulls(
        filter_plays(log), "ts", "userid", "level", "sessionid"
    )
    match_counts = _count_by_key_and_nulls(
        rename_to_join_key(songs), "song_id", "artist_id"
    ).withColumnRenamed(ROW_WEIGHT_COLUMN, "matches")
    return {
        "log_records": log,
        "song_records": songs,
        "songplays": _build_weighted_fact(play_counts, match_counts),
        "users": star.user_rows(log),
        "songs": star.song_rows(songs),
        "artists": star.artist_rows(songs),
    }


def count_not_null_violations(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the row count and null count that a load would produce for each NOT NULL warehouse column."""
    log = _truncate_doubles(log)
    songs = _truncate_doubles(songs)
    plays = star.build_keyed_plays(log)
    play_counts = _count_by_key_and_nulls(plays, *star.TABLES["songplays"].not_null)
    tables = {
        "songplays": _build_weighted_fact(play_counts, count_matches_per_key(songs)),
        "time": star.time_rows(plays),
        **_build_dimensions(log, songs),
    }
    null_counts = {
        name: count_nulls(df, star.TABLES[name].not_null) for name, df in tables.items()
    }
    return (
        union_with_label(null_counts, "table_name")
        .select(
            "table_name",
            "row_count",
            explode("null_rows").alias("column_name", "null_rows"),
        )
        .select(
            "table_name",
            "column_name",
            "row_count",
            "null_rows",
            (col("null_rows") == 0).alias("passed"),
        )
    )


def find_duplicate_keys(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Find primary key values that would appear in more than one row."""
    log = _truncate_doubles(log)
    songs = _truncate_doubles(songs)
    key_counts = {
        "songplays": match_plays(
            filter_plays(log, *star.FACT_REQUIRED_FIELDS), count_matches_per_key(songs)
        )
        .groupBy("sessionid", utc_second("ts").alias("start_time"))
        .agg(F.sum(fact_rows()).alias("count"))
        .withColumn("key", play_id("sessionid", "start_time"))
    }
    for name, df in _build_dimensions(log, songs).items():
        if primary_key := star.TABLES[name].primary_key:
            key_counts[name] = df.groupBy(col(primary_key).alias("key")).count()
    string_key_counts = {
        name: df.select(
            col("key").cast("string").alias("key_value"),
            col("count").alias("row_count"),
        )
        for name, df in key_counts.items()
    }
    return filter_not_null(
        union_with_label(string_key_counts, "table_name").filter(col("row_count") > 1),
        "key_value",
    )


def find_ambiguous_keys(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Find whole-second join keys shared by multiple song rows, and count the extra fact rows each produces."""
    join_key = ["song", "artist", "whole_seconds"]
    whole_seconds = whole_number("length").cast("bigint").alias("whole_seconds")
    ambiguous_keys = (
        filter_not_null(rename_to_join_key(songs).select("*", whole_seconds), *join_key)
        .groupBy(*join_key)
        .agg(
            count("*").alias("song_rows"),
            sort_array(collect_set("song_id")).alias("song_ids"),
        )
        .filter(col("song_rows") > 1)
    )
    play_counts = (
        filter_plays(log)
        .groupBy("song", "artist", whole_seconds)
        .agg(count("*").alias("plays"))
    )
    return (
        ambiguous_keys.join(play_counts, join_key, "left")
        .fillna(0, ["plays"])
        .withColumn("surplus_fact_rows", col("plays") * (col("song_rows") - 1))
        .withColumnsRenamed({"song": "title", "artist": "artist_name"})
    )


def find_orphan_keys(
    log: DataFrame, songs: DataFrame, known_users: DataFrame, known_songs: DataFrame
) -> DataFrame:
    """Find foreign keys with no known user, song or artist in the lake fact built from ``log`` and ``songs``."""
    songs = distinct_songs(songs)
    matched_plays = match_plays(fingerprinted_plays(log), count_matches_per_key(songs))
    # Aggregate plays by user and by join key in one pass. Each grouping set is null in the other's columns.
    totals = materialize(
        distinct_records(matched_plays, "userid", "ts", "matches", *SONG_JOIN_KEY)
        .groupingSets([("userid",), SONG_JOIN_KEY], "userid", *SONG_JOIN_KEY)
        .agg(
            count("*").alias("plays"),
            F.sum(fact_rows()).alias("fact_rows"),
            F.min("ts").alias("ts"),
        )
    )
    played_songs = lookup_join(
        rename_to_join_key(songs), totals, SONG_JOIN_KEY, "inner"
    ).withColumn("fact_rows", col("plays"))
    return (
        _find_dimension_orphans("users", totals, known_users, "userid")
        .unionByName(
            _find_dimension_orphans("songs", played_songs, known_songs, "song_id")
        )
        .unionByName(
            _find_dimension_orphans("artists", played_songs, known_songs, "artist_id")
        )
    )


def _find_dimension_orphans(
    name: str, facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    referenced_keys = (
        filter_not_null(facts, key)
        .groupBy(key)
        .agg(F.sum("fact_rows").alias("fact_rows"), F.min("ts").alias("ts"))
    )
    return referenced_keys.join(
        dimension.select(key).distinct(), key, "left_anti"
    ).select(
        lit(name).alias("dimension"),
        col(key).cast("string").alias("missing_key"),
        "fact_rows",
        utc_time("ts").alias("first_play"),
    )


def _count_by_key_and_nulls(df: DataFrame, *column_names: str) -> DataFrame:
    """Count rows by join key and null pattern, since the checks do not need the actual column values."""
    not_null_flags = (when(isnotnull(name), True).alias(name) for name in column_names)
    return df.groupBy(*SONG_JOIN_KEY, *not_null_flags).agg(
        count("*").alias(ROW_WEIGHT_COLUMN)
    )


def _build_weighted_fact(play_counts: DataFrame, match_counts: DataFrame) -> DataFrame:
    joined = lookup_join(play_counts, match_counts, SONG_JOIN_KEY)
    return joined.withColumn(
        ROW_WEIGHT_COLUMN, col(ROW_WEIGHT_COLUMN) * fact_rows()
    ).drop(*SONG_JOIN_KEY, "matches")


def _build_dimensions(log: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    dimensions = {
        "users": star.user_rows(log),
        "songs": star.song_rows(songs),
        "artists": star.artist_rows(songs),
    }
    return {
        name: df.toDF(*star.TABLES[name].schema.names)
        for name, df in dimensions.items()
    }


def _truncate_doubles(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f.name: drop_fraction(f.name) for f in df.schema if f.dataType == DOUBLE}
    )
