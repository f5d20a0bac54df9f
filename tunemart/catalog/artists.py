"""Canonical artist records and entity resolution across artist IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from tunemart.functions.text import normalize_name
from tunemart.operators.components import find_component_roots
from tunemart.operators.joins import lookup_join
from tunemart.operators.records import distinct_songs, filter_not_null


def has_valid_coordinates() -> Column:
    """Return a predicate that checks the artist's latitude and longitude are within valid ranges."""
    return col("artist_latitude").between(-90, 90) & col("artist_longitude").between(
        -180, 180
    )


def build_canonical_artists(songs: DataFrame) -> DataFrame:
    """Return the most frequent name, location and coordinates per artist ID, breaking ties by smallest value.

    Unlike the loaded artist dimension, the result is unique per ID, so joining plays to it causes no fan-out.
    """
    attributes = {
        "name": nullif("artist_name", lit("")),
        "location": nullif("artist_location", lit("")),
        "home": when(
            has_valid_coordinates(), struct("artist_latitude", "artist_longitude")
        ),
        "song_id": col("song_id"),
    }
    records = filter_not_null(distinct_songs(songs), "artist_id").withColumns(
        attributes
    )
    value_counts = records.groupingSets(
        [("artist_id", col_name) for col_name in attributes], "artist_id", *attributes
    ).count()

    def most_frequent(col_name: str) -> Column:
        return F.min(when(isnotnull(col_name), struct(-col("count"), col_name)))[
            col_name
        ]

    return value_counts.groupBy("artist_id").agg(
        most_frequent("name").alias("name"),
        most_frequent("location").alias("location"),
        most_frequent("home")["artist_latitude"].alias("latitude"),
        most_frequent("home")["artist_longitude"].alias("longitude"),
        count("name").alias("name_variants"),
        count("song_id").alias("songs"),
    )


def resolve_artist_identities(songs: DataFrame) -> DataFrame:
    """Link artist IDs by normalized name and label each with its connected component's smallest ID and size."""
    normalized_name = nullif(normalize_name("artist_name"), lit(""))
    artist_names = (
        filter_not_null(songs, "artist_id")
        .select("artist_id", normalized_name.alias("name"))
        .distinct()
    )
    # Linking each ID to the smallest ID with the same name yields the same components as linking all pairs.
    min_id_per_name = artist_names.groupBy("name").agg(
        F.min("artist_id").alias("first_id")
    )
    edges = lookup_join(artist_names, min_id_per_name, ["name"], "inner").select(
        "artist_id", "first_id"
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "artist_id")
    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )

    artist_groups = (
        artist_names.select("artist_id")
        .distinct()
        .join(roots, "artist_id", "left")
        .withColumn("group_id", coalesce("root", "artist_id"))
    )
    return (
        lookup_join(artist_groups, group_sizes, ["group_id"])
        .fillna(1, ["group_size"])
        .select("artist_id", "group_id", "group_size")
    )
