"""Affinity analysis: song and artist co-occurrence within sessions, and listener similarity by shared artists."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct

from tunemart.operators.communities import detect_communities
from tunemart.operators.cooccurrence import (
    find_frequent_pairs,
    find_frequent_pairs_and_triples,
)
from tunemart.operators.joins import lookup_join
from tunemart.operators.records import SESSION_KEY, filter_not_null, filter_plays
from tunemart.operators.similarity import find_similar_sets
from tunemart.operators.song_match import SONG_JOIN_KEY, with_song_id
from tunemart.storage.scratch import materialize


def find_frequent_song_pairs(
    log_df: DataFrame, songs_df: DataFrame, min_sessions: int = 3
) -> DataFrame:
    """Return catalog song pairs that co-occur in at least ``min_sessions`` sessions, with their lift."""
    baskets_df = _build_session_baskets(
        with_song_id(
            filter_plays(log_df, *SESSION_KEY, *SONG_JOIN_KEY), songs_df, "inner"
        ),
        "song_id",
    )
    pairs_df = _with_item_counts(
        find_frequent_pairs(baskets_df, min_sessions), baskets_df, "ab"
    )
    expected_sessions = (
        col("sessions_a") / _count_baskets(baskets_df) * col("sessions_b")
    )
    return pairs_df.select(
        col("item_a").alias("song_a"),
        col("item_b").alias("song_b"),
        col("baskets").alias("sessions_both"),
        "sessions_a",
        "sessions_b",
        (col("baskets") / expected_sessions).alias("lift"),
    )


def find_frequent_artist_sets(log_df: DataFrame, min_sessions: int = 20) -> DataFrame:
    """Return artist pairs and triples that co-occur in at least ``min_sessions`` sessions, with support and lift."""
    baskets_df = _build_session_baskets(filter_plays(log_df), "artist")
    itemsets_df = _with_item_counts(
        find_frequent_pairs_and_triples(baskets_df, min_sessions), baskets_df, "abc"
    )
    support = col("baskets") / col("all_baskets")
    expected_support = math.prod(
        coalesce(col(f"sessions_{suffix}") / col("all_baskets"), lit(1.0))
        for suffix in "abc"
    )
    return itemsets_df.withColumn("all_baskets", _count_baskets(baskets_df)).select(
        *(col(f"item_{suffix}").alias(f"artist_{suffix}") for suffix in "abc"),
        col("baskets").alias("sessions"),
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def detect_artist_communities(log_df: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Detect genre-like communities from session co-occurrence, each labelled by the artist that sorts first."""
    pairs_df = find_frequent_pairs(
        _build_session_baskets(filter_plays(log_df), "artist"), min_sessions
    )
    communities_df = detect_communities(pairs_df.toDF("source", "target", "weight"))
    return communities_df.withColumnsRenamed(
        {"node": "artist", "strength": "link_weight"}
    )


def find_similar_listeners(
    log_df: DataFrame, min_artists: int = 10, min_jaccard: float = 0.4
) -> DataFrame:
    """Return listener pairs with similar artist sets. Jaccard scores are exact; up to about 1% of pairs are missed."""
    user_artists_df = filter_plays(log_df, "userid", "artist").select(
        col("userid").alias("owner"), col("artist").alias("item")
    )
    return find_similar_sets(user_artists_df, min_jaccard, min_artists).toDF(
        "user_a", "user_b", "shared_artists", "jaccard"
    )


def _build_session_baskets(plays_df: DataFrame, item_col: str) -> DataFrame:
    session_items_df = (
        filter_not_null(plays_df, *SESSION_KEY, item_col)
        .select(*SESSION_KEY, item_col)
        .distinct()
    )
    return materialize(
        session_items_df.select(
            struct(*SESSION_KEY).alias("basket"), col(item_col).alias("item")
        )
    )


def _count_baskets(baskets_df: DataFrame) -> Column:
    return baskets_df.agg(count_distinct("basket")).scalar()


def _with_item_counts(
    itemsets_df: DataFrame, baskets_df: DataFrame, suffixes: str
) -> DataFrame:
    item_counts_df = baskets_df.groupBy("item").count()
    for suffix in suffixes:
        itemsets_df = lookup_join(
            itemsets_df,
            item_counts_df.toDF(f"item_{suffix}", f"sessions_{suffix}"),
            [f"item_{suffix}"],
        )
    return itemsets_df
