"""Reconciliation of the lake and warehouse fact tables built from the same input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tunemart.functions.clock import utc_date
from tunemart.functions.keys import fingerprint
from tunemart.operators.joins import lookup_join
from tunemart.operators.records import (
    distinct_songs,
    missing_field_reason,
    filter_plays,
)
from tunemart.operators.song_match import (
    SONG_JOIN_KEY,
    truncate_length_to_seconds,
    count_matches_per_key,
)
from tunemart.plans.star import FACT_REQUIRED_FIELDS
from tunemart.schemas import LOG_FIELDS


def reconcile_facts(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Count daily plays, fact rows and matched rows for the lake and the warehouse in a single scan of the log.

    The lake deduplicates and joins on exact length. The warehouse keeps duplicates, drops plays missing
    required fields and joins on whole seconds. Plays are pre-aggregated by date and join key before the joins.
    """
    has_required_fields = missing_field_reason(*FACT_REQUIRED_FIELDS).isNull()
    play_counts = (
        filter_plays(log)
        .groupBy(
            *fingerprint(LOG_FIELDS), utc_date("ts").alias("play_date"), *SONG_JOIN_KEY
        )
        .agg(count_if(has_required_fields).alias("staged_copies"))
        .groupBy("play_date", *SONG_JOIN_KEY)
        .agg(
            count("*").alias("lake_plays"),
            F.sum("staged_copies").alias("warehouse_plays"),
        )
    )
    lake_matches = count_matches_per_key(distinct_songs(songs)).withColumnRenamed(
        "matches", "lake_matches"
    )
    warehouse_matches = count_matches_per_key(
        truncate_length_to_seconds(songs)
    ).withColumnRenamed("matches", "warehouse_matches")
    return (
        lookup_join(
            truncate_length_to_seconds(
                lookup_join(play_counts, lake_matches, SONG_JOIN_KEY)
            ),
            warehouse_matches,
            SONG_JOIN_KEY,
        )
        .groupBy("play_date")
        .agg(*_total_columns("lake"), *_total_columns("warehouse"))
        .withColumn("row_difference", col("warehouse_rows") - col("lake_rows"))
    )


def _total_columns(prefix: str) -> list[Column]:
    plays = col(f"{prefix}_plays")
    matches = col(f"{prefix}_matches")
    return [
        F.sum(plays).alias(f"{prefix}_plays"),
        F.sum(plays * coalesce(matches, lit(1))).alias(f"{prefix}_rows"),
        F.sum(plays * coalesce(matches, lit(0))).alias(f"{prefix}_matched"),
    ]
