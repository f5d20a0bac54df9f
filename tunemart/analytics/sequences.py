"""Play sequence analysis within sessions: skip rates, song transitions and artist PageRank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    nullif,
    struct,
    try_subtract,
    when,
)

from tunemart.functions.clock import HOUR_MS, SECOND_MS
from tunemart.functions.numbers import floor_to
from tunemart.operators.joins import has_hot_key
from tunemart.operators.ordered import top_n_per_group, with_next
from tunemart.operators.pagerank import pagerank
from tunemart.operators.records import (
    SESSION_KEY,
    TRACK_KEY,
    distinct_plays,
    filter_not_null,
    filter_plays,
)
from tunemart.storage.scratch import materialize

# Skew threshold: a session-hour with this many plays (e.g. from a stuck client clock) is split into smaller buckets.
CROWDED_HOUR_PLAYS = 10_000_000
_ITEMS_PER_BUCKET = 65_536


def get_consecutive_plays(log: DataFrame, *columns: str) -> DataFrame:
    """Return plays with non-null ``columns``, adding those columns from the session's next play as ``next``.

    Intended for transition analysis. Plays with the same timestamp, item number and ``columns`` add
    no transition, so they are deduplicated without reading the rest of the record.
    """
    plays = filter_plays(log, *SESSION_KEY, "ts", *columns).select(
        *SESSION_KEY, "ts", "iteminsession", *columns
    )
    return _with_next_play(log, plays.distinct(), columns, columns)


def compute_skip_rates(log: DataFrame) -> DataFrame:
    """Compute each song's skip rate. A play counts as skipped if the next one starts before its halfway point."""
    plays = distinct_plays(
        log, "iteminsession", *TRACK_KEY, "length", required=(*SESSION_KEY, "ts")
    )
    plays_with_next = _with_next_play(log, plays, (*TRACK_KEY, "length"), ["ts"])
    eligible_plays = filter_not_null(plays_with_next, *TRACK_KEY, "next").filter(
        col("length") > 0
    )
    is_skipped = try_subtract("next.ts", "ts") < col("length") * (SECOND_MS / 2)
    return (
        eligible_plays.groupBy(*TRACK_KEY)
        .agg(
            count("*").alias("judged_plays"),
            count_if(is_skipped).alias("skipped_plays"),
        )
        .withColumn("skip_rate", col("skipped_plays") / col("judged_plays"))
    )


def transition_counts(log: DataFrame) -> DataFrame:
    """Count direct track-to-track transitions, excluding repeats of the same track."""
    is_track_change = (col("next.artist") != col("artist")) | (
        col("next.song") != col("song")
    )
    return (
        get_consecutive_plays(log, *TRACK_KEY)
        .filter(is_track_change)
        .groupBy(
            *TRACK_KEY,
            col("next.artist").alias("next_artist"),
            col("next.song").alias("next_song"),
        )
        .agg(count("*").alias("transitions"))
    )


def rank_next_songs(log: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the most frequent next tracks for each track, with their transition probabilities."""
    counts = materialize(transition_counts(log))
    outgoing_totals = counts.groupBy(*TRACK_KEY).agg(
        F.sum("transitions").alias("leaving")
    )
    top_transitions = top_n_per_group(
        counts,
        TRACK_KEY,
        [desc("transitions"), "next_artist", "next_song"],
        top_n,
        "next_rank",
    )
    probability = col("transitions") / col("leaving")
    return top_transitions.join(outgoing_totals, list(TRACK_KEY)).select(
        *TRACK_KEY,
        "next_rank",
        "next_artist",
        "next_song",
        "transitions",
        probability.alias("probability"),
    )


def compute_artist_pagerank(log: DataFrame) -> DataFrame:
    """Compute each artist's PageRank over artist-to-artist transitions within sessions."""
    # Plays with no transition to another artist get a null target, so their artist remains a node in the graph.
    target = nullif(col("next.artist"), col("artist"))
    edges = (
        get_consecutive_plays(log, "artist")
        .groupBy(col("artist").alias("source"), target.alias("target"))
        .agg(count(target).alias("weight"))
    )
    return pagerank(edges).withColumnRenamed("node", "artist")


def _with_next_play(
    log: DataFrame, plays: DataFrame, tiebreakers: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``next``, ordering by time and item number. Bucket sessions by hour, and skewed hours also by those keys."""
    hour = floor_to("ts", HOUR_MS)
    session_hours = filter_plays(log, *SESSION_KEY, "ts").withColumn("hour", hour)
    is_skewed = has_hot_key(session_hours, [*SESSION_KEY, "hour"], CROWDED_HOUR_PLAYS)
    bucket = struct(
        "hour",
        when(is_skewed, struct("ts", floor_to("iteminsession", _ITEMS_PER_BUCKET))),
    )
    order_by = ["ts", "iteminsession", *tiebreakers]
    return with_next(
        plays.withColumn("hour", hour), SESSION_KEY, order_by, bucket, columns
    ).drop("hour")
