"""Recommend tracks that a listener has not played yet.

The model is a short random walk. It starts at one of the listener's tracks, stays with that artist or
transitions to a related one, and ends at one of that artist's tracks, weighted by listener count. A
track's score is the probability of ending there, floored at a fraction of its overall popularity.

Every observed transition between two artists is an edge in the graph, and all edges contribute.
``walks`` finds each listener's top artists without joining a popular artist's listeners to all its neighbours.

Listeners are not scored against all tracks. Per-artist and global popularity rankings are the same for
every listener, so if a listener has played ``h`` tracks in a ranking, their top ``n`` unplayed tracks
are among its first ``h + n``. Limiting candidates to those still gives the model's exact top ``n``.

Integer IDs keep names out of the shuffles. A ``track`` ID is the track's row number when sorted by artist
and then by descending listener count. An artist ID is the ID of that artist's first track.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    stack,
)

from tunemart.analytics.sequences import get_consecutive_plays
from tunemart.functions.clock import to_epoch_ms
from tunemart.learning.scorecard import write_scorecard
from tunemart.learning.walks import find_top_reachable_artists
from tunemart.operators.joins import lookup_join, union_with_label
from tunemart.operators.ordered import top_n_per_group, with_global_row_number
from tunemart.operators.records import TRACK_KEY, filter_not_null, filter_plays
from tunemart.session import run_concurrently
from tunemart.storage.scratch import materialize, materialize_and_release
from tunemart.storage.table import overwrite_table

SELF_LOOP_PROBABILITY = 0.15
POPULARITY_WEIGHT = 0.3

# Sum probabilities as fixed-point integers so that scores do not depend on row order.
# The scale is fine enough to represent one transition among billions.
_FIXED_POINT_SCALE = 10**12
_POSITIONS_PER_BLOCK = 4096


def recommend(
    log: DataFrame, cut: datetime, model_dir: str, size: int = 10
) -> DataFrame:
    """Write and return per-user recommendations, training on plays before the cutoff and evaluating on the rest."""
    spark = log.sparkSession
    plays = filter_plays(log, "userid", "ts", *TRACK_KEY)
    is_train = col("ts") < to_epoch_ms(cut)
    (track_index, artists, user_tracks), transition_counts = run_concurrently(
        spark,
        lambda: _index_tracks(plays.filter(is_train)),
        lambda: overwrite_table(
            related_artists(log.filter(is_train)), f"{model_dir}/related_artists"
        ),
    )
    users = user_tracks.groupBy("userid").agg(count("*").alias("all_heard"))
    personalized, popular = run_concurrently(
        spark,
        lambda: _select_top_unplayed(
            _get_artist_candidates(
                user_tracks, transition_counts, track_index, artists, users, size
            ),
            user_tracks,
            track_index,
            size,
        ),
        lambda: materialize(
            _select_top_unplayed(
                _get_popular_candidates(track_index, users, size),
                user_tracks,
                track_index,
                size,
            )
        ),
    )
    candidates = (
        personalized.union(popular)
        .groupBy("userid", *TRACK_KEY)
        .agg(F.max("score").alias("score"))
    )
    ranked = _select_top_per_user(candidates, size).select(
        col("userid").alias("user_id"), "suggestion_rank", *TRACK_KEY, "score"
    )

    recommendations = overwrite_table(ranked, f"{model_dir}/suggestions")
    model_and_baseline = union_with_label(
        {
            "hits": recommendations.withColumnRenamed("user_id", "userid"),
            "popularity_hits": popular,
        },
        "list",
    )
    held_out = plays.filter(~is_train).select("userid", *TRACK_KEY).distinct()
    hits = model_and_baseline.join(held_out, ["userid", *TRACK_KEY], "left_semi").agg(
        *(
            count_if(col("list") == name).alias(name)
            for name in ("hits", "popularity_hits")
        )
    )
    write_scorecard(spark, model_dir, hits.first().asDict())
    return recommendations


def related_artists(log: DataFrame) -> DataFrame:
    """Count the transitions (``moves``) in either direction between each ``artist`` and ``related`` artist."""
    return (
        get_consecutive_plays(filter_not_null(log, *TRACK_KEY), "artist")
        .filter(col("next.artist") != col("artist"))
        .select(
            stack(lit(2), "artist", "next.artist", "next.artist", "artist").alias(
                "artist", "related"
            )
        )
        .groupBy("artist", "related")
        .agg(count("*").alias("moves"))
    )


def _index_tracks(plays: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the track index, each artist's track ID range, and the tracks each user has played."""
    user_track_names = materialize(plays.select("userid", *TRACK_KEY).distinct())
    tracks = user_track_names.groupBy(*TRACK_KEY).agg(count("*").alias("listeners"))
    track_index = materialize(
        with_global_row_number(tracks, ["artist", desc("listeners"), "song"], "track")
    )
    artists = materialize(
        track_index.groupBy(col("artist").alias("name")).agg(
            F.min("track").alias("artist"),
            F.max("track").alias("last"),
            F.max("listeners").alias("top_listeners"),
            F.sum("listeners").alias("artist_listeners"),
        )
    )
    id_lookup = lookup_join(
        track_index.withColumnRenamed("artist", "name"), artists, ["name"]
    )
    user_tracks = lookup_join(
        user_track_names.withColumnRenamed("artist", "name"),
        id_lookup,
        ["name", "song"],
    )
    return (
        track_index,
        artists,
        materialize_and_release(
            user_track_names, user_tracks.select("userid", "artist", "track")
        ),
    )


def _get_artist_candidates(
    user_tracks: DataFrame,
    transition_counts: DataFrame,
    track_index: DataFrame,
    artists: DataFrame,
    users: DataFrame,
    size: int,
) -> DataFrame:
    user_artists, edges = run_concurrently(
        user_tracks.sparkSession,
        lambda: materialize(_get_played_artists(user_tracks, track_index, artists)),
        lambda: materialize(_build_transitions(transition_counts, artists)),
    )
    reachable = lookup_join(
        lookup_join(
            find_top_reachable_artists(user_artists, edges, size), users, ["userid"]
        ),
        artists,
        ["artist"],
    )
    score_per_listener = (
        col("weight") / _FIXED_POINT_SCALE / col("all_heard") / col("artist_listeners")
    )
    reachable = reachable.withColumn("per_listener", score_per_listener)

    # Each artist contributes at least their best unplayed track, so the top `size` artists by that track suffice.
    by_best_track = [
        desc(col("per_listener") * F.round(col("top_listeners") * col("appeal"))),
        "artist",
    ]
    top_artists = top_n_per_group(reachable, ["userid"], by_best_track, size, "order")
    positions = _explode_positions(
        top_artists,
        col("artist"),
        least("last", col("artist") + col("heard") + (size - 1)),
    )
    return lookup_join(
        positions.withColumnRenamed("place", "track"),
        track_index.drop(*TRACK_KEY),
        ["track"],
        "inner",
    ).select("userid", "track", (col("per_listener") * col("listeners")).alias("score"))


def _get_played_artists(
    user_tracks: DataFrame, track_index: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return ``heard`` (tracks played) and ``appeal`` (listener ratio of best unplayed to top track) per user and artist."""
    row_offset = (
        row_number().over(Window.partitionBy("userid", "artist").orderBy("track")) - 1
    )
    user_artists = (
        user_tracks.withColumn("unbroken", col("track") == col("artist") + row_offset)
        .groupBy("userid", "artist")
        .agg(
            count("*").alias("heard"),
            (col("artist") + count_if("unbroken")).alias("track"),
        )
    )
    relative_popularity = lookup_join(
        track_index.withColumnRenamed("artist", "name"), artists, ["name"]
    ).select(
        "artist", "track", (col("listeners") / col("top_listeners")).alias("appeal")
    )
    return (
        lookup_join(user_artists, relative_popularity, ["artist", "track"])
        .fillna({"appeal": 0.0})
        .drop("track")
    )


def _build_transitions(transition_counts: DataFrame, artists: DataFrame) -> DataFrame:
    """Build the artist graph's edges, including self-loops.

    ``chance`` is the fixed-point transition probability. ``promise`` is the probability of taking the
    edge and ending at the target artist's top track.
    """
    sources = artists.select("name", "artist")
    top_share = col("top_listeners") / col("artist_listeners")
    targets = artists.select("name", "artist", top_share).toDF(
        "target", "related", "top_share"
    )
    transitions = lookup_join(
        transition_counts.toDF("name", "target", "moves"), targets, ["target"], "inner"
    )
    totals = (
        transition_counts.groupBy(col("artist").alias("name"))
        .agg(F.sum("moves").alias("total"))
        .join(sources, "name")
    )
    probability = floor(
        col("moves") / col("total") * ((1 - SELF_LOOP_PROBABILITY) * _FIXED_POINT_SCALE)
    )
    edges = lookup_join(transitions, totals, ["name"], "inner").select(
        "artist", "related", probability.alias("chance"), "top_share"
    )
    self_loops = targets.select(
        "related",
        "related",
        lit(int(SELF_LOOP_PROBABILITY * _FIXED_POINT_SCALE)),
        "top_share",
    )
    return (
        edges.union(self_loops)
        .withColumn("promise", col("chance") / _FIXED_POINT_SCALE * col("top_share"))
        .drop("top_share")
    )


def _get_popular_candidates(
    track_index: DataFrame, users: DataFrame, size: int
) -> DataFrame:
    ranked_tracks = with_global_row_number(
        track_index.drop(*TRACK_KEY), [desc("listeners"), "track"], "place"
    )
    score = (
        POPULARITY_WEIGHT * col("listeners") / users.agg(F.sum("all_heard")).scalar()
    )
    positions = _explode_positions(users, lit(1), col("all_heard") + size)
    return lookup_join(
        positions, ranked_tracks.withColumn("score", score), ["place"], "inner"
    ).select("userid", "track", "score")


def _explode_positions(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Emit one row per ``place`` from ``first`` to ``last`` inclusive, exploding in blocks to avoid large arrays."""
    blocks = df.withColumn(
        "block", explode(sequence(first, last, lit(_POSITIONS_PER_BLOCK)))
    )
    block_end = least(last, col("block") + (_POSITIONS_PER_BLOCK - 1))
    return blocks.withColumn("place", explode(sequence("block", block_end)))


def _select_top_unplayed(
    candidates: DataFrame, user_tracks: DataFrame, track_index: DataFrame, size: int
) -> DataFrame:
    unplayed = candidates.join(user_tracks, ["userid", "track"], "left_anti")
    top_tracks = top_n_per_group(
        unplayed, ["userid"], [desc("score"), "track"], size, "order"
    )
    return lookup_join(top_tracks, track_index, ["track"], "inner").select(
        "userid", *TRACK_KEY, "score"
    )


def _select_top_per_user(candidates: DataFrame, size: int) -> DataFrame:
    return top_n_per_group(
        candidates, ["userid"], [desc("score"), *TRACK_KEY], size, "suggestion_rank"
    )
