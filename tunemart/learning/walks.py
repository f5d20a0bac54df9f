"""Find each listener's exact top artists after one step on a weighted graph, without traversing every edge.

Joining an artist's listeners to all its edges is quadratic in its popularity. Instead, only edges whose
``promise`` meets a threshold are traversed. Each artist has a bounded number of these, and its best pruned
edge bounds what the others could add (Fagin et al., "Optimal Aggregation Algorithms for Middleware", 2001).
The few candidates that this bound cannot rule out are then scored over all edges. Listeners whose bound is
too loose are retried with a lower threshold in the next pass, eventually falling back to all edges.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    nth_value,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tunemart.operators.joins import lookup_join
from tunemart.operators.ordered import top_n_per_group
from tunemart.session import get_parallelism
from tunemart.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_release,
)

# Performance tuning only: these constants do not affect results.
FIRST_PROMISE = 2**-10
_DEPTH_GROWTH_FACTOR = 16
_CANDIDATES_PER_RESULT = 8
_ARTISTS_PER_SLICE = 512
_STEPS_PER_TASK = 2_000_000
# Allows for rounding error in `promise` values, which are shuffled in single precision.
_TOLERANCE_FACTOR = 1 + 1e-6


def find_top_reachable_artists(
    user_artists: DataFrame, edges: DataFrame, top_n: int
) -> DataFrame:
    """Return ``userid``, ``artist``, ``heard``, ``appeal`` and ``weight`` for at least each user's ``top_n`` artists.

    ``user_artists`` has one row per user and artist, with the number of tracks played (``heard``) and an ``appeal``
    from 0 to 1. Unplayed artists have an appeal of 1. ``edges`` connects each ``artist`` to itself and to ``related``
    artists, with a transition probability (``chance``) and that probability scaled by a factor specific to the
    target artist (``promise``). Both inputs are read repeatedly, so pass materialized DataFrames.

    ``weight`` is ``sum(heard * chance)`` over all edges. Artists are ranked by ``sum(heard * promise) * appeal``.
    """
    pass_results = []
    pending = user_artists
    min_edge_score = FIRST_PROMISE
    cumulative_steps = 0
    while True:
        is_traversed = (col("promise") >= min_edge_score) | _is_self_loop()
        edge_stats = edges.groupBy("artist").agg(
            count("*").alias("links"),
            count_if(is_traversed).alias("followed"),
            F.max(when(is_traversed, 0.0).otherwise(col("promise"))).alias("rest"),
        )
        seed_artists, step_counts = materialize_with_metrics(
            lookup_join(pending, edge_stats, ["artist"]),
            all=F.sum("links"),
            followed=F.sum("followed"),
        )
        # Stop pruning once traversing all remaining edges costs little more than another pass.
        if (
            not step_counts["all"]
            or step_counts["all"] <= 2 * step_counts["followed"] + cumulative_steps // 8
        ):
            pass_results.append(
                lookup_join(
                    seed_artists.select(user_artists.columns),
                    edges,
                    ["artist"],
                    "inner",
                )
            )
            break
        shortlist, unresolved_users = _shortlist_candidates(
            seed_artists, edges.filter(is_traversed), top_n, step_counts["followed"]
        )
        resolved = lookup_join(shortlist, unresolved_users, ["userid"], "left_anti")
        pairs = lookup_join(
            seed_artists.select(user_artists.columns), resolved, ["userid"], "inner"
        ).withColumn("appeal", _self_loop_appeal())
        pass_results.append(lookup_join(pairs, edges, ["artist", "related"], "inner"))
        pending = lookup_join(
            seed_artists.select(user_artists.columns),
            unresolved_users,
            ["userid"],
            "left_semi",
        )
        min_edge_score = min_edge_score / _DEPTH_GROWTH_FACTOR
        cumulative_steps = cumulative_steps + step_counts["followed"]

    walks = reduce(DataFrame.unionByName, pass_results).groupBy("userid", "related")
    return walks.agg(
        F.max(when(_is_self_loop(), col("heard")).otherwise(0)).alias("heard"),
        coalesce(F.min(_self_loop_appeal()), lit(1.0)).alias("appeal"),
        F.sum(col("heard") * col("chance")).alias("weight"),
    ).withColumnRenamed("related", "artist")


def _shortlist_candidates(
    seed_artists: DataFrame, traversed_edges: DataFrame, top_n: int, num_steps: int
) -> tuple[DataFrame, DataFrame]:
    """Return each user's candidate ``related`` artists, and the users whose shortlist is inconclusive or too costly to score."""
    user_stats = seed_artists.groupBy("userid").agg(
        count("*").alias("artists"),
        ceil(count("*") / _ARTISTS_PER_SLICE).alias("slices"),
        F.sum(col("heard") * col("rest")).alias("slack"),
    )
    candidates = materialize(
        _find_slice_candidates(
            seed_artists, user_stats, traversed_edges, top_n, num_steps
        )
    )
    top_candidates = top_n_per_group(
        candidates, ["userid"], [desc("promise")], top_n, "place"
    )
    thresholds = top_candidates.filter(col("place") == top_n).select(
        "userid", col("promise").alias("bar")
    )
    eligible = lookup_join(candidates, thresholds, ["userid"]).filter(
        _may_exceed_threshold()
    )
    shortlist = materialize_and_release(
        candidates, eligible.select("userid", "related")
    )

    shortlist_stats = shortlist.groupBy("userid").agg(
        count("*").alias("field"), bool_or(isnull("related")).alias("open")
    )
    is_costly = least("field", "artists") > _CANDIDATES_PER_RESULT * top_n
    return shortlist, materialize(
        shortlist_stats.join(user_stats, "userid")
        .filter(col("open") | is_costly)
        .select("userid")
    )


def _find_slice_candidates(
    seed_artists: DataFrame,
    user_stats: DataFrame,
    traversed_edges: DataFrame,
    top_n: int,
    num_steps: int,
) -> DataFrame:
    """Return the top-N candidates in each hash slice of a user's walks. A null ``related`` represents all unreached artists."""
    walks = lookup_join(
        lookup_join(seed_artists, user_stats, ["userid"]),
        traversed_edges,
        ["artist"],
        "inner",
    ).select(
        "userid",
        pmod(xxhash64("related"), col("slices")).alias("slice"),
        "related",
        (col("heard") * col("promise")).cast("float").alias("promise"),
        _self_loop_appeal().alias("appeal"),
    )
    unreached = user_stats.select(
        "userid", explode(sequence(lit(0), col("slices") - 1)).alias("slice"), "slack"
    )
    partial_score = coalesce(F.sum("promise"), lit(0.0)) * coalesce(
        F.min("appeal"), lit(1.0)
    )
    rank_window = Window.partitionBy("userid", "slice").orderBy(desc("promise"))
    slice_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bounds = {
        "bar": nth_value("promise", top_n).over(slice_window),
        "slack": F.max("slack").over(slice_window),
    }
    return (
        walks.unionByName(unreached, allowMissingColumns=True)
        .repartition(
            max(
                get_parallelism(seed_artists.sparkSession), num_steps // _STEPS_PER_TASK
            ),
            "userid",
            "slice",
        )
        .groupBy("userid", "slice", "related")
        .agg(partial_score.alias("promise"), F.max("slack").alias("slack"))
        .filter((col("promise") > 0) | isnull("related"))
        .withColumns(bounds)
        .filter(_may_exceed_threshold())
        .drop("slice", "bar")
    )


def _may_exceed_threshold() -> Column:
    return (col("promise") + col("slack")) * _TOLERANCE_FACTOR > coalesce(
        "bar", lit(0.0)
    )


def _self_loop_appeal() -> Column:
    return when(_is_self_loop(), col("appeal"))


def _is_self_loop() -> Column:
    return col("artist") == col("related")
