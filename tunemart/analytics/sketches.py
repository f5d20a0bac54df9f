"""Approximate aggregations using bounded-size sketches, for queries that run too often to compute exactly."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    spark_partition_id,
    when,
    xxhash64,
)

from tunemart.functions.clock import utc_date
from tunemart.operators.records import (
    TRACK_KEY,
    filter_not_null,
    filter_plays,
    filter_valid_timestamps,
)

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_LOG2_REGISTERS = 14
# Limits merge fan-in to about a thousand sketches per task, even with a million scan tasks.
_MERGE_GROUPS = 1024


def build_daily_listener_sketches(log: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of listeners per artist and day. Duplicate rows have no effect."""
    return (
        filter_plays(filter_valid_timestamps(log), "artist", "userid")
        .groupBy("artist", utc_date("ts").alias("date"))
        .agg(hll_sketch_agg("userid", _LOG2_REGISTERS).alias("sketch"))
    )


def estimate_listeners_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each artist's distinct listeners per month and overall (period 'all')."""
    month = regexp_replace(col("date").cast("string"), r"\A\+|-\d\d\z", "")
    return (
        daily_sketches.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("artist", "period")
        .agg(
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
        )
    )


def find_heavy_hitter_tracks(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find tracks with at least ``min_share`` of all plays (duplicates included), without counting every track.

    The first pass finds candidates using a fixed number of counters per task, sized to avoid false negatives.
    The second pass counts each candidate and aggregates all other plays into one group. Spark's counter
    limit supports shares down to 0.00001.
    """
    plays = filter_plays(log, *TRACK_KEY).select(
        *TRACK_KEY, xxhash64(*TRACK_KEY).alias("track")
    )
    candidates = _find_heavy_hitter_candidates(plays, "track", min_share)
    # There are at most 2 / min_share candidates, which bounds the size of the broadcast and the window.
    counts = (
        plays.join(broadcast(candidates), col("track") == col("candidate"), "left")
        .groupBy(
            *(
                when(isnotnull("candidate"), col(col_name)).alias(col_name)
                for col_name in TRACK_KEY
            )
        )
        .agg(count("*").alias("estimated_plays"))
        .withColumn("total_plays", F.sum("estimated_plays").over(Window.partitionBy()))
    )
    return filter_not_null(counts, *TRACK_KEY).filter(
        col("estimated_plays") / col("total_plays") >= min_share
    )


def _find_heavy_hitter_candidates(
    df: DataFrame, col_name: str, min_share: float
) -> DataFrame:
    """Return ``candidate`` values from a Misra-Gries sketch of a column, merging per-task sketches in two stages.

    With 8 / min_share counters, the error in a value's share is below min_share / 3, so any value that
    meets the threshold ranks in the top 2 / min_share.
    """
    num_counters = lit(math.ceil(8 / min_share))
    max_candidates = lit(math.ceil(2 / min_share))
    merged_sketch = call_function(
        "approx_top_k_combine", col("summary"), num_counters
    ).alias("summary")
    return (
        df.select(col_name, (spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", col(col_name), num_counters).alias(
                "summary"
            )
        )
        .groupBy(lit("all"))
        .agg(merged_sketch)
        .select(
            inline(
                call_function("approx_top_k_estimate", col("summary"), max_candidates)
            )
        )
        .select(col("item").alias("candidate"))
    )
