"""An exact edit-distance join that only compares strings with a segment in common.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one intact, with a bounded shift
(Li et al., "Pass-Join", 2011). This reduces the search to an equi-join for strings of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from tunemart.operators.joins import lookup_join


def edit_distance_join(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    text_col: str,
    candidate_text_col: str,
    max_edits: int,
) -> DataFrame:
    """Join rows to candidates with equal keys and text within ``max_edits``, adding the edit ``distance``.

    A pair is returned once per shared segment, so aggregate or deduplicate the result.
    """
    num_segments = max_edits + 1
    index_df = (
        candidates.withColumn("_length", length(candidate_text_col))
        .withColumn("_piece", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("_content", _hash_segment(candidate_text_col, num_segments, lit(0)))
    )
    probes = array(
        *(struct(*map(lit, probe)) for probe in _enumerate_probes(max_edits))
    )
    probe_df = (
        df.select("*", inline(probes).alias("_longer_by", "_piece", "_shift"))
        .withColumn("_length", length(text_col) - col("_longer_by"))
        .withColumn("_content", _hash_segment(text_col, num_segments, col("_shift")))
    )
    return (
        lookup_join(
            probe_df, index_df, [*keys, "_length", "_piece", "_content"], "inner"
        )
        .withColumn("distance", levenshtein(text_col, candidate_text_col, max_edits))
        .filter(col("distance") >= 0)
        .drop("_length", "_piece", "_content", "_longer_by", "_shift")
    )


def _enumerate_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """List every (length difference, segment, shift) to probe for an intact segment.

    At least one intact segment has no more edits before it than segments before it, and likewise
    after it. This bounds its shift from both ends of the string.
    """
    offsets = range(-max_edits, max_edits + 1)
    return [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]


def _hash_segment(text_col: str, num_segments: int, shift: Column) -> Column:
    start, end = (
        floor(col("_length") * (col("_piece") + offset) / num_segments)
        for offset in (0, 1)
    )
    return xxhash64(
        substr(text_col, (start + shift + 1).cast("int"), (end - start).cast("int"))
    )
