"""Exact substring deduplication across documents, using suffix ranking with prefix doubling.

A suffix's initial rank is its prefix bytes. Each round sorts positions by their own rank and the rank
at an increasing offset, then reranks them, doubling the prefix length that a rank represents
(Manber and Myers, "Suffix Arrays", 1993). A position is pruned once its rank is unique to one document.
When ranks cover the full length, every position outside its rank's lowest ``doc_id`` starts a duplicate.

Ranking every byte would shuffle hundreds of times the corpus size, so only candidate segments
(see ``segments``) are ranked. Equal substrings share an anchor, so the segments are repartitioned
by anchor once and all sorts run within partitions.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    first,
    inline,
    isnotnull,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tunemart.functions.arrays import let
from tunemart.llm.expressions import merge_spans, null_to_empty
from tunemart.llm.segments import find_shared_segments
from tunemart.operators.joins import lookup_join, size_aware_lookup_join
from tunemart.session import get_parallelism
from tunemart.storage.scratch import (
    freeing_shuffles,
    materialize,
    materialize_with_metrics,
    release,
)

PREFIX_BYTES = 16
_POSITIONS_PER_TASK = 1_000_000
_TEXT_KEY = ["doc_id", "version"]


def remove_duplicate_substrings(
    documents: DataFrame, length: int = 50, skew_threshold: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the merged ``removed_spans`` and the deduplicated ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``length`` bytes that also occurs in a
    document with a lower id. A span boundary may split a character, so ``kept`` is binary.
    An anchor with more than ``skew_threshold`` candidate segments (by default a quarter of a task's workload)
    is not ranked in a single task; its substrings are grouped by value across the cluster, with the same result.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other, and rows
    with a null id are left intact and do not affect other rows. Other columns are ignored.
    """
    if length <= PREFIX_BYTES:
        raise ValueError(f"repeats must be longer than {PREFIX_BYTES} bytes")
    texts = _version_texts(documents)
    eligible = texts.filter(isnotnull("doc_id") & (octet_length("content") >= length))
    with freeing_shuffles(documents.sparkSession):
        segments = materialize(find_shared_segments(eligible, length))
        candidates, metrics = materialize_with_metrics(
            _with_segment_bytes(
                segments.filter("NOT copy"), eligible, length, skew_threshold
            ),
            size=F.sum(octet_length("bytes")),
        )
        num_tasks = max(
            get_parallelism(documents.sparkSession),
            math.ceil((metrics["size"] or 0) / _POSITIONS_PER_TASK),
        )
        ranked = _find_duplicates_by_rank(
            candidates.filter("NOT crowded").repartition(num_tasks, "anchor"), length
        )
        copies = segments.filter("copy").select(
            *_TEXT_KEY, "start", lit(0), col("strings") - 1
        )
        duplicates = ranked.union(
            _find_duplicates_by_bytes(candidates.filter("crowded"), length)
        ).union(copies)
        # All substrings in a segment overlap, so its first and last duplicates cover every byte between them.
        start = col("start")
        span = struct(
            (start + col("first")).alias("start"),
            (start + col("last") + length).alias("end"),
        )
        removed = materialize(
            duplicates.groupBy(*_TEXT_KEY).agg(
                merge_spans(collect_list(span)).alias("removed_spans")
            )
        )
    release(segments, candidates)

    with_spans = lookup_join(texts, removed, _TEXT_KEY).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    num_bytes = octet_length("content").cast("long")
    deduplicated = let(
        col("content"), lambda content: _remove_spans(content, col("removed_spans"))
    )
    return with_spans.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        "removed_spans",
        deduplicated.alias("kept"),
    )


def _version_texts(documents: DataFrame) -> DataFrame:
    """Return each text as binary, with a ``version`` that is the content hash for duplicate ids and 0 otherwise."""
    texts = documents.select(
        col("doc_id").cast("long"),
        null_to_empty("text").cast("binary").alias("content"),
    )
    duplicate_ids = materialize(texts.groupBy("doc_id").count().filter("count > 1"))
    version = when(isnotnull("count"), xxhash64("content")).otherwise(0)
    return size_aware_lookup_join(texts, duplicate_ids, ["doc_id"]).select(
        "doc_id", version.alias("version"), "content"
    )


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, length: int, skew_threshold: int
) -> DataFrame:
    """Return the segments whose anchor has candidates in multiple documents, with their ``bytes`` added."""
    anchor_stats = segments.groupBy("anchor").agg(
        (count("*") > skew_threshold).alias("crowded"),
        (F.min("doc_id") < F.max("doc_id")).alias("contested"),
    )
    shared_segments = lookup_join(
        segments, anchor_stats.filter("contested"), ["anchor"], "inner"
    )
    segment = struct("anchor", "crowded", "start", "strings")
    segments_by_text = shared_segments.groupBy(*_TEXT_KEY).agg(
        collect_list(segment).alias("own")
    )
    exploded = lookup_join(texts, segments_by_text, _TEXT_KEY, "inner").select(
        *_TEXT_KEY, "content", inline("own")
    )
    segment_bytes = substring("content", col("start") + 1, col("strings") + length - 1)
    return exploded.withColumn("bytes", segment_bytes).drop("content")


def _explode_suffixes(segments: DataFrame, width: int) -> DataFrame:
    """Explode segments into one row per offset (``place``), with the ``width`` bytes starting there as ``leading``."""
    positions = segments.withColumn(
        "place", explode(sequence(lit(0), octet_length("bytes") - width))
    )
    return positions.withColumn(
        "leading", substring("bytes", col("place") + 1, width)
    ).drop("bytes")


def _find_duplicates_by_rank(segments: DataFrame, length: int) -> DataFrame:
    """Return the offsets of each segment's ``first`` and ``last`` substring that also occurs under a lower ``doc_id``."""
    steps = []
    while (prefix_length := PREFIX_BYTES + sum(steps)) < length:
        steps.append(min(prefix_length, length - prefix_length))

    positions = _explode_suffixes(segments, PREFIX_BYTES + steps[0]).filter(
        _is_needed(steps[1:])
    )
    prefix, next_prefix = (
        substring("leading", offset + 1, PREFIX_BYTES) for offset in (0, steps[0])
    )
    ranks = _rerank_positions(
        positions.withColumns({"rank": prefix, "rank_ahead": next_prefix}).drop(
            "leading"
        )
    )
    for next_step_idx, step in enumerate(steps[1:], 2):
        lookahead_window = (
            Window.partitionBy("anchor", *_TEXT_KEY, "start")
            .orderBy("place")
            .rangeBetween(step, step)
        )
        rank_pairs = ranks.withColumn(
            "rank_ahead", first("rank").over(lookahead_window)
        )
        ranks = _rerank_positions(
            rank_pairs.filter(
                isnotnull("rank_ahead") & _is_needed(steps[next_step_idx:])
            )
        )
    duplicates_by_segment = ranks.filter(col("doc_id") > col("smallest")).groupBy(
        "anchor", *_TEXT_KEY, "start"
    )
    return duplicates_by_segment.agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    ).drop("anchor")


def _rerank_positions(positions: DataFrame) -> DataFrame:
    """Rerank each anchor's positions by rank pair, dropping those whose rank occurs in only one document."""
    rank_window = Window.partitionBy("anchor").orderBy("rank", "rank_ahead")
    peer_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranked = positions.withColumns(
        {
            "rank": dense_rank().over(rank_window),
            "smallest": F.min("doc_id").over(peer_window),
            "largest": F.max("doc_id").over(peer_window),
        }
    )
    return ranked.filter(col("smallest") < col("largest"))


def _is_needed(steps: list[int]) -> Column:
    """Check whether ``place`` is reachable from a substring start in the segment using the remaining steps."""
    offsets = reduce(
        lambda acc, step: acc | {offset + step for offset in acc}, steps, {0}
    )
    return reduce(
        operator.or_,
        ((col("place") - offset).between(0, col("strings") - 1) for offset in offsets),
    )


def _find_duplicates_by_bytes(segments: DataFrame, length: int) -> DataFrame:
    """Like ``_find_duplicates_by_rank``, but avoids hot keys by joining each substring only to its lowest ``doc_id``."""
    originals = (
        _explode_suffixes(segments, length)
        .groupBy("anchor", "leading")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("anchor", "doc_id")
        .agg(collect_list("leading").alias("originals"))
    )

    def is_duplicate(offset: Column) -> Column:
        return ~array_contains(
            "originals", substring("bytes", offset + 1, length)
        ).eqNullSafe(True)

    offsets = F.filter(sequence(lit(0), col("strings") - 1), is_duplicate)
    matches = (
        lookup_join(segments, originals, ["anchor", "doc_id"])
        .withColumn("places", offsets)
        .filter(size("places") > 0)
    )
    return matches.select(*_TEXT_KEY, "start", array_min("places"), array_max("places"))


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the content with the spans removed. Casting binary to string and back is lossless."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length("content"))
    pieces = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(pieces, "").cast("binary")
