"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join, using only built-in functions.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that contains
``needed`` of a window's n shingles must contain at least one of any n - needed + 1 of them. Only that many, the
rarest in the corpus, are therefore joined with the documents. Each match determines the window's start position.
Length and position filters discard windows that would not fit, and the remaining candidates are verified word by word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    md5,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tunemart.llm.expressions import (
    ascii_lower,
    covered_length,
    document_key,
    merge_spans,
    null_to_empty,
)
from tunemart.operators.joins import fits_broadcast, lookup_join, size_aware_lookup_join
from tunemart.storage.scratch import materialize, materialize_with_metrics

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: at least a ``containment`` fraction of the shingles in ``window_words`` consecutive item words.

    A shorter item forms a single window. A containment of 1 requires a word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "shingles must fit in a window, and containment must be above 0 and at most 1"
            )


VERBATIM = OverlapConfig()


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = VERBATIM
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` for each document row.

    The benchmark needs ``item_id`` and ``text`` columns. Matching ignores ASCII case. ``hit_spans`` holds
    the zero-based word ranges covered by matching windows, and ``item_ids`` holds the sorted distinct
    ids of those windows' items.

    Null or empty text has no words or windows. Duplicate rows and rows with a duplicate or null id are each
    evaluated on their own text. Items with a null id can match but are not listed. Other columns are ignored.
    """
    windows, matches = _find_window_matches(documents, benchmark, config)
    item_matches = size_aware_lookup_join(
        matches, windows.select("window_id", "item_id"), ["window_id"], "inner"
    )
    matches_by_document = item_matches.groupBy("document").agg(
        merge_spans(collect_set(struct("start", "end"))).alias("hit_spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_words = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")
    word_counts = documents.select(
        document_key().alias("document"), n_words.alias("n_words")
    )
    return (
        lookup_join(word_counts, matches_by_document, ["document"])
        .withColumns(
            {name: coalesce(name, array()) for name in ("hit_spans", "item_ids")}
        )
        .select(
            "document.doc_id",
            "n_words",
            covered_length("hit_spans").alias("n_hit"),
            "hit_spans",
            "item_ids",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = VERBATIM
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    _, matches = _find_window_matches(documents, benchmark, config)
    keyed = documents.select(document_key().alias("document"), struct("*").alias("row"))
    return size_aware_lookup_join(
        keyed, materialize(matches.select("document").distinct()), ["document"], "anti"
    ).select("row.*")


def _find_window_matches(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the benchmark windows and their matches as ``document``, ``window_id``, ``start`` and ``end``."""
    windows, metrics = materialize_with_metrics(
        _build_windows(benchmark, config), widths=collect_set("width")
    )
    tokenized = documents.select(
        document_key().alias("document"), _tokenize().alias("words")
    )
    shingles = _explode_shingles(
        tokenized, sorted(metrics["widths"]) or [config.shingle_words]
    )
    prefixes = materialize(
        _select_prefix_shingles(windows, shingles.select("shingle"), config)
    )

    if fits_broadcast(prefixes):
        # Broadcast the prefixes so the join and verification run in the scan stage, without shuffling documents.
        candidates = shingles.join(broadcast(prefixes), "shingle")
    else:
        candidates = lookup_join(
            lookup_join(shingles.drop("words"), prefixes, ["shingle"], "inner"),
            tokenized,
            ["document"],
            "inner",
        )
    start = col("place") - col("offset")
    end = start + size("window")
    is_match = when(
        (start >= 0) & (end <= size("words")),
        _count_shared_shingles(start, config) >= col("needed"),
    )
    return windows, candidates.filter(is_match).select(
        "document", "window_id", start.alias("start"), end.alias("end")
    )


def _tokenize() -> Column:
    return regexp_extract_all(ascii_lower(null_to_empty("text")), lit(WORD_PATTERN), 0)


def _shingle_hash(
    words_col: str, start: Column, width: Column | int, max_width: int
) -> Column:
    return xxhash64(
        *(
            when(lit(offset) < width, get(words_col, start + offset))
            for offset in range(max_width)
        )
    )


def _build_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        size("words") > 0
    )
    window_starts = sequence(
        lit(1), greatest(size("words") - config.window_words + 1, lit(1))
    )
    return (
        items.withColumn("first", explode(window_starts))
        .select(
            "item_id", F.slice("words", "first", config.window_words).alias("window")
        )
        .distinct()
        .withColumn("window_id", unhex(md5(array_join("window", " "))))
        .withColumn("width", least(size("window"), lit(config.shingle_words)))
    )


def _explode_shingles(tokenized: DataFrame, widths: Sequence[int]) -> DataFrame:
    # Use an outer explode: with an inner one, Spark infers a filter that tokenizes every text a second time.
    exploded = tokenized.select(
        "*", posexplode_outer("words").alias("place", "word")
    ).drop("word")
    hashes = [_shingle_hash("words", col("place"), width, width) for width in widths]
    return exploded.withColumn(
        "shingle", explode(array(*hashes)) if len(hashes) > 1 else hashes[0]
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus_shingles: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select the rarest shingles of each distinct window, just enough to guarantee no false negatives."""
    n_shingles = size("window") - col("width") + 1
    window_shingles = materialize(
        windows.drop("item_id")
        .distinct()
        .withColumn("offset", explode(sequence(lit(0), n_shingles - 1)))
        .withColumn(
            "shingle",
            _shingle_hash("window", col("offset"), col("width"), config.shingle_words),
        )
    )
    occurrences = size_aware_lookup_join(
        corpus_shingles,
        window_shingles.select("shingle").distinct(),
        ["shingle"],
        "semi",
    )
    with_counts = lookup_join(
        window_shingles, occurrences.groupBy("shingle").count(), ["shingle"]
    )
    by_rarity = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    return (
        with_counts.withColumn(
            "needed",
            greatest(ceil(F.round(n_shingles * config.containment, 9)), lit(1)),
        )
        .withColumn("rarity", row_number().over(by_rarity))
        .filter(col("rarity") <= n_shingles - col("needed") + 1)
        .drop("count", "rarity")
    )


def _count_shared_shingles(start: Column, config: OverlapConfig) -> Column:
    """Count the window's shingles that match the document at their offsets from ``start``.

    The sum is unrolled because a higher-order array function would break whole-stage code generation,
    and every candidate row would then carry a copy of its document's words to the next operator.
    """

    def matches_at(offset: int) -> Column:
        is_equal = F.slice("words", start + offset + 1, "width") == F.slice(
            "window", offset + 1, "width"
        )
        return ((offset + col("width") <= size("window")) & is_equal).cast("int")

    return sum(map(matches_at, range(config.window_words - config.shingle_words + 1)))
