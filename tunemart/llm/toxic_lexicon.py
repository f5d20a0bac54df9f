"""Learn a lexicon of abusive words and stems from labelled documents, and calibrate the severity of their misspellings."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tunemart.functions.text import lower
from tunemart.llm.term_matcher import (
    LOOKALIKE_DIGITS,
    LOOKALIKE_LETTERS,
    STEM_WILDCARD,
    Match,
    TermMatcher,
    allowed_edits,
)
from tunemart.storage.scratch import materialize, release

STEM_LENGTHS = range(3, 9)
MAX_TERM_LENGTH = 40
MIN_PRECISION = 0.7
# Expected fraction of a term's occurrences that contain one additional typo.
TYPO_RATE = 0.05
_COMMON_USES = 100
_SHORT_TERM_LENGTH = 4


@dataclass(frozen=True)
class Lexicon:
    """Maps each match to the probability (below 1) that it makes a text toxic. ``harmless`` lists known false positives."""

    severity: Mapping[Match, float]
    harmless: frozenset[str] = frozenset()

    @classmethod
    def of_terms(
        cls, terms: Sequence[str], severity: float = 0.9, edit_decay: float = 0.9
    ) -> "Lexicon":
        """Build a lexicon from a curated list of lower-case terms, for use without labels.

        Terms of up to four letters must match exactly: without labels, their typos are indistinguishable from common words.
        """
        matches = (
            match
            for match in _possible_matches(terms)
            if not match.edits or len(match.term) > _SHORT_TERM_LENGTH
        )
        return cls({match: severity * edit_decay**match.edits for match in matches})


def learn_lexicon(sample: DataFrame, max_terms: int = 5000) -> Lexicon:
    """Fit a lexicon of up to ``max_terms`` to the output of ``sample_labelled_documents``.

    The lexicon is empty unless both labels are present.
    """
    examples = materialize(_deduplicate_examples(sample))
    doc_sizes = examples.select(
        "doc_id", "label", F.size("words").alias("uses")
    ).collect()
    toxic_doc_sizes = {row.doc_id: row.uses for row in doc_sizes if row.label}
    clean_word_count = sum(row.uses for row in doc_sizes if not row.label)
    if not (clean_word_count and any(toxic_doc_sizes.values())):
        return Lexicon({})

    vocabulary = materialize(
        examples.select("label", explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("uses"), F.sum("label").alias("toxic"))
    )
    candidates, frequency_histogram = _find_candidate_terms(
        vocabulary, examples.filter("label = 1"), max_terms
    )
    terms = _select_terms(
        candidates, frequency_histogram, toxic_doc_sizes, clean_word_count
    )
    lexicon = _calibrate(
        terms, vocabulary, _toxic_ratio(toxic_doc_sizes, clean_word_count)
    )
    release(examples, vocabulary)
    return lexicon


def _possible_matches(terms: Sequence[str]) -> list[Match]:
    return [
        Match(term, edits) for term in terms for edits in range(allowed_edits(term) + 1)
    ]


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash, with its distinct ``words``.

    Near-duplicates would otherwise make all their rare words look toxic.
    """
    normalized = translate(lower("text"), LOOKALIKE_DIGITS, LOOKALIKE_LETTERS)
    tokenized = sample.withColumn(
        "words", regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)
    )
    shingles = transform(
        "words", lambda _, index: xxhash64(F.slice("words", index + 1, 3))
    )
    example = struct("doc_id", array_distinct("words").alias("words"))
    return (
        tokenized.groupBy("label", array_min(shingles))
        .agg(F.min(example).alias("first"))
        .select("label", "first.*")
    )


def _explode_terms(word: Column) -> Column:
    stems = (
        when(length(word) >= n, concat(left(word, lit(n)), lit(STEM_WILDCARD)))
        for n in STEM_LENGTHS
    )
    return explode(
        array_compact(array(when(length(word) <= MAX_TERM_LENGTH, word), *stems))
    )


def _find_candidate_terms(
    vocabulary: DataFrame, toxic_examples: DataFrame, max_terms: int
) -> tuple[list[Row], dict[int, int]]:
    """Return the terms that meet ``MIN_PRECISION``, and a histogram of term frequencies.

    Each candidate lists the document ID of every toxic occurrence.
    """
    term_counts = materialize(
        vocabulary.withColumn("term", _explode_terms(col("word")))
        .groupBy("term")
        .agg(
            F.sum("uses").alias("uses"),
            F.sum("toxic").alias("toxic"),
            F.count("*").alias("words"),
        )
        .filter(
            (col("uses") > 1)
            & ((col("words") > 1) | ~col("term").endswith(STEM_WILDCARD))
        )
    )
    toxic_terms = term_counts.filter(
        col("toxic") >= MIN_PRECISION * col("uses")
    ).orderBy(desc("toxic"), "term")
    words = toxic_examples.select("doc_id", explode("words").alias("word"))
    occurrences = words.withColumn("term", _explode_terms(col("word")))
    by_term = occurrences.join(broadcast(toxic_terms.limit(max_terms)), "term").groupBy(
        "term", "uses"
    )
    candidates = by_term.agg(collect_list("doc_id").alias("documents")).collect()
    frequency_histogram = dict(
        term_counts.groupBy(least("uses", lit(_COMMON_USES))).count().collect()
    )
    release(term_counts)
    return candidates, frequency_histogram


def _toxic_ratio(toxic_doc_sizes: Mapping[int, int], clean_word_count: int) -> float:
    return sum(toxic_doc_sizes.values()) / (
        sum(toxic_doc_sizes.values()) + clean_word_count
    )


def _select_terms(
    candidates: Sequence[Row],
    frequency_histogram: Mapping[int, int],
    toxic_doc_sizes: Mapping[int, int],
    clean_word_count: int,
) -> list[str]:
    """Select the terms whose log-likelihood ratio is significant after correcting for multiple comparisons.

    Then repeat greedily on the toxic documents that no selected term covers, where weaker evidence becomes significant.
    """

    def score_significance(
        candidate: Row, doc_sizes: Mapping[int, int], prior: float
    ) -> float:
        toxic_ids = [doc_id for doc_id in candidate.documents if doc_id in doc_sizes]
        clean_count = candidate.uses - len(candidate.documents)
        total = len(toxic_ids) + clean_count
        if (
            len(set(toxic_ids)) < 2
            or len(toxic_ids) < max(MIN_PRECISION, prior) * total
        ):
            return -math.inf
        llr = sum(
            n * math.log(n / total / p)
            for n, p in ((len(toxic_ids), prior), (clean_count, 1 - prior))
            if n
        )
        return llr - math.log(
            sum(
                count
                for freq, count in frequency_histogram.items()
                if freq >= min(total, _COMMON_USES)
            )
        )

    def rank_significant_terms(doc_sizes: Mapping[int, int]) -> list[Row]:
        prior = _toxic_ratio(doc_sizes, clean_word_count)
        ranked = sorted(
            (
                (score_significance(row, doc_sizes, prior), row.term, row)
                for row in candidates
            ),
            reverse=True,
        )
        return [row for score, _, row in ranked if score > 0]

    selected: dict[str, set[int]] = {}
    for candidate in rank_significant_terms(toxic_doc_sizes):
        whole_word_doc_sets = (
            doc_ids
            for term, doc_ids in selected.items()
            if not term.endswith(STEM_WILDCARD)
        )
        if not any(
            doc_ids > set(candidate.documents) for doc_ids in whole_word_doc_sets
        ):
            selected[candidate.term] = set(candidate.documents)
    while True:
        covered = set().union(*selected.values())
        remaining = rank_significant_terms(
            {
                doc_id: size
                for doc_id, size in toxic_doc_sizes.items()
                if doc_id not in covered
            }
        )
        if not remaining:
            return sorted(selected)
        selected[remaining[0].term] = set(remaining[0].documents)


def _calibrate(
    terms: Sequence[str], vocabulary: DataFrame, toxic_ratio: float
) -> Lexicon:
    """Estimate each match's severity from the vocabulary words it matches. Words seen once are a proxy for unseen words."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms)
        for batch in batches:
            text = " ".join(batch["word"].to_pylist())
            if records := [
                {"word": text[start:end], **match._asdict()}
                for start, end, match in matcher.find(text)
            ]:
                yield pa.RecordBatch.from_pylist(records)

    matched = vocabulary.select("word").mapInArrow(
        match_batches, "word string, term string, edits bigint"
    )
    toxic_counts = dict.fromkeys(_possible_matches(terms), 0)
    total_counts = dict.fromkeys(_possible_matches(terms), 0)
    harmless = set()
    for row in matched.join(vocabulary, "word").collect():
        if row.uses - row.toxic > max(row.toxic, 1):
            harmless.add(row.word)
        else:
            toxic_counts[row.term, row.edits] += row.toxic
            total_counts[row.term, row.edits] += row.uses

    def estimate_severity(match: Match) -> float:
        pseudocount = (
            toxic_counts[match.term, 0] * TYPO_RATE**match.edits if match.edits else 0.5
        )
        precision = (toxic_counts[match] + pseudocount) / (
            total_counts[match] + pseudocount + 0.5
        )
        return max(precision - toxic_ratio, 0.0) / (1 - toxic_ratio)

    return Lexicon(
        {match: estimate_severity(match) for match in toxic_counts}, frozenset(harmless)
    )
