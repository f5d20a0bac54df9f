"""Tests for source mixing: per-source targets, balanced sampling and reproducibility."""

import random
from collections import Counter, defaultdict

import pytest

from tests.compare import collect_sorted_rows, settings
from tests.llm.corpus import documents, read_table_rows
from tunemart.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from tunemart.llm.queries import source_mix

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(source_sizes):
    weights = {
        source: (3, 1, 2)[index % 3]
        for index, source in enumerate(sorted(source_sizes))
    }
    targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_query_meets_source_targets(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "source", "text")
    word_counts = {doc_id: len(text.encode().split()) for doc_id, _, text in rows}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, source, _ in rows:
        source_sizes[source] += word_counts[doc_id]
    targets = compute_expected_targets(source_sizes)
    plan_rows = source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in plan_rows} == word_counts and len(
        plan_rows
    ) == len(word_counts)
    for row in plan_rows:
        assert row.taken in (0, row.size, 2 * row.size)
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_multi_block_sampling_balances_words_and_documents_without_length_bias(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, "hot" if doc_id % 4 else None, "w " * rng.choice([1, 1, 5, 9, 40]))
        for doc_id in range(4000)
    ]
    input_df = documents(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    weights_df = spark.createDataFrame([("hot", 1.0), (None, 1.0)], WEIGHTS_SCHEMA)
    plan_rows = collect_sorted_rows(
        plan_mix(input_df, weights_df, volume=0.6, block_rows=64)
    )
    by_source = defaultdict(list)
    for _, source, size, source_size, target, copies in plan_rows:
        by_source[source, target / source_size].append((size, copies))
    for (_, rate), allocations in by_source.items():
        assert abs(sum(size * (copies - rate) for size, copies in allocations)) <= 20
        assert abs(sum(copies - rate for _, copies in allocations)) < 2
        longest_doc_copies = [copies for size, copies in allocations if size == 40]
        assert sum(longest_doc_copies) / len(longest_doc_copies) == pytest.approx(
            rate, abs=0.05
        )
    assert (
        collect_sorted_rows(
            plan_mix(input_df.repartition(7), weights_df, volume=0.6, block_rows=64)
        )
        == plan_rows
    )


def test_weights_and_resamples_edge_case_rows(spark):
    two_words, four_words = "w w", "w w\tw\nw"
    rows = [
        (1, "a", two_words),
        (1, "a", two_words),
        (None, "b", four_words),
        (3, None, four_words),
        (4, "Z", None),
        (5, "c", four_words),
    ]
    input_df = documents(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    assert collect_sorted_rows(assign_round_robin_weights(input_df, [3, 1, 2])) == [
        (None, 1.0),
        ("Z", 3.0),
        ("a", 1.0),
        ("b", 2.0),
        ("c", 3.0),
    ]
    plan_df = plan_mix(
        input_df,
        spark.createDataFrame(
            [("a", 9.0), ("b", 1.0), (None, 1.0), ("Z", 5.0)], WEIGHTS_SCHEMA
        ),
    )
    expected = [(None, 4, 1), (1, 8, 2), (1, 8, 2), (3, 4, 1), (4, 0, 0), (5, 0, 0)]
    assert collect_sorted_rows(plan_df, "doc_id", "target", "copies") == expected
    assert collect_sorted_rows(apply_mix(input_df, plan_df), "doc_id", "copy") == [
        (None, 1),
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (3, 1),
    ]


def test_empty_input_produces_empty_mix(spark):
    empty_df = documents(spark, [], SOURCE_DOCUMENTS_SCHEMA)
    assert (
        apply_mix(
            empty_df, plan_mix(empty_df, assign_round_robin_weights(empty_df, [1]))
        ).collect()
        == []
    )


def test_applies_plan_with_auto_broadcast_disabled(spark):
    input_df = documents(
        spark,
        [(1, "a", "w w"), (None, "a", "w"), (3, None, "w w w"), (4, "a", None)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = apply_mix(
            input_df,
            plan_mix(input_df, assign_round_robin_weights(input_df, [1]), volume=2.0),
        )
        assert collect_sorted_rows(mixed_df, "doc_id", "copy") == [
            (doc_id, copy) for doc_id in (None, 1, 3, 4) for copy in (1, 2)
        ]
