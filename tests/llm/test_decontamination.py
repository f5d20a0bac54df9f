"""Tests for benchmark decontamination against a brute-force sliding-window comparison."""

import math
import random
import re

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    settings,
)
from tests.llm.corpus import documents, random_text
from tunemart.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tunemart.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items, config):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        window_size = min(len(item_words), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(
            len(item_words) - window_size + 1 if window_size else 0
        ):
            for start in range(len(words) - window_size + 1):
                n_matches = sum(
                    words[start + i : start + i + shingle_size]
                    == item_words[item_start + i :][:shingle_size]
                    for i in offsets
                )
                if n_matches >= math.ceil(config.containment * len(offsets)):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        benchmark_contamination(spark, corpus_dir),
        BENCHMARK_CONTAMINATION_SQL,
        corpus_dir,
    )


@pytest.mark.parametrize(
    ("overlap", "broadcasts"),
    [
        (OverlapConfig(6, 3), "10m"),
        (OverlapConfig(6, 3), "-1"),
        (OverlapConfig(7, 2, containment=0.6), "10m"),
    ],
)
def test_dense_overlaps_and_edge_cases_match_brute_force(spark, overlap, broadcasts):
    rng = random.Random(3)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é", "É"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(n_words)
        )

    items = [
        (1, make_text(12)),
        (2, make_text(9)),
        (2, make_text(5)),
        (None, make_text(6)),
        (3, "Solo"),
        (4, "x y"),
        (5, "?!"),
        (6, None),
    ]
    items += [items[0], (10, items[0][1])]
    rows = [(doc_id, make_text(rng.randint(1, 40))) for doc_id in range(40)]
    rows += [
        (50, None),
        (51, ""),
        (52, "solo"),
        (53, "y x y x"),
        (53, "x"),
        (None, items[0][1]),
        rows[0],
        rows[0],
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcasts}):
        result_df = find_contamination(
            documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA), overlap
        )
        actual = collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_hit", "item_ids"
        )
    assert_same_rows(
        actual,
        [(doc_id, *brute_force(doc_text, items, overlap)) for doc_id, doc_text in rows],
    )


def test_drops_long_document_with_contamination_at_end(spark):
    item_text = random_text(1, 10)
    nine_words = item_text.rpartition(" ")[0]
    input_df = documents(
        spark,
        [
            (1, f"{random_text(2, 100_000)} {item_text}"),
            (2, nine_words),
            (None, None),
            (None, item_text),
        ],
    )
    clean_df = drop_contaminated(
        input_df, spark.createDataFrame([(1, item_text)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == input_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text", "document") == [
        (None, None, "own"),
        (2, nine_words, "own"),
    ]


def test_empty_tables(spark):
    input_df = documents(spark, [(1, "a b")])
    benchmark_df = spark.createDataFrame([(1, "a b")], BENCHMARK_SCHEMA)
    assert collect_sorted_rows(find_contamination(input_df, benchmark_df.limit(0))) == [
        (1, 2, 0, [], [])
    ]
    assert (
        collect_sorted_rows(find_contamination(input_df.limit(0), benchmark_df)) == []
    )
