"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows, settings
from tests.llm.corpus import (
    documents,
    random_text,
    replace_random_words,
    read_table_rows,
)
from tunemart.llm import near_duplicates
from tunemart.llm.arrays import mix64
from tunemart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tunemart.llm.queries import near_duplicate_groups
from tunemart.llm.shingle_sets import similarity_sketch


def brute_force(rows, shingle_size, threshold_pct):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            n_shared = len(left & right)
            if 100 * n_shared >= threshold_pct * (len(left) + len(right) - n_shared):
                groups.update(
                    dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
                )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            min(groups[doc_id]) == doc_id,
        )
        for doc_id, _ in rows
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force(
        read_table_rows(corpus_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert_same_rows(
        collect_sorted_rows(near_duplicate_groups(spark, corpus_dir)), expected
    )


@pytest.mark.parametrize("crowded_tiles", [0, 1000])
def test_clusters_spanning_many_tiles_stay_connected(spark, crowded_tiles):
    base = random_text(1, 120)
    variants = [replace_random_words(base, seed, 3 + seed % 3) for seed in range(40)]
    chain = [random_text(2, 120)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 2))
    texts = [
        *variants,
        *(replace_random_words(text, 99, 1) for text in variants[::2]),
        *chain,
        base,
        base.upper(),
    ]
    texts += [replace_random_words(base, seed, 1) for seed in range(100, 130)]
    rows = [(index * 37 % 211 - 100, text) for index, text in enumerate(texts)]
    config = SimilarityConfig(3, 0.85, tile_documents=6, crowded_tiles=crowded_tiles)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            group_near_duplicates(documents(spark, rows), config)
        )
    assert_same_rows(actual, brute_force(rows, 3, 85))


def test_templated_pages_are_compared_only_with_their_near_duplicates(
    spark, monkeypatch
):
    template = random_text(7, 94)
    pages = [f"{template} {random_text(seed, 10)}" for seed in range(100, 400)]
    # A Jaccard similarity of 102/120 is exactly at the threshold; 102/121 is just below it.
    extended_pages = [
        f"{page} {random_text(seed, 18 + seed % 2)}"
        for seed, page in enumerate(pages[:40], start=1000)
    ]
    rows = list(enumerate([*pages, *extended_pages]))
    rows += rows[:3]
    probe_counts = []
    original_meet_hosts = near_duplicates._meet_hosts

    def meet_hosts_spy(probes_df, similarity):
        probe_counts.append(probes_df.count())
        return original_meet_hosts(probes_df, similarity)

    monkeypatch.setattr(near_duplicates, "_meet_hosts", meet_hosts_spy)
    actual = collect_sorted_rows(
        group_near_duplicates(
            documents(spark, rows), SimilarityConfig(3, 0.85, tile_documents=8)
        )
    )
    assert_same_rows(actual, brute_force(rows, 3, 85))
    assert sum(not is_kept for *_, is_kept in actual) == 20
    assert max(probe_counts) < 1.5 * len(rows)


def test_threshold_is_inclusive_and_short_and_long_texts_are_compared_in_full(spark):
    words = random_text(3, 24).split()
    long_text = random_text(4, 60_000)
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[5:]),
        None,
        None,
        "",
        " \n",
    ]
    texts += ["a b", "A\tB", "a", "b a", "É", "é", "a\0"]
    rows = list(
        enumerate(
            [
                *texts,
                long_text,
                f"{long_text} {random_text(5, 16_000)}",
                f"{long_text} end",
            ]
        )
    )
    expected = brute_force(rows, 5, 80)
    assert [row[2] for row in expected[:3]] == [0, 0, 2]
    assert_same_rows(
        collect_sorted_rows(group_near_duplicates(documents(spark, rows))), expected
    )


def test_keeps_one_row_per_group(spark):
    text = random_text(6, 100)
    rows = [
        (2, text),
        (2, text),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (4, None),
        (5, None),
        (6, "b"),
        (6, "a"),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (2, text),
        (4, None),
        (5, None),
        (6, "a"),
    ]
    assert drop_near_duplicates(input_df.limit(0)).collect() == []


@pytest.mark.parametrize("size", [1, 5, 2000])
def test_sketches_estimate_jaccard_similarity(size):
    def estimate_jaccard(start):
        hashes = mix64(np.arange(start, start + 4 * size, dtype=np.uint64))
        return np.mean(
            similarity_sketch(hashes[:-size], 256)
            == similarity_sketch(hashes[size:], 256)
        )

    estimates = [estimate_jaccard(start) for start in range(0, 2_000_000, 10_000)]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.std(estimates) < 1.15 * np.sqrt(0.25 / 256)
