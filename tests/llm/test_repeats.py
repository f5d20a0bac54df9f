"""Tests for substring deduplication against a brute-force index of all fixed-length substrings."""

import random
import re

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows, settings
from tests.llm.corpus import (
    documents,
    random_text,
    replace_random_words,
    sha256,
    read_table_rows,
)
from tunemart.llm.queries import repeated_passages
from tunemart.llm.repeats import remove_duplicate_substrings


def brute_force(rows, length):
    def iter_substrings(text):
        content = (text or "").encode()
        return (
            content[start : start + length]
            for start in range(len(content) - length + 1)
        )

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(iter_substrings(text), doc_id))
    for doc_id, text in rows:
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start, substring in enumerate(iter_substrings(text)):
            if doc_id is not None and min_doc_ids[substring] < doc_id:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(content), spans, bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )


def test_query_matches_brute_force(spark, corpus_dir):
    expected = [
        (doc_id, size, size - len(remaining_bytes), len(spans), sha256(remaining_bytes))
        for doc_id, size, spans, remaining_bytes in brute_force(
            read_table_rows(corpus_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert_same_rows(
        collect_sorted_rows(repeated_passages(spark, corpus_dir)), expected
    )


@pytest.mark.parametrize(
    ("length", "crowd", "fan_out"), [(50, 256, 1000), (17, 3, 5), (70, 256, 1000)]
)
def test_periodic_texts_frequent_passages_and_edge_cases_match_brute_force(
    spark, monkeypatch, length, crowd, fan_out
):
    monkeypatch.setattr("tunemart.llm.segments._FAN_OUT", fan_out)
    rng = random.Random(6)
    shared_line = random_text(1, 15)
    long_text = random_text(2, 30_000)
    texts = [
        "".join(rng.choices(["ab", "a" * 9, "é😀", "b"], [6, 3, 1, 1], k=60))
        for _ in range(40)
    ]
    texts += [
        f"{random_text(seed, 3)} {shared_line} {random_text(-seed, 3)}"
        for seed in range(10, 70)
    ]
    texts += [
        "a" * 2000,
        "a" * 700,
        long_text,
        replace_random_words(long_text, 1, 200),
        random_text(3, 30) * 2,
        None,
        "",
        "z" * 49,
        "z" * 49,
    ]
    texts += ["q" * 30, "q" * 30, "q" * 60, "y" * 50, "y" * 50]
    rows = [(index * 37 % 211 - 100, text) for index, text in enumerate(texts)]
    rows += [
        (None, shared_line),
        (500, random_text(4, 30)),
        (500, random_text(4, 30)),
        (500, shared_line),
        (2**62, random_text(4, 30)),
    ]
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1" if crowd == 3 else "10m"}
    ):
        actual = collect_sorted_rows(
            remove_duplicate_substrings(documents(spark, rows), length, crowd)
        )
    assert_same_rows(actual, list(brute_force(rows, length)))


def test_segment_stays_open_when_all_buffered_records_are_duplicates(
    spark, monkeypatch
):
    # Each text is its own batch. The second has a line many times in one context and once in each of several others.
    monkeypatch.setattr("tunemart.llm.segments._RECORDS_AT_ONCE", 0)
    shared_line = random_text(5, 12)
    frequent_passage = f"{random_text(6, 12)} {shared_line} {random_text(7, 12)}"
    rows = [
        (1, frequent_passage),
        (
            2,
            " ".join(
                [frequent_passage] * 300
                + [f"{random_text(seed, 12)} {shared_line}" for seed in range(10, 14)]
            ),
        ),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_same_rows(
            collect_sorted_rows(remove_duplicate_substrings(documents(spark, rows))),
            list(brute_force(rows, 50)),
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
