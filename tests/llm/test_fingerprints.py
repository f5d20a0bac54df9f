"""Tests for paragraph fingerprints: hash sums, incremental updates and similarity."""

import hashlib

from pyspark.sql.functions import col

from tests.llm.corpus import documents, random_text
from tunemart.llm.fingerprints import (
    HASH_LANES,
    delete,
    fingerprint,
    insert,
    fingerprint_similarity,
    to_hex,
    with_fingerprints,
)


def collect_fingerprints(spark, *texts):
    fingerprints_df = with_fingerprints(
        documents(spark, [(None, text) for text in texts])
    )
    return [row[0] for row in fingerprints_df.select(to_hex("fingerprint")).collect()]


def test_lanes_are_sums_of_paragraph_hashes(spark):
    paragraphs = ["one", "twö 😀", "one"]
    digests = [
        "".join(
            hashlib.sha512(f"{salt}:{paragraph}".encode()).hexdigest()
            for salt in (0, 1)
        )
        for paragraph in paragraphs
    ]
    lane_sums = [
        sum(int(digest[8 * lane :][:8], 16) for digest in digests) % 2**32
        for lane in range(HASH_LANES)
    ]
    assert collect_fingerprints(spark, "\n".join(paragraphs))[0].startswith(
        "".join(f"{total:08x}" for total in lane_sums)
    )


def test_fingerprint_depends_on_paragraph_counts_but_not_order(spark):
    fingerprints = collect_fingerprints(
        spark,
        "a\nb",
        "b\n\na\n",
        "a\nb\nb",
        "a b",
        "a\nb" + "\nc" * 2**16,
        None,
        "",
        "\n",
    )
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints[1:6])) == 5
    assert set("".join(fingerprints[5:])) == {"0"}
    assert collect_fingerprints(spark) == []


def test_incremental_update_matches_recomputed_fingerprint(spark):
    rows = [("a\nb\nb", "b\na", "c", "c\nb"), ("a", "a", None, "")]
    edits_df = spark.createDataFrame(
        rows, "old string, cut string, added string, new string"
    )
    updated = insert(delete(fingerprint("old"), "cut"), "added")
    assert [
        row[0] for row in edits_df.select(updated == fingerprint("new")).collect()
    ] == [True, True]


def test_unrelated_single_lines_have_low_similarity(spark):
    pairs_df = spark.createDataFrame(
        [(random_text(seed, 5), random_text(seed + 2000, 5)) for seed in range(2000)],
        ["one", "other"],
    )
    fingerprints_df = pairs_df.select(
        *(fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    assert [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(col("one"), col("other"))
        ).collect()
        if row[0] > 0.5
    ] == []


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    lines = [random_text(seed, 5) for seed in range(2000)]
    rows = [
        ("\n".join(lines[:1000]), "\n".join(lines[shift:][:1000]))
        for shift in (0, 250, 1000)
    ]
    pairs_df = spark.createDataFrame(
        [*rows, ("", None), ("", "a")], "one string, other string"
    )
    fingerprints_df = pairs_df.select(
        *(fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    identical, overlapping, disjoint, *empty = (
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(col("one"), col("other"))
        ).collect()
    )
    assert (
        identical == 1
        and 0.6 < overlapping < 0.9
        and 0 <= disjoint < 0.3
        and empty == [1, 0]
    )
