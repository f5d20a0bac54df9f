"""Tests for the quality classifier, evaluated on held-out data. The junk texts are synthetic."""

import zlib

import numpy as np

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, random_text, read_table_rows
from tunemart.llm.quality import (
    TrainingConfig,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tunemart.llm.queries import quality_scores
from tunemart.llm.tables import read_training_labels

LABELS_SCHEMA = "doc_id bigint, label int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_accuracy(spark, corpus_dir):
    labels = dict(read_table_rows(corpus_dir, "labels", "doc_id", "quality"))
    scored_rows = quality_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct)
    assert not any(
        is_held_out(row.doc_id)
        for row in read_training_labels(spark, corpus_dir, "quality").collect()
    )


def test_drops_unseen_junk_and_keeps_null_and_empty_texts(spark):
    def make_junk_text(seed):
        return (
            random_text(seed, 40).replace(" ", " ~~ ")
            if seed % 8
            else f"{random_text(seed, 1)} " * 40
        )

    rows = [
        (doc_id, random_text(doc_id, 40) if doc_id % 4 else make_junk_text(doc_id))
        for doc_id in range(200)
    ]
    train_df = documents(spark, [*rows, rows[0], (200, None), (None, "x")])
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(205)] + [(1, None)],
        LABELS_SCHEMA,
    )
    model = train_quality_model(train_df, labels_df, TrainingConfig(updates=3000))
    retrained_model = train_quality_model(
        train_df.repartition(5), labels_df, TrainingConfig(updates=3000)
    )
    assert np.array_equal(model.embeddings, retrained_model.embeddings)

    junk_with_clean_prefix = random_text(1, 300) + " ~~ x" * 100_000
    unseen_texts = [
        random_text(999, 50_000),
        make_junk_text(1000),
        make_junk_text(1004),
        junk_with_clean_prefix,
        None,
        "",
    ]
    filtered_df = filter_by_quality(
        documents(spark, list(enumerate(unseen_texts))), model
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (0, "own"),
        (4, "own"),
        (5, "own"),
    ]


def test_model_trained_without_labels_returns_neutral_score(spark):
    input_df = documents(spark, [(1, "a b")])
    model = train_quality_model(
        input_df.limit(0), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(score_quality(input_df, model), "score") == [(0.5,)]
    assert score_quality(input_df.limit(0), model).collect() == []
