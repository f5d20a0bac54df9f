"""Tests for song embeddings: correctness against a NumPy reference and shuffle size per step."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tests.compare import settings
from tests.samples import make_df, make_play
from tests.shuffles import measure_shuffle_bytes
from tunemart.learning.embeddings import compute_song_embeddings


def make_session_log(spark, sessions):
    rows = [
        make_play(
            sessionid=session_id,
            iteminsession=position,
            artist=str(song_id % 50),
            song=str(song_id),
        )
        for session_id, song_ids in enumerate(sessions)
        for position, song_id in enumerate(song_ids)
    ]
    return make_df(spark, "log_records", rows)


def collect_embedding_matrix(embeddings_df):
    return np.array(
        [
            row.embedding
            for row in sorted(embeddings_df.collect(), key=lambda row: int(row.song))
        ]
    )


def test_embeddings_match_weighted_means_with_small_blocks_and_split_hot_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("tunemart.learning.embeddings.LINKS_PER_BLOCK", 40)
    monkeypatch.setattr("tunemart.learning.embeddings._HIT_LINKS_PER_BLOCK", 1)
    rng, num_songs = random.Random(5), 100
    sessions = [
        [0, 1, song_id, rng.randrange(num_songs - 1), 0]
        for song_id in range(2, num_songs - 1)
    ] + [[num_songs - 1]]
    pair_counts = np.zeros((num_songs, num_songs))
    for src, dst in (
        pair for session in sessions for pair in pairwise(session) if pair[0] != pair[1]
    ):
        pair_counts[[src, dst], [dst, src]] += 1
    weights = pair_counts / np.sqrt(pair_counts.sum(axis=0).clip(1))
    propagation_matrix = (
        weights / weights.sum(axis=1, keepdims=True).clip(1e-9) + np.eye(num_songs) / 4
    )
    log_df = make_session_log(spark, sessions)

    expected = collect_embedding_matrix(compute_song_embeddings(log_df, steps=0))
    for _ in range(2):
        expected = propagation_matrix @ expected
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)

    assert collect_embedding_matrix(
        compute_song_embeddings(log_df, steps=2)
    ) == pytest.approx(expected, abs=1e-6)


def test_each_step_shuffles_about_one_float32_vector_per_song_and_task(spark):
    rng = random.Random(5)
    num_songs = 100
    steps = 5
    dimensions = 128
    num_tasks = spark.sparkContext.defaultParallelism
    log_df = make_session_log(
        spark, [rng.sample(range(num_songs), 10) for _ in range(20 * num_tasks)]
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        embeddings, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: compute_song_embeddings(log_df, dimensions, steps).collect()
        )
    assert len(embeddings) == num_songs
    assert shuffle_bytes < steps * num_songs * num_tasks * dimensions * 6


def test_log_without_plays_returns_no_embeddings(spark):
    assert (
        compute_song_embeddings(
            make_df(spark, "log_records", [make_play(page="Home")]), steps=1
        ).collect()
        == []
    )
