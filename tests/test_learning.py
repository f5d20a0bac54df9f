"""Tests for the ML models: holdout performance, data leakage and determinism."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.samples import at, make_df, make_play
from tunemart.functions.clock import HOUR_MS
from tunemart.learning import recommendations, segments
from tunemart.learning.embeddings import find_similar_songs, compute_song_embeddings
from tunemart.learning.forecast import forecast_hourly_plays
from tunemart.learning.propensity import predict_churn, predict_upgrades
from tunemart.learning.scorecard import read_scorecard
from tunemart.plain_sql import with_common_ctes
from tunemart.sources.deliveries import read_log
from tunemart.storage.table import Table

CUTOFF = datetime(2019, 1, 1)
CHURN_FACTS_SQL = """
    SELECT userid, count(*) FILTER (month = '2018-12') AS recent, count(*) FILTER (month = '2019-01') = 0
    FROM (SELECT *, strftime(start_time, '%Y-%m') AS month FROM plays WHERE userid IS NOT NULL)
    GROUP BY userid
    HAVING recent > 0
"""
UPGRADE_FACTS_SQL = """
    SELECT
        userid,
        count(*) FILTER (page = 'Upgrade' AND month < '2019-01'),
        count(*) FILTER (page = 'Submit Upgrade' AND month = '2019-01') > 0
    FROM (SELECT *, strftime(start_time, '%Y-%m') AS month FROM records WHERE userid IS NOT NULL)
    GROUP BY userid
    HAVING last(level ORDER BY ts, level) FILTER (month = '2018-12' AND level IS NOT NULL) = 'free'
"""
PREDICTIONS = {
    "churn": (predict_churn, CHURN_FACTS_SQL, 0.65),
    "upgrade": (predict_upgrades, UPGRADE_FACTS_SQL, 0.62),
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return read_log(spark, data_dir)


def before(log_df, cutoff_date):
    """Return the log rows before the cutoff date, repartitioned to change their order."""
    return log_df.filter(col("ts") < at(cutoff_date)).repartition(3)


def run_reference_sql(sql, data_dir):
    return run_sql(with_common_ctes(sql), data_dir)[1]


def roc_area(pos_scores, neg_scores):
    neg_scores = np.sort(neg_scores)
    return (
        (
            np.searchsorted(neg_scores, pos_scores, "left")
            + np.searchsorted(neg_scores, pos_scores, "right")
        ).mean()
        / 2
        / len(neg_scores)
    )


@pytest.mark.parametrize("name", PREDICTIONS)
def test_predictions_meet_min_auc_without_leakage(spark, log, data_dir, tmp_path, name):
    predict, reference_sql, min_auc = PREDICTIONS[name]
    rows = collect_sorted_rows(predict(log, CUTOFF.date(), str(tmp_path / "all")))
    auc = roc_area(
        *([row[3] for row in rows if row[2] is label] for label in (True, False))
    )

    assert_same_rows(
        [row[:3] for row in rows], run_reference_sql(reference_sql, data_dir)
    )
    assert auc >= min_auc
    assert read_scorecard(spark, str(tmp_path / "all"))["roc_area"] == pytest.approx(
        auc, abs=0.005
    )
    assert len(PipelineModel.load(str(tmp_path / "all" / "model")).stages) == 2
    train_only_rows = collect_sorted_rows(
        predict(before(log, "2019-01-01"), CUTOFF.date(), str(tmp_path / "blind"))
    )
    assert [(row[0], row[3]) for row in train_only_rows] == [
        (row[0], row[3]) for row in rows
    ]


@pytest.mark.parametrize("name", PREDICTIONS)
def test_predictions_handle_edge_cases(spark, awkward_dir, tmp_path, name):
    predict, reference_sql, _ = PREDICTIONS[name]
    rows = collect_sorted_rows(
        predict(read_log(spark, awkward_dir), CUTOFF.date(), str(tmp_path))
    )
    assert_same_rows(
        [row[:3] for row in rows], run_reference_sql(reference_sql, awkward_dir)
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_insufficient_training_data_falls_back_to_constant_probability(spark, tmp_path):
    log_df = make_df(
        spark,
        "log_records",
        [make_play(userid=user, ts=at(f"2018-12-0{user}")) for user in (1, 2, 3)],
    )
    assert (
        collect_sorted_rows(
            predict_churn(log_df, date(2019, 1, 1), str(tmp_path)), "churn_probability"
        )
        == [(0.5,)] * 3
    )
    assert read_scorecard(spark, str(tmp_path))["fitted"] is False


def test_segments_are_compact_and_deterministic_with_reusable_centroids(
    spark, log, tmp_path
):
    rows = collect_sorted_rows(segments.segment_listeners(log, str(tmp_path / "one")))
    points = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert points.sum(axis=1) == pytest.approx(1)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        collect_sorted_rows(
            segments.segment_listeners(log.repartition(5), str(tmp_path / "other"))
        )
        == rows
    )

    night_listener_df = segments.compute_daypart_shares(
        make_df(spark, "log_records", [make_play(ts=at("2019-02-01 05:59:59"))])
    )
    centroids_df = Table(
        spark, str(tmp_path / "one" / "centres"), segments.CENTROIDS_SCHEMA
    ).read()
    assert collect_sorted_rows(
        segments.assign_segments(night_listener_df, centroids_df)
    ) == [(1, 1.0, 0.0, 0.0, 0.0, centroids[:, 0].argmax())]


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    log_df = make_df(
        spark,
        "log_records",
        [
            make_play(userid=1),
            make_play(userid=2),
            make_play(userid=None),
            make_play(userid=3, ts=None),
        ],
    )
    assert collect_sorted_rows(
        segments.segment_listeners(log_df, str(tmp_path)), "user_id", "segment"
    ) == [(1, 0), (2, 0)]


def test_forecast_beats_mean_baseline_without_leakage(spark, log, data_dir, tmp_path):
    cutoff = datetime(2019, 1, 18)
    rows = collect_sorted_rows(
        forecast_hourly_plays(log, cutoff, str(tmp_path / "all"))
    )
    hourly_sql = "SELECT date_trunc('hour', start_time), count(*) FROM plays WHERE ts IS NOT NULL GROUP BY 1"
    counts = dict(run_reference_sql(hourly_sql, data_dir))
    baseline = sum(
        count
        for hour, count in counts.items()
        if datetime(2018, 12, 21) <= hour < cutoff
    ) / (28 * 24)
    mae, baseline_mae = np.mean(
        [
            (abs(forecast - actual), abs(baseline - actual))
            for _, actual, forecast in rows
        ],
        axis=0,
    )

    assert (len(rows), rows[0][0], rows[-1][0]) == (
        336,
        cutoff,
        datetime(2019, 1, 31, 23),
    )
    assert all(actual == counts.get(hour, 0) for hour, actual, _ in rows)
    assert mae <= 0.9 * baseline_mae
    assert list(read_scorecard(spark, str(tmp_path / "all")).values()) == pytest.approx(
        [mae, baseline_mae]
    )
    train_only_rows = collect_sorted_rows(
        forecast_hourly_plays(
            before(log, "2019-01-18"), cutoff, str(tmp_path / "blind")
        )
    )
    assert [row[2] for row in train_only_rows] == [row[2] for row in rows]


def test_forecast_is_robust_to_single_spike(spark, tmp_path):
    steady_plays = [
        make_play(ts=at("2018-12-04") + hour * HOUR_MS, userid=user)
        for hour in range(28 * 24)
        for user in range(5)
    ]
    spike_plays = [
        make_play(ts=at("2018-12-20 03:00") + offset) for offset in range(1, 2000)
    ]
    forecast_df = forecast_hourly_plays(
        make_df(spark, "log_records", steady_plays + spike_plays), CUTOFF, str(tmp_path)
    )
    assert [
        plays for (plays,) in collect_sorted_rows(forecast_df, "forecast_plays")
    ] == pytest.approx([5] * 336, rel=0.3)


def test_forecast_uses_full_history(spark, tmp_path):
    # Without decay, plays on the same weekday two years and one week before the cutoff have equal weight.
    log_df = make_df(
        spark,
        "log_records",
        [make_play(ts=at("2017-01-03 05:00")), make_play(ts=at("2018-12-25 09:00"))],
    )
    forecast_df = forecast_hourly_plays(
        log_df, CUTOFF, str(tmp_path), days=7, half_life_weeks=1e9
    ).filter("forecast_plays > 0")
    assert collect_sorted_rows(forecast_df) == [
        (datetime(2019, 1, 1, hour), 0, pytest.approx(1 / 8)) for hour in (5, 9)
    ]


def test_recommendations_use_transitions_seen_only_once(spark, tmp_path):
    def make_session(user, *artists):
        return [
            make_play(userid=user, sessionid=user, artist=name, iteminsession=item)
            for item, name in enumerate(artists)
        ]

    rare_transition_plays = [
        row for user in range(60) for row in make_session(user, "Hub", f"Rare {user}")
    ]
    popular_plays = [
        row for user in range(100, 103) for row in make_session(user, "Hit")
    ]
    log_df = make_df(
        spark,
        "log_records",
        rare_transition_plays + popular_plays + make_session(999, "Hub"),
    )
    recommended = collect_sorted_rows(
        recommendations.recommend(log_df, CUTOFF, str(tmp_path)).filter(
            "user_id = 999"
        ),
        "artist",
    )
    assert [name.split()[0] for (name,) in recommended] == ["Rare"] * 10


def test_all_edges_of_hub_artist_are_weighted_by_transition_count(spark, tmp_path):
    transition_counts = {f"Rare {i}": 1 for i in range(300)} | {
        f"Near {i}": 3 for i in range(10)
    }
    rows = [
        make_play(userid=user, sessionid=user, artist=name, iteminsession=item)
        for user, neighbour in enumerate(Counter(transition_counts).elements())
        for item, name in enumerate(["Hub", neighbour])
    ]
    log_df = make_df(
        spark,
        "log_records",
        [*rows, make_play(userid=999, sessionid=999, artist="Hub")],
    )
    recommended_df = recommendations.recommend(
        log_df, CUTOFF, str(tmp_path), size=len(transition_counts)
    ).filter("user_id = 999")
    score_per_transition = (1 - recommendations.SELF_LOOP_PROBABILITY) / sum(
        transition_counts.values()
    )
    expected = {
        artist: count * score_per_transition
        for artist, count in transition_counts.items()
    }
    assert dict(
        collect_sorted_rows(recommended_df, "artist", "score")
    ) == pytest.approx(expected)


def test_forecast_is_zero_without_history(spark, tmp_path):
    log_df = make_df(spark, "log_records", [make_play(), make_play(ts=None)])
    forecast_df = forecast_hourly_plays(log_df, datetime(2018, 11, 15), str(tmp_path))
    totals_df = forecast_df.agg(
        F.sum("actual_plays"), F.max("forecast_plays"), F.count("forecast_plays")
    )
    assert totals_df.first() == (1, 0, 336)


def get_played_tracks(data_dir, comparison):
    sql = f"""
        SELECT DISTINCT userid, artist, song FROM plays
        WHERE userid IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL AND start_time {comparison} '2019-01-01'
    """
    tracks_by_user = defaultdict(set)
    for user, *track in run_reference_sql(sql, data_dir):
        tracks_by_user[user].add(tuple(track))
    return tracks_by_user


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, log, data_dir, tmp_path
):
    train_tracks = get_played_tracks(data_dir, "<")
    holdout_tracks = get_played_tracks(data_dir, ">=")
    listener_counts = Counter(
        track for tracks in train_tracks.values() for track in tracks
    )
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline_hits = sum(
        len(
            holdout_tracks[user].intersection(
                [
                    track
                    for track in popular_tracks[: len(tracks) + 10]
                    if track not in tracks
                ][:10]
            )
        )
        for user, tracks in train_tracks.items()
    )

    rows = collect_sorted_rows(
        recommendations.recommend(log, CUTOFF, str(tmp_path / "all"))
    )

    hits = sum(row[2:4] in holdout_tracks[row[0]] for row in rows)
    assert [row[:2] for row in rows] == [
        (user, rank) for user in sorted(train_tracks) for rank in range(1, 11)
    ]
    assert hits > baseline_hits
    assert read_scorecard(spark, str(tmp_path / "all")) == {
        "hits": hits,
        "popularity_hits": baseline_hits,
    }
    assert (
        collect_sorted_rows(
            recommendations.recommend(
                before(log, "2019-01-01"), CUTOFF, str(tmp_path / "blind")
            )
        )
        == rows
    )


def test_recommendations_match_brute_force_scoring(spark, awkward_dir, tmp_path):
    log_df = read_log(spark, awkward_dir)
    train_tracks = get_played_tracks(awkward_dir, "<")
    edges = collect_sorted_rows(
        recommendations.related_artists(
            before(log_df, "2019-01-01").dropna(subset="song")
        )
    )
    transition_probs = [
        (source, target, count / sum(edge[2] for edge in edges if edge[0] == source))
        for source, target, count in edges
    ]
    listener_counts = Counter(
        track for tracks in train_tracks.values() for track in tracks
    )
    artist_totals = Counter(
        artist for tracks in train_tracks.values() for artist, _ in tracks
    )

    def score_track(track, user_tracks):
        user_artist_counts = Counter(artist for artist, _ in user_tracks)
        transition_weight = sum(
            user_artist_counts[source] * prob
            for source, target, prob in transition_probs
            if target == track[0]
        )
        affinity = (
            recommendations.SELF_LOOP_PROBABILITY * user_artist_counts[track[0]]
            + (1 - recommendations.SELF_LOOP_PROBABILITY) * transition_weight
        )
        popularity_floor = recommendations.POPULARITY_WEIGHT / listener_counts.total()
        return listener_counts[track] * max(
            affinity / len(user_tracks) / artist_totals[track[0]], popularity_floor
        )

    rows = collect_sorted_rows(
        recommendations.recommend(log_df, CUTOFF, str(tmp_path), size=3)
    )

    for user, user_tracks in train_tracks.items():
        scores = {
            track: score_track(track, user_tracks)
            for track in listener_counts.keys() - user_tracks
        }
        recommended = {row[2:4]: row[4] for row in rows if row[0] == user}
        assert list(recommended.values()) == pytest.approx(
            sorted(scores.values(), reverse=True)[:3], rel=1e-3
        )
        assert recommended == pytest.approx(
            {track: scores[track] for track in recommended}, rel=1e-3
        )


def test_embeddings_predict_unseen_cross_artist_transitions(log, data_dir):
    embeddings = {
        (artist, title): vector
        for artist, title, vector in compute_song_embeddings(
            before(log, "2019-01-01")
        ).collect()
    }
    sql = """
        SELECT least([artist, song], following), greatest([artist, song], following)
        FROM (
            SELECT *, lead([artist, song]) OVER (PARTITION BY userid, sessionid ORDER BY ts) AS following
            FROM session_plays
        )
        WHERE following[1] <> artist
        GROUP BY ALL
        HAVING min(start_time) >= '2019-01-01'
        ORDER BY ALL
    """
    pairs = [
        [embeddings.get(tuple(track)) for track in pair]
        for pair in run_reference_sql(sql, data_dir)
    ]
    left, right = np.array([pair for pair in pairs if None not in pair]).transpose(
        1, 0, 2
    )
    negative_samples = np.random.default_rng(1).permutation(right)
    assert (
        roc_area((left * right).sum(axis=1), (left * negative_samples).sum(axis=1))
        > 0.7
    )


def test_embeddings_have_unit_norm_and_rank_cooccurring_songs_first(spark):
    sessions = {1: "abcabc", 2: "xyzxzy", 3: "q", None: "n"}
    rows = [
        make_play(sessionid=session_id, iteminsession=n, artist=name, song=name)
        for session_id, names in sessions.items()
        for n, name in enumerate(names)
    ]
    embeddings_df = compute_song_embeddings(
        make_df(spark, "log_records", [*rows, make_play(song=None)])
    )

    norms = {row.song: np.linalg.norm(row.embedding) for row in embeddings_df.collect()}
    assert norms == pytest.approx(dict.fromkeys("abcxyzqn", 1))
    assert {
        row.song
        for row in find_similar_songs(embeddings_df, "a", "a", size=2).collect()
    } == {"b", "c"}
    with pytest.raises(KeyError):
        find_similar_songs(embeddings_df, "a", "unheard")
