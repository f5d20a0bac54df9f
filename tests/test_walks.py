"""Tests that recommendations stay exact without joining a popular artist's listeners to all of its edges."""

import random
from collections import Counter
from datetime import datetime

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import make_df, local, make_play
from tests.shuffles import measure_shuffle_bytes
from tunemart.learning import recommendations


def test_popular_artist_does_not_cause_join_explosion(spark, tmp_path):
    transition_counts = {f"Rare {i}": 1 for i in range(1500)} | {
        f"Near {i}": 20 - i for i in range(12)
    }
    rows = [
        make_play(
            userid=user_id, sessionid=user_id, artist=artist, iteminsession=position
        )
        for user_id, neighbour in enumerate(Counter(transition_counts).elements())
        for position, artist in enumerate(["Hub", neighbour])
    ]
    log_df = make_df(spark, "log_records", rows)

    recommendations_df, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: recommendations.recommend(log_df, datetime(2019, 1, 1), str(tmp_path)),
    )

    expected = [(i + 1, f"Near {i}") for i in range(10)]
    assert (
        collect_sorted_rows(
            recommendations_df.filter("user_id = 0"), "suggestion_rank", "artist"
        )
        == expected
    )
    assert shuffle_bytes < 2 * sum(transition_counts.values()) * len(transition_counts)


@pytest.mark.parametrize(
    ("first_promise", "artists_per_slice"), [(2**-9, 512), (2**-5, 2)]
)
def test_top_artists_and_weights_match_brute_force(
    spark, monkeypatch, first_promise, artists_per_slice
):
    monkeypatch.setattr("tunemart.learning.walks.FIRST_PROMISE", first_promise)
    monkeypatch.setattr("tunemart.learning.walks._ARTISTS_PER_SLICE", artists_per_slice)
    rng, artists = random.Random(3), range(120)
    shares, edge_weights = [rng.uniform(0.3, 1) for _ in artists], {}
    for src in artists:
        edge_weights |= {
            (src, dst): 10**6 // rank**2
            for rank, dst in enumerate(rng.sample(artists, 80), 2)
        }
        edge_weights[src, src] = 150_000
    user_profiles = [
        {
            artist: (rng.randint(1, 4), rng.choice([0.0, 0.5, 1.0]))
            for artist in rng.sample(artists, count)
        }
        for count in [1, 3, 9] * 15 + [100]
    ]
    user_artist_rows = [
        (user_id, artist, *stats)
        for user_id, profile in enumerate(user_profiles)
        for artist, stats in profile.items()
    ]
    edges = [
        (*edge, weight, weight / 10**6 * shares[edge[1]])
        for edge, weight in edge_weights.items()
    ]

    candidates = recommendations.find_top_reachable_artists(
        local(spark, "userid artist heard appeal", user_artist_rows),
        local(spark, "artist related chance promise", edges),
        3,
    ).collect()

    assert len(candidates) < len(user_profiles) * 30
    for user_id, profile in enumerate(user_profiles):
        weights = [
            sum(
                listen_count * edge_weights.get((src, dst), 0)
                for src, (listen_count, _) in profile.items()
            )
            for dst in artists
        ]
        expected = [
            (user_id, artist, *profile.get(artist, (0, 1.0)), weights[artist])
            for artist in artists
        ]
        expected_top = sorted(
            expected, key=lambda row: -row[4] * row[3] * shares[row[1]]
        )[:3]
        assert (
            set(expected_top)
            <= {tuple(row) for row in candidates if row.userid == user_id}
            <= set(expected)
        )
