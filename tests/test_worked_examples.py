"""Tests that run queries on small inputs and compare them with hand-computed results."""

from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.compare import collect_sorted_rows
from tests.samples import (
    NOON_MS,
    LandingZone,
    at,
    local,
    make_play,
    song,
    write_input_tables,
)
from tunemart.quality.profile import profile_columns
from tunemart.registry import all_queries
from tunemart.streaming.loading import StreamingUsers
from tunemart.streaming.windows import HourlyPlays

QUERIES = all_queries()

# Simulate a client sending microseconds: the play falls on Saturday, 1 January 50000. 2**63 - 1 overflows a timestamp.
FAR_FUTURE_MS = (48_000 * 146_097 // 400) * 86_400_000 + at("2000-01-01 12:00")
FAR_FUTURE_EVENTS = [
    make_play(ts=FAR_FUTURE_MS, level="paid"),
    make_play(ts=FAR_FUTURE_MS - 1, page="Submit Upgrade"),
    make_play(ts=2**63 - 1),
]
FAR_FUTURE_RESULTS = {
    "stream_songplays": {
        "start_time": "+50000-01-01 12:00:00",
        "year": "50000",
        "song_id": "SO1",
    },
    "stream_hourly_plays": {"hour_start": "+50000-01-01 12:00:00", "plays": "1"},
    "stream_listening_sessions": {"started_at": "+50000-01-01 12:00:00", "plays": "1"},
    "stream_trending_songs": {"song": "Low Tide", "plays": "1"},
    "stream_plays_after_upgrade": {
        "first_play_at": "+50000-01-01 12:00:00",
        "plays": "1",
    },
    "stream_users_current": {"level": "paid", "last_seen": "+50000-01-01 12:00:00"},
    "arrival_delay_profile": {"event_date": "+50000-01-01", "early_records": "2"},
    "listening_streaks": {"longest_start": "+50000-01-01", "streaks": "1"},
    "active_users_rolling": {"activity_date": "+50000-01-01", "daily_users": "1"},
    "top_songs_monthly": {"year": "50000", "month": "1", "plays": "1"},
    "plays_calendar_rollup": {"plays": "1"},
    "retention_cohorts": {"cohort_week": "+49999-12-27", "active_users": "1"},
    "songplays_incremental_merge": {"start_time": "+50000-01-01 12:00:00"},
}


def result(spark, data_dir, query_name, *columns, **tables):
    return collect_sorted_rows(
        QUERIES[query_name](spark, write_input_tables(data_dir, **tables)), *columns
    )


@contextmanager
def java_locale(spark, tag):
    locale_class = getattr(spark._jvm, "java.util.Locale")
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag(tag))
    try:
        yield
    finally:
        locale_class.setDefault(original_locale)


@pytest.mark.parametrize("name", FAR_FUTURE_RESULTS)
def test_queries_handle_far_future_timestamps(spark, tmp_path, sweep, name):
    data_dir = write_input_tables(
        tmp_path, log_records=FAR_FUTURE_EVENTS, song_records=[song()]
    )

    def collect_as_strings(query_name):
        return collect_sorted_rows(
            QUERIES[query_name](spark, data_dir),
            *(col(column).cast("string") for column in FAR_FUTURE_RESULTS[query_name]),
        )

    assert set(sweep(collect_as_strings)[name].result()) == {
        tuple(FAR_FUTURE_RESULTS[name].values())
    }


def test_streaming_jobs_reject_out_of_range_timestamps(spark, tmp_path):
    source = LandingZone(spark, tmp_path / "landing").deliver(FAR_FUTURE_EVENTS)
    hourly_job = HourlyPlays(spark, str(tmp_path / "hours"))
    users_job = StreamingUsers(spark, str(tmp_path / "users"), fold_every=1)
    for job, table in (
        (hourly_job, hourly_job.plays.table),
        (users_job, users_job.users),
    ):
        job.catch_up(source)
        ((reason, raw_text),) = collect_sorted_rows(
            table.rejected(), "reason", "raw_text"
        )
        assert reason == "impossible_time" and str(2**63 - 1) in raw_text


def test_duplicate_event_with_different_level_is_not_a_subscription_change(
    spark, tmp_path
):
    levels = [
        (1, NOON_MS, "free"),
        (1, NOON_MS + 1, "free"),
        (1, NOON_MS + 1, "paid"),
        (1, NOON_MS + 2, "free"),
    ]
    levels += [
        (2, NOON_MS, "paid"),
        (2, at("2018-12-05"), "free"),
        (3, NOON_MS, "free"),
        (3, NOON_MS + 5, "paid"),
    ]
    plays = [
        make_play(userid=user_id, ts=ts, level=level) for user_id, ts, level in levels
    ]
    assert result(spark, tmp_path, "subscription_movements", log_records=plays) == [
        (date(2018, 11, 1), 1, 1, 0, 2),
        (date(2018, 12, 1), 0, 0, 1, 1),
    ]


def test_heavy_listener_skews_only_pro_rata_payout(spark, tmp_path):
    plays = [
        make_play(artist="A", level="paid", ts=NOON_MS + offset_ms)
        for offset_ms in (0, 0, 1, 2)
    ]
    plays += [
        make_play(artist="B", level="paid", userid=2),
        make_play(artist="B", userid=3),
    ]
    share_cols = ("artist", "pro_rata_share", "user_centric_share")
    assert result(
        spark, tmp_path, "artist_payout_shares", *share_cols, log_records=plays
    ) == [
        ("A", 0.75, 0.5),
        ("B", 0.25, 0.5),
    ]


def test_point_in_time_join_uses_song_version_valid_at_play_time(spark, tmp_path):
    created_at, resent_at, corrected_at = (
        datetime(2018, month, 1) for month in (9, 10, 11)
    )
    songs = [
        song(arrived_at=created_at),
        song(arrived_at=resent_at),
        song(arrived_at=corrected_at, year=2001),
    ]
    history_cols = ("year", "valid_from", "valid_to", "records")
    assert result(
        spark, tmp_path, "songs_version_history", *history_cols, song_records=songs
    ) == [
        (1999, created_at, corrected_at, 2),
        (2001, corrected_at, None, 1),
    ]
    plays = [
        make_play(ts=at("2018-08-01")),
        make_play(ts=at("2018-11-01") - 1),
        make_play(ts=at("2018-11-01")),
        make_play(song="Other"),
    ]
    actual = result(
        spark,
        tmp_path,
        "songplays_point_in_time",
        song_records=songs,
        log_records=plays,
    )
    expected = [
        (None, "not_yet_known"),
        (1999, "known"),
        (2001, "known"),
        (None, "unmatched"),
    ]
    assert [(row[6], row[8]) for row in actual] == expected


def test_artist_name_matching_is_locale_independent(spark, tmp_path):
    songs = [
        song(artist_id="AR1", artist_name="IDÉE"),
        song(artist_id="AR2", artist_name="idée"),
    ]
    with java_locale(spark, "tr-TR"):
        groups = result(spark, tmp_path, "artist_identity_groups", song_records=songs)
    assert [row[:2] for row in groups] == [("AR1", "AR1"), ("AR2", "AR1")]


def test_profile_counts_nulls_distinct_values_and_bytes(spark):
    df = local(
        spark, "title year", [("a", 1), ("a", None), ("é" * 129, 2), (None, None)]
    )
    assert collect_sorted_rows(profile_columns(df)) == [
        ("title", 4, 1, 2, 2, 258, 1),
        ("year", 4, 2, 2, 1, None, 0),
    ]
