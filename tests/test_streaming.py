"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, failures and restarts."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.samples import (
    NOON_MS,
    LandingZone,
    at,
    generate_edge_case_tables,
    make_log_line,
    from_epoch_ms,
    make_play,
    write_files,
)
from tunemart.functions.clock import DAY_MS, HOUR_MS
from tunemart.plain_sql import plain_sql
from tunemart.sources.deliveries import read_songs
from tunemart.sources.feeds import LOGS
from tunemart.sources.raw_files import stream_texts
from tunemart.storage import files
from tunemart.streaming import queries
from tunemart.streaming.loading import StreamingSongplays, StreamingUsers, LogIngest
from tunemart.streaming.monitor import DeliveryMonitor
from tunemart.streaming.spells import ListeningSessions
from tunemart.streaming.upgrades import PlaysAfterUpgrade
from tunemart.streaming.windows import HourlyPlays, TrendingSongs

JOBS = {
    LogIngest: queries.stream_log_ingest,
    StreamingSongplays: queries.stream_songplays,
    StreamingUsers: queries.stream_users_current,
    HourlyPlays: queries.stream_hourly_plays,
    TrendingSongs: queries.stream_trending_songs,
    ListeningSessions: queries.stream_listening_sessions,
    PlaysAfterUpgrade: queries.stream_plays_after_upgrade,
    DeliveryMonitor: queries.stream_delivery_monitor,
}


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.mark.parametrize("job_type", JOBS)
def test_stream_matches_batch_with_out_of_order_input_and_mid_batch_crash(
    spark, awkward_dir, tmp_path, monkeypatch, job_type
):
    table_name = "log_lines" if job_type is LogIngest else "log_records"
    catalog_args = (
        [read_songs(spark, awkward_dir)] if job_type is StreamingSongplays else []
    )
    rows = generate_edge_case_tables()[table_name]
    random.Random(2).shuffle(rows)
    landing = LandingZone(spark, tmp_path / "landing", table_name)
    original_create_text = files.create_text
    monkeypatch.setattr("tunemart.storage.table.CROWDED_FOLDERS", 2)

    def create_job():
        return job_type(spark, str(tmp_path / "job"), *catalog_args)

    def commit_and_crash(*args):
        original_create_text(*args)
        raise OSError("crashed after a commit")

    create_job().catch_up(landing.deliver(rows[: len(rows) // 4]))
    with monkeypatch.context() as patch:
        patch.setattr(files, "create_text", commit_and_crash)
        with pytest.raises(StreamingQueryException, match="crashed after a commit"):
            create_job().catch_up(landing.deliver(rows[len(rows) // 4 : -3]))
    result_df = create_job().catch_up(landing.deliver(rows[-3:]))

    assert_matches_sql(result_df, plain_sql(JOBS[job_type]), awkward_dir)


def test_late_play_merges_two_sessions_across_week_boundary(spark, landing, tmp_path):
    job = ListeningSessions(spark, str(tmp_path / "job"))
    plays_one_hour_apart = [
        make_play(ts=at("2018-11-04 23:20")),
        make_play(ts=at("2018-11-05 00:20")),
    ]
    assert job.catch_up(landing.deliver(plays_one_hour_apart)).count() == 2
    landing.deliver([make_play(page="Home")])
    assert collect_sorted_rows(
        job.catch_up(
            landing.deliver([make_play(ts=at("2018-11-04 23:50"), length=-1.0)])
        )
    ) == [(1, datetime(2018, 11, 4, 23, 20), datetime(2018, 11, 5, 0, 20), 3, 437.0)]


def test_rows_over_one_day_late_are_quarantined(spark, landing, tmp_path):
    job = HourlyPlays(spark, str(tmp_path / "job"))
    landing.deliver(
        [
            make_play(arrived_at=from_epoch_ms(NOON_MS - 30 * DAY_MS)),
            make_play(userid=None, arrived_at=from_epoch_ms(NOON_MS + DAY_MS)),
        ]
    )
    counts_df = job.catch_up(
        landing.deliver(
            [
                make_play(),
                make_play(userid=2, arrived_at=from_epoch_ms(NOON_MS + DAY_MS + 1)),
            ]
        )
    )
    assert collect_sorted_rows(counts_df) == [
        (from_epoch_ms(NOON_MS), "free", 2, 1, 437.0)
    ]
    assert collect_sorted_rows(job.too_late.read(), "userid") == [(2,)]


def test_late_play_updates_previous_day_windows(spark, landing, tmp_path):
    job = TrendingSongs(spark, str(tmp_path / "job"), size=1)
    landing.deliver(
        [
            make_play(song="B", ts=at("2018-11-04 23:00")),
            make_play(song="C", ts=at("2018-11-06 01:00")),
        ]
    )
    trending_df = job.catch_up(
        landing.deliver([make_play(song="A", ts=at("2018-11-05 12:00"))])
    )
    assert (
        "".join(
            title
            for _, title in collect_sorted_rows(trending_df, "window_start", "song")
        )
        == "BBBAAAACC"
    )


def test_upgrades_join_to_plays_regardless_of_arrival_order(spark, landing, tmp_path):
    upgrade_ts = at("2018-11-04 23:30")
    job = PlaysAfterUpgrade(spark, str(tmp_path / "job"))
    landing.deliver(
        [
            make_play(ts=upgrade_ts + HOUR_MS),
            make_play(ts=upgrade_ts + HOUR_MS + 1, userid=2),
        ]
    )
    landing.deliver(
        [
            make_play(ts=upgrade_ts),
            *(
                make_play(page="Submit Upgrade", ts=upgrade_ts, userid=user_id)
                for user_id in (1, 2)
            ),
        ]
    )
    assert collect_sorted_rows(
        job.catch_up(
            landing.deliver([make_play(ts=upgrade_ts + HOUR_MS - 1, artist=None)])
        )
    ) == [
        (1, from_epoch_ms(upgrade_ts), 2, 1, from_epoch_ms(upgrade_ts + HOUR_MS - 1)),
        (2, from_epoch_ms(upgrade_ts), 0, 0, None),
    ]


def test_raw_log_files_are_ingested_incrementally(spark, tmp_path):
    job = LogIngest(spark, str(tmp_path / "job"))
    # The non-JSON line is synthetic test data.
    november_files = {
        "log_data/2018/11/a.json": [make_log_line(), "", "oops", make_log_line()]
    }
    for batch in (november_files, {"log_data/2018/12/b.json": [make_log_line()]}):
        job.catch_up(stream_texts(spark, write_files(tmp_path / "raw", batch), LOGS))

    assert collect_sorted_rows(job.staging.read(), "file_path", "line_no") == [
        ("log_data/2018/11/a.json", 1),
        ("log_data/2018/11/a.json", 4),
        ("log_data/2018/12/b.json", 1),
    ]
    assert collect_sorted_rows(
        job.staging.rejected(), "line_no", "raw_text", "reason"
    ) == [(3, "oops", "not_object")]
