"""Write amplification tests for incremental loads.

With months of history loaded, an hourly batch with one late-arriving play should write about as many rows as it contains.
"""

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.samples import LandingZone, at, make_df, from_epoch_ms, make_play, song
from tunemart.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from tunemart.plans.fact_updates import MergedFact
from tunemart.quality.gate import DailyQualityGate
from tunemart.streaming.loading import StreamingUsers
from tunemart.streaming.spells import ListeningSessions
from tunemart.streaming.upgrades import PlaysAfterUpgrade
from tunemart.streaming.windows import TrendingSongs

START = at("2018-10-01 12:00")
DAYS = 70
USERS = 20
NOW = START + DAYS * DAY_MS


def make_event(ts, user_id, **overrides):
    return (
        make_play(
            ts=ts,
            userid=user_id,
            sessionid=user_id,
            arrived_at=from_epoch_ms(ts + HOUR_MS),
        )
        | overrides
    )


HISTORY = [
    make_event(START + day * DAY_MS, user_id)
    for day in range(DAYS)
    for user_id in range(USERS)
]
HISTORY += [
    make_event(START + 9 * DAY_MS - 1, user_id, page="Submit Upgrade")
    for user_id in range(1, USERS)
]
NEW_BATCH = [
    make_event(NOW, 0),
    make_event(START + 9 * DAY_MS + MINUTE_MS, 0),
    HISTORY[5],
]
NEW_BATCH = [row | {"arrived_at": from_epoch_ms(NOW + HOUR_MS)} for row in NEW_BATCH]


def count_rows_written(output_dir, load_batch):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows
            for file in output_dir.rglob("part-*.parquet")
        )

    load_batch(HISTORY)
    initial_count = count_rows_on_disk()
    load_batch(NEW_BATCH)
    return count_rows_on_disk() - initial_count


@pytest.mark.parametrize(
    ("job_type", "most"),
    [
        (StreamingUsers, 2),
        (PlaysAfterUpgrade, 2),
        (ListeningSessions, 2 + 1 + USERS),
        (TrendingSongs, 2 + 2 + 3 * 28),
    ],
)
def test_streaming_jobs_have_bounded_write_amplification(
    spark, tmp_path, job_type, most
):
    job = job_type(spark, str(tmp_path / "job"))
    landing_zone = LandingZone(spark, tmp_path / "landing")
    assert (
        count_rows_written(
            tmp_path / "job", lambda rows: job.catch_up(landing_zone.deliver(rows))
        )
        <= most
    )


def test_fact_merge_writes_only_new_rows(spark, tmp_path):
    fact = MergedFact(spark, str(tmp_path))
    songs_df = make_df(spark, "song_records", [song()])
    assert (
        count_rows_written(
            tmp_path,
            lambda rows: fact.merge(make_df(spark, "log_records", rows), songs_df),
        )
        == 2
    )
    assert fact.read().count() == DAYS * USERS + 2


def test_quality_gate_preserves_history_and_drops_duplicates(spark, tmp_path):
    gate = DailyQualityGate(spark, str(tmp_path))
    assert (
        count_rows_written(
            tmp_path, lambda rows: gate.run(make_df(spark, "log_records", rows))
        )
        == 2
    )
    assert gate.published.read().count() == DAYS * USERS + 2


def test_held_day_is_published_once_later_batch_lowers_failure_rate(spark, tmp_path):
    gate = DailyQualityGate(spark, str(tmp_path), allowed_share=0.5)
    audits = [
        collect_sorted_rows(
            gate.run(make_df(spark, "log_records", [make_play(userid=user_id)]))
        )
        for user_id in (None, 1)
    ]
    assert [audit[0][1:] for audit in audits] == [
        (1, 1, "held", 0, 1),
        (2, 1, "published", 2, 0),
    ]
