"""Tests for incremental loads: partition rewrites and idempotency."""

from datetime import datetime
from functools import partial

import pytest

from tests.compare import collect_sorted_rows, settings
from tests.samples import (
    NOON_MS,
    at,
    make_df,
    local,
    make_play,
    song,
    make_file_backed_df,
    write_input_tables,
)
from tests.scans import measure_rows_read
from tests.shuffles import measure_shuffle_bytes
from tunemart.plans.fact_updates import BackfilledFact, MergedFact, MonthlyPlays
from tunemart.plans.queries import songplays_incremental_merge
from tunemart.plans.user_updates import CurrentUsers

OCTOBER = at("2018-10-05")
FIRST_RUN = datetime(2018, 11, 20)
SECOND_RUN = datetime(2018, 12, 20)


def test_merge_loads_only_new_rows_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    rows = [
        make_play(ts=OCTOBER),
        make_play(ts=NOON_MS + 900),
        make_play(userid=None),
        make_play(level="paid", arrived_at=SECOND_RUN),
    ]
    log_df = make_df(spark, "log_records", rows)
    songs_df = make_df(spark, "song_records", [song()])
    MergedFact(spark, str(tmp_path)).merge(log_df, songs_df, FIRST_RUN)
    fact = MergedFact(spark, str(tmp_path))
    assert fact.loaded_until() == FIRST_RUN
    assert collect_sorted_rows(fact.read(), "level", "song_id") == [("free", "SO1")] * 2
    files_before = set(fact.table.read().inputFiles())

    for cutoff in (SECOND_RUN, SECOND_RUN, FIRST_RUN):
        fact.merge(log_df, songs_df, cutoff)

    assert collect_sorted_rows(fact.read(), "level") == [("free",), ("paid",)]
    (unchanged_file,) = files_before & set(fact.table.read().inputFiles())
    assert "day=2018-10-05" in unchanged_file
    assert collect_sorted_rows(fact.table.rejected(), "reason") == [("missing_userid",)]
    assert fact.loaded_until() == SECOND_RUN


def test_next_run_merges_remainder_of_partial_batch(spark, tmp_path):
    fact = MergedFact(spark, str(tmp_path))
    songs_df = make_df(spark, "song_records", [song()])
    for available_rows in ([make_play()], [make_play(), make_play(sessionid=11)]):
        fact.merge(make_df(spark, "log_records", available_rows), songs_df)
    assert collect_sorted_rows(fact.read(), "session_id") == [(10,), (11,)]


def test_merge_into_new_partitions_skips_comparison_with_existing_rows(spark, tmp_path):
    new_plays = [
        make_play(sessionid=session_id, arrived_at=SECOND_RUN)
        for session_id in range(10_000)
    ]
    log_df = make_df(spark, "log_records", [make_play(ts=OCTOBER), *new_plays])
    songs_df = make_df(spark, "song_records", [song()])
    fact = MergedFact(spark, str(tmp_path))
    fact.merge(log_df, songs_df, FIRST_RUN)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        _, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: fact.merge(log_df, songs_df)
        )
    assert collect_sorted_rows(fact.read().groupBy("song_id").count()) == [
        ("SO1", 10_001)
    ]
    assert shuffle_bytes < 80 * len(new_plays)


def test_backlog_runs_share_one_scan_for_rejects(spark, tmp_path):
    rows = [
        make_play(),
        make_play(userid=None),
        make_play(level="paid", arrived_at=SECOND_RUN),
    ]
    rows += [
        make_play(page=page, arrived_at=row["arrived_at"])
        for page in ("Home", "Upgrade")
        for row in rows
    ] * 500
    data_dir = write_input_tables(tmp_path, log_records=rows, song_records=[song()])
    fact_df, rows_read = measure_rows_read(
        spark, lambda: songplays_incremental_merge(spark, data_dir, runs=3)
    )
    assert collect_sorted_rows(fact_df, "level", "song_id") == [("paid", "SO1")]
    # One scan for the arrival time range, one for the rejects and one per run.
    assert len(rows) < rows_read < 5.5 * len(rows)


@pytest.mark.parametrize("as_backlog", [False, True])
def test_merge_handles_late_duplicate_and_incomplete_plays(spark, tmp_path, as_backlog):
    duplicate_plays = [
        make_play(ts=OCTOBER, song=None, level=None),
        make_play(userid=None),
        make_play(ts=None),
        make_play(ts=2**63 - 1),
    ]
    early_plays = [
        make_play(),
        make_play(sessionid=11, arrived_at=FIRST_RUN),
        make_play(sessionid=12, arrived_at=None),
    ]
    late_plays = [
        make_play(level=None),
        make_play(ts=OCTOBER, sessionid=13),
        make_play(ts=-1, sessionid=14),
        make_play(sessionid=None),
    ]
    log_df = make_df(
        spark,
        "log_records",
        [
            *early_plays,
            *duplicate_plays,
            *(
                row | {"arrived_at": SECOND_RUN}
                for row in duplicate_plays + late_plays * 2
            ),
        ],
    )
    songs_df = make_df(
        spark,
        "song_records",
        [song(song_id="SO2"), song(), song(), song(song_id=None), song(title=None)],
    )
    fact = MergedFact(spark, str(tmp_path))
    if as_backlog:
        fact.merge(log_df, songs_df, cuts=[datetime(2020, 1, 1), FIRST_RUN, FIRST_RUN])
    else:
        for cutoff in (FIRST_RUN, SECOND_RUN):
            fact.merge(log_df, songs_df, cutoff)

    assert (fact.table.load_count(), fact.loaded_until()) == (2, SECOND_RUN)
    other_sessions = [(session_id, "free", "SO1") for session_id in (11, 13, 14)]
    assert collect_sorted_rows(fact.read(), "session_id", "level", "song_id") == [
        (10, None, None),
        (10, None, "SO1"),
        *other_sessions,
    ]
    expected_rejects = [
        (f"missing_{column}", None, None)
        for column in ("sessionid", "start_time", "ts", "userid")
    ]
    assert (
        collect_sorted_rows(fact.table.rejected(), "reason", "playid", "song_id")
        == expected_rejects
    )


def test_monthly_load_rewrites_only_partitions_with_new_plays(spark, tmp_path):
    def get_file_mtimes():
        return {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}

    plays = MonthlyPlays(spark, str(tmp_path / "plays"))
    batch_df = make_df(
        spark,
        "log_records",
        [make_play(ts=OCTOBER, userid=None), make_play(), make_play(ts=None)],
    )
    assert plays.load(batch_df) == [201810, 201811]
    first_mtimes = get_file_mtimes()

    batch_df = make_df(
        spark,
        "log_records",
        [
            make_play(ts=OCTOBER, userid=None),
            make_play(userid=2),
            make_play(ts=at("2019-01-01")),
        ],
    )
    assert plays.load(batch_df) == [201811, 201901]
    second_mtimes = get_file_mtimes()
    assert [
        file.parent.name for file, _ in first_mtimes.items() & second_mtimes.items()
    ] == ["month=10"]

    assert plays.load(batch_df) == []
    assert get_file_mtimes() == second_mtimes
    assert collect_sorted_rows(plays.read(), "month", "userid") == [
        (1, 1),
        (10, None),
        (11, 1),
        (11, 2),
    ]


def test_monthly_load_scans_input_once(spark, tmp_path):
    page_views = [make_play(page="Home")] * 50_000
    first_df = make_file_backed_df(
        spark, tmp_path / "first", "log_records", [make_play(), *page_views]
    )
    second_df = make_file_backed_df(
        spark,
        tmp_path / "second",
        "log_records",
        [make_play(), make_play(userid=2), *page_views],
    )
    plays = MonthlyPlays(spark, str(tmp_path / "plays"))
    for log_df in (first_df, second_df):
        months, rows_read = measure_rows_read(spark, partial(plays.load, log_df))
        assert months == [201811]
        assert len(page_views) < rows_read < 1.5 * len(page_views)


def test_monthly_load_handles_empty_input_duplicates_and_invalid_timestamps(
    spark, tmp_path
):
    def load(*rows):
        return plays.load(make_df(spark, "log_records", list(rows)))

    plays = MonthlyPlays(spark, str(tmp_path / "plays"))
    sparse_play = dict.fromkeys(make_play()) | {
        "page": "NextSong",
        "ts": -1,
        "arrived_at": SECOND_RUN,
    }
    invalid_ts_plays = [make_play(ts=None), make_play(ts=2**63 - 1)]
    assert load() == load(*invalid_ts_plays) == []
    assert not (tmp_path / "plays").exists()

    assert load(
        sparse_play,
        sparse_play,
        make_play(length=0.0),
        make_play(ts=-(10**14)),
        *invalid_ts_plays,
    ) == [-119898, 196912, 201811]
    assert (
        load()
        == load(make_play(ts=-(2**63)))
        == load(sparse_play, sparse_play, make_play(length=-0.0))
        == []
    )
    assert collect_sorted_rows(plays.read(), "year") == [
        (None,),
        (-1199,),
        (1969,),
        (2018,),
    ]

    assert load(
        sparse_play | {"arrived_at": FIRST_RUN},
        sparse_play | {"song": ""},
        make_play(length=0.0),
    ) == [196912]
    assert collect_sorted_rows(
        plays.read().filter("year = 1969"), "song", "arrived_at"
    ) == [(None, SECOND_RUN), ("", SECOND_RUN)]


def test_backfill_updates_only_unmatched_rows(spark, tmp_path):
    log_df = make_df(
        spark,
        "log_records",
        [make_play(), make_play(song="Late"), make_play(song="Never")],
    )
    late_songs = [
        song(song_id=song_id, title="Late", arrived_at=arrived_at)
        for song_id, arrived_at in (("SO3", FIRST_RUN), ("SO2", SECOND_RUN))
    ]
    songs_df = make_df(spark, "song_records", [song(), *late_songs])
    fact = BackfilledFact(spark, str(tmp_path))
    fact.load(log_df, songs_df)
    assert collect_sorted_rows(fact.table.read(), "song", "song_id") == [
        ("Late", None),
        ("Low Tide", "SO1"),
        ("Never", None),
    ]
    matched_files = set(fact.table.read([(False,)]).inputFiles())

    fact.backfill(songs_df)
    fact.backfill(songs_df)

    assert collect_sorted_rows(fact.table.read(), "song", "song_id") == [
        ("Late", "SO3"),
        ("Low Tide", "SO1"),
        ("Never", None),
    ]
    assert matched_files < set(fact.table.read().inputFiles())
    assert collect_sorted_rows(fact.repairs()) == [("SO3", 1, 1, 107 * 3600)]


def test_user_upsert_is_idempotent_and_ignores_stale_events(spark, tmp_path):
    users = CurrentUsers(spark, str(tmp_path))
    existing_users = [
        (1, "Ida", "Moss", "F", "free"),
        (2, "Bo", None, "M", "free"),
        (2, "Bo", None, "M", "paid"),
    ]
    users.start_from(
        local(spark, "userid first_name last_name gender level", existing_users)
    )
    log_df = make_df(
        spark,
        "log_records",
        [make_play(level="paid", gender=None), make_play(userid=3)],
    )

    users.merge(log_df)
    merged_rows = collect_sorted_rows(users.read(), "user_id", "gender", "level")
    assert merged_rows == [(1, None, "paid"), (2, "M", "paid"), (3, "F", "free")]
    assert collect_sorted_rows(users.read(), "user_id", "outcome") == [
        (1, "updated"),
        (2, "kept"),
        (3, "inserted"),
    ]

    users.merge(log_df)
    users.merge(
        make_df(spark, "log_records", [make_play(ts=OCTOBER, arrived_at=SECOND_RUN)])
    )
    assert (
        collect_sorted_rows(users.read(), "user_id", "gender", "level") == merged_rows
    )
