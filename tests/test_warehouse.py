"""Tests for the warehouse job: rejected rows, load modes, retries and resuming failed runs."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.samples import NOON_MS, local, make_log_line, make_song_json, write_files
from tunemart.plans import star
from tunemart.plans.backfill import (
    MONTH_FOLDER_TEMPLATE,
    Backfill,
    list_months_with_logs,
)
from tunemart.plans.retention import purge_users
from tunemart.plans.staging import (
    UnreadableInputError,
    replay_rejects,
    stage_by_json_paths,
    stage_valid_files,
)
from tunemart.plans.warehouse import RetryPolicy, Warehouse, run_warehouse_job
from tunemart.quality.rules import QualityError, Rule
from tunemart.schemas import BIGINT, BOOLEAN, TEXT, columns
from tunemart.sources.feeds import LOGS
from tunemart.sources.raw_files import read_texts

# The non-JSON line is synthetic test data.
FILES = {
    "song_data/A/one.json": [make_song_json(duration=218.1)],
    "song_data/B/twin.json": [make_song_json(song_id=None, artist_id=None)],
    "log_data/2018/11/good.json": [
        make_log_line(length=218.9),
        make_log_line(ts=NOON_MS + 999, song="Other"),
        make_log_line(userid=""),
    ],
    "log_data/2018/12/bad.json": [
        make_log_line(page="Home"),
        "",
        "upload stopped",
        make_log_line(song="x" * 257),
    ],
}
EXPECTED_LOAD_SUMMARY = [
    ("artists", 1, 1),
    ("songplays", 3, 1),
    ("songs", 1, 1),
    ("staging_events", 4, 2),
    ("staging_songs", 2, 0),
    ("time", 1, 0),
    ("users", 1, 1),
]
NO_DELAY_RETRIES = RetryPolicy(delay_seconds=0)


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("raw"), FILES)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_run_stores_every_rejected_row_with_its_reason(spark, input_dir, tmp_path):
    warehouse = run_warehouse_job(
        spark, input_dir, str(tmp_path), "first", retries=NO_DELAY_RETRIES
    )

    assert collect_sorted_rows(warehouse.account()) == EXPECTED_LOAD_SUMMARY
    assert collect_sorted_rows(
        warehouse.table("staging_events").rejected(), "file_path", "line_no", "reason"
    ) == [
        ("log_data/2018/12/bad.json", 3, "not_object"),
        ("log_data/2018/12/bad.json", 4, "too_long"),
    ]
    (rejected_play,) = warehouse.table("songplays").rejected().collect()
    assert rejected_play.reason == "missing_userid"
    assert "Low Tide" in rejected_play.raw_text
    assert collect_sorted_rows(
        warehouse.table("songs").rejected(), "title", "reason"
    ) == [("Low Tide", "missing_songid")]

    warehouse.register_views("wh_")
    calendar_df = spark.sql(
        "SELECT DISTINCT month, weekday FROM wh_songplays JOIN wh_time USING (start_time)"
    )
    assert collect_sorted_rows(calendar_df) == [("11", "4")]


def test_step_is_retried_three_times_and_failed_run_resumes(
    spark, input_dir, warehouse, monkeypatch
):
    attempts = []

    def raise_storage_error(fact_df):
        attempts.append(fact_df)
        raise OSError("storage is away")

    with monkeypatch.context() as patch:
        patch.setattr(star, "time_rows", raise_storage_error)
        with pytest.raises(OSError, match="storage is away"):
            run_warehouse_job(
                spark, input_dir, warehouse.root, "first", retries=NO_DELAY_RETRIES
            )
    assert len(attempts) == 4
    assert warehouse.read("time").count() == 0
    committed_files = {
        name: warehouse.read(name).inputFiles()
        for name in star.TABLES
        if name != "time"
    }

    run_warehouse_job(
        spark, input_dir, warehouse.root, "first", retries=NO_DELAY_RETRIES
    )
    assert {
        name: warehouse.read(name).inputFiles() for name in committed_files
    } == committed_files
    assert collect_sorted_rows(warehouse.account()) == EXPECTED_LOAD_SUMMARY

    checks = [Rule("songplays", "null", "songid")]
    with pytest.raises(QualityError, match=r"songplays\.songid.*found 2, expected 0"):
        run_warehouse_job(
            spark,
            input_dir,
            warehouse.root,
            "second",
            checks=checks,
            retries=NO_DELAY_RETRIES,
        )
    assert warehouse.read("songplays").inputFiles() != committed_files["songplays"]
    assert collect_sorted_rows(warehouse.account()) == EXPECTED_LOAD_SUMMARY


def test_retries_stop_after_first_success():
    outcomes = [OSError(), OSError(), None, OSError()]

    def run_flaky_step():
        if error := outcomes.pop(0):
            raise error

    NO_DELAY_RETRIES.run("step", run_flaky_step)
    assert len(outcomes) == 1


def test_staging_a_prefix_overwrites_previous_rows_and_rejects(input_dir, warehouse):
    warehouse.stage_events(input_dir, "log_data/2018/12/")
    warehouse.stage_events(input_dir, "log_data/2018/11/")
    assert (
        collect_sorted_rows(warehouse.read("staging_events"), "file_path")
        == [("log_data/2018/11/good.json",)] * 3
    )
    assert warehouse.table("staging_events").rejected().count() == 0


def test_load_modes(spark, warehouse):
    def load_user(user_id, **kwargs):
        warehouse.load_dimension(
            "users",
            local(spark, "a b c d e", [(user_id, "Ida", "Moss", "F", "free")]),
            **kwargs,
        )
        return [row[0] for row in collect_sorted_rows(warehouse.read("users"))]

    assert load_user(1) == [1]
    assert load_user(2, mode="Insert") == [1, 2]
    with pytest.raises(ValueError, match="unknown load mode"):
        load_user(3, mode="merge")
    assert load_user(2, mode="insert") == [1, 2, 2]
    assert load_user(4, mode="TRUNCATE") == [4]


def test_failed_all_or_nothing_load_leaves_table_unchanged(spark, input_dir, warehouse):
    table = warehouse.table("staging_events")
    report_df = stage_valid_files(table, read_texts(spark, input_dir, LOGS), LOGS)
    assert collect_sorted_rows(report_df) == [
        ("log_data/2018/11/good.json", 3, 0, None, "loaded", 3),
        ("log_data/2018/12/bad.json", 4, 1, 3, "failed", 0),
    ]
    files_before = table.read().inputFiles()

    with pytest.raises(
        UnreadableInputError, match=r"line 3 of log_data/2018/12/bad\.json"
    ):
        stage_valid_files(
            table, read_texts(spark, input_dir, LOGS), LOGS, all_or_nothing=True
        )
    assert table.read().inputFiles() == files_before


def test_replay_casts_quoted_numbers_nulls_invalid_values_and_is_idempotent(
    warehouse, tmp_path
):
    # The malformed lines are synthetic test data.
    lines = [
        make_log_line(),
        make_log_line(status="404", length="NaN"),
        make_log_line(song="x" * 257, status=1.5),
        '{"song": "cut',
    ]
    warehouse.stage_events(write_files(tmp_path / "raw", {"log_data/a.json": lines}))
    table = warehouse.table("staging_events")

    replay_rejects(table, LOGS, "replay")
    replayed_df = replay_rejects(table, LOGS, "replay")
    assert replay_rejects(table, LOGS, "another replay").count() == 0

    assert collect_sorted_rows(replayed_df, "song", "status", "length") == [
        (None, None, 218),
        ("Low Tide", 404, None),
    ]
    assert collect_sorted_rows(table.read(), "line_no") == [(1,), (2,), (3,)]
    assert (
        collect_sorted_rows(table.rejected(), "line_no", "raw_text")
        == list(enumerate(lines, start=1))[1:]
    )


def test_repaired_records_are_loaded_into_fact_table(spark, tmp_path):
    # The invalid values are synthetic test data.
    invalid_files = {
        "log_data/a.json": [make_log_line(status="OK")],
        "song_data/a.json": [make_song_json(year="unknown")],
    }
    input_dir = write_files(tmp_path / "raw", invalid_files)
    warehouse = run_warehouse_job(
        spark,
        input_dir,
        str(tmp_path / "out"),
        "first",
        repair=True,
        retries=NO_DELAY_RETRIES,
    )
    assert collect_sorted_rows(warehouse.read("songplays"), "userid", "songid") == [
        (1, "SO1")
    ]
    assert collect_sorted_rows(warehouse.read("songs"), "songid", "year") == [
        ("SO1", None)
    ]


def test_rerun_after_intervening_run_reloads_its_own_data(spark, input_dir, warehouse):
    def run_month(month):
        run_warehouse_job(
            spark,
            input_dir,
            warehouse.root,
            month,
            log_prefix=f"log_data/2018/{month}/",
        )
        return warehouse.read("songplays").count()

    warehouse.stage_events(input_dir, "log_data/2018/11/", load_id="11")
    assert [run_month(month) for month in ("12", "11", "12")] == [0, 3, 0]


def test_load_select_reads_previous_loads_and_leaves_table_unchanged_on_error(
    warehouse,
):
    warehouse.load_select("users", "SELECT '7', '{Ida}', NULL, NULL, 1;")
    warehouse.load_select(
        "users",
        "WITH old AS (FROM users) SELECT userid + 1, first_name, 'x', 'x', level FROM old",
    )
    for invalid_sql in ("SELECT 1", "SELECT 'nobody', 2, 3, 4, 5", "DROP TABLE users"):
        with pytest.raises(
            Exception, match="cannot fit|CAST_INVALID_INPUT|PARSE_SYNTAX_ERROR"
        ):
            warehouse.load_select("users", invalid_sql)
    assert collect_sorted_rows(warehouse.read("users")) == [(8, "{Ida}", "x", "x", "1")]


def test_backfill_rerun_replaces_only_its_own_rows_and_rejects(spark, tmp_path):
    log_files = {
        f"log_data/2018/{month}/a.json": [
            make_log_line(userid=month),
            make_log_line(userid=None),
        ]
        for month in (11, 12)
    }
    input_dir = write_files(
        tmp_path / "raw", log_files | {"song_data/a.json": [make_song_json()]}
    )
    backfill = Backfill(spark, str(tmp_path / "out"))
    months = list_months_with_logs(spark, input_dir)
    with pytest.raises(ValueError, match="unknown field"):
        backfill.run(input_dir, "log_data/{nonsense}/", months)
    assert backfill.songs.load_count() == 0

    backfill.run(input_dir, MONTH_FOLDER_TEMPLATE, months)
    files_before = set(backfill.read().inputFiles())
    backfill.run(input_dir, MONTH_FOLDER_TEMPLATE, months[:1])
    assert collect_sorted_rows(backfill.read(), "run_time", "userid") == [
        (datetime(2018, 11, 1), 11),
        (datetime(2018, 12, 1), 12),
    ]
    assert len(files_before & set(backfill.read().inputFiles())) == 1
    assert backfill.fact.rejected().count() == 2


def test_json_path_staging_extracts_nested_values_and_rejects_invalid_rows(
    spark, tmp_path
):
    # These lines are synthetic test data.
    lines = [
        '{"t": {"p": "x", "p": "y", "a": ["z", 2]}, "on": true, "p": 1}',
        '{"t": {"p": [1], "a": [1]}, "T": 1}',
    ]
    lines += [
        '{"t": "flat", "on": false}',
        '{"t": {"a": [1, "2"]}}',
        '{"on": 1}',
        '{"t": {"a": [0, 2.0]}}',
        "[]",
        "",
    ]
    raw_df = read_texts(
        spark, write_files(tmp_path / "raw", {"log_data/a.json": lines}), LOGS
    )
    target_schema = columns(page=TEXT, arm=BIGINT, on=BOOLEAN)
    output_dir = tmp_path / "out"
    for json_path in ("$.t.*", "$..p", "$.t.a[?(@ > 1)]", "$.t.a[-1]", "$[0]", "t"):
        with pytest.raises(ValueError, match="unsupported JSON path"):
            stage_by_json_paths(
                str(output_dir), raw_df, ["$.t.p", json_path, "$.on"], target_schema
            )
    assert not output_dir.exists()

    table = stage_by_json_paths(
        str(output_dir), raw_df, ["$.t.p", "$['t'].a[1]", "$.on"], target_schema
    )
    assert [row[2:] for row in collect_sorted_rows(table.read())] == [
        ("y", 2, True),
        ("[1]", None, None),
        (None, None, False),
    ]
    assert collect_sorted_rows(table.rejected(), "reason") == [
        ("not_object",),
        *[("wrong_type",)] * 3,
    ]


def test_purge_erases_user_from_current_run_and_reports_folders_from_earlier_runs(
    spark, tmp_path
):
    inactive_user_lines = [
        make_log_line(userid=2, ts=1, sessionid=20),
        make_log_line(userid=2, ts=None),
    ]
    input_dir = write_files(
        tmp_path / "raw",
        {
            "log_data/a.json": [make_log_line(), *inactive_user_lines],
            "song_data/a.json": ["{}"],
        },
    )
    run_warehouse_job(spark, input_dir, str(tmp_path / "out"), "earlier")
    warehouse = run_warehouse_job(spark, input_dir, str(tmp_path / "out"), "own")
    tables = [
        warehouse.table(name) for name in ("staging_events", "songplays", "users")
    ]
    earlier_run_folders = [
        folder for table in tables for folder in table.unused_folders()
    ]

    for _ in range(2):
        assert sorted(purge_users(*tables, datetime(2018, 11, 1))) == sorted(
            earlier_run_folders
        )

    assert collect_sorted_rows(warehouse.read("songplays"), "userid", "sessionid") == [
        (None, None),
        (1, 10),
    ]
    files = [file for table in tables for file in Path(table.path).rglob("*.parquet")]
    folders_with_purged_user = {
        str(file.parent)
        for file in files
        if 2 in pq.read_table(file)["userid"].to_pylist()
    }
    assert folders_with_purged_user == set(earlier_run_folders)
