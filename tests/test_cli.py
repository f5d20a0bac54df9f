"""Tests for the CLI, run against the shared test Spark session."""

import json
from datetime import datetime

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import (
    make_log_line,
    make_play,
    song,
    make_song_json,
    write_files,
    write_input_tables,
)
from tunemart import cli
from tunemart.learning.scorecard import read_scorecard
from tunemart.plans.backfill import Backfill
from tunemart.plans.fact_updates import MergedFact
from tunemart.plans.warehouse import Warehouse
from tunemart.quality.rules import QualityError
from tunemart.registry import all_queries
from tunemart.schemas import LOG_KEYS
from tunemart.streaming.loading import LogIngest


@pytest.fixture
def run(spark, monkeypatch, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    return run_cli


@pytest.fixture
def raw(tmp_path):
    files = {
        "log_data/2018/10/a.json": [make_log_line(userid=10)],
        "log_data/2018/11/a.json": [make_log_line(userid=11)],
        "song_data/A/B/C/a.json": [make_song_json()],
        "paths.json": [
            json.dumps({"jsonpaths": [f"$['{key}']" for key in LOG_KEYS.names]})
        ],
        "checks.json": [
            json.dumps(
                [{"table": "users", "check_type": "count", "expected_results": 3}]
            )
        ],
    }
    return write_files(tmp_path / "raw", files)


def test_list_describes_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(all_queries())


def test_query_writes_full_result(run, spark, data_root, tmp_path):
    run(
        "query",
        "plays_by_weekday_hour",
        data_root / "sf0.001",
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 168


def test_warehouse_resolves_log_prefix_from_run_time(run, spark, raw, tmp_path):
    options = [
        "--run-time",
        "2018-12-01T01:00+02:00",
        "--log-prefix",
        "log_data/{year}/{month}/",
        "--retries",
        0,
    ]
    assert "songplays" in run(
        "warehouse",
        raw,
        tmp_path / "out",
        *options,
        "--json-paths",
        f"{raw}/paths.json",
    )
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path / "out")).read("songplays"), "userid", "songid"
    ) == [(11, "SO1")]


def test_failed_check_from_file_raises_and_sql_inserts_rows(run, raw, tmp_path):
    with pytest.raises(QualityError, match="count on users.*found 2, expected 3"):
        run(
            "warehouse",
            raw,
            tmp_path / "out",
            "--checks",
            f"{raw}/checks.json",
            "--retries",
            0,
        )
    paid_users_sql = (
        "SELECT userid + 100, firstname, firstname, NULL, 'paid' FROM staging_events"
    )
    run("sql", tmp_path / "out", paid_users_sql, "--into", "users", "--mode", "insert")
    assert "242" in run("sql", tmp_path / "out", "SELECT sum(userid) FROM users")


def test_update_resumes_from_high_water_mark(run, spark, tmp_path):
    log_records = [
        make_play(),
        make_play(sessionid=11, arrived_at=datetime(2018, 11, 16)),
    ]
    for available_records in (log_records[:1], log_records, log_records):
        input_dir = write_input_tables(
            tmp_path / "in", log_records=available_records, song_records=[song()]
        )
        run("update", input_dir, tmp_path / "fact", "--job", "fact")
    fact = MergedFact(spark, str(tmp_path / "fact"))
    assert collect_sorted_rows(fact.read(), "session_id", "song_id") == [
        (10, "SO1"),
        (11, "SO1"),
    ]
    assert fact.loaded_until() == datetime(2018, 11, 16)


def test_train_writes_result_and_scorecard(run, spark, data_root, tmp_path):
    run(
        "train",
        data_root / "sf0.001",
        tmp_path,
        "--model",
        "forecast",
        "--cut",
        "2019-01-18",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 336
    assert "mean_absolute_error" in read_scorecard(spark, str(tmp_path))


def test_lake_loads_packed_song_files(run, spark, raw, tmp_path):
    assert "packed 1 song files" in run("pack", raw, tmp_path / "packed")
    run(
        "lake",
        tmp_path / "packed",
        tmp_path / "lake",
        "--part",
        "songs",
        "--no-artist-folders",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "lake" / "songs" / "year=1999")), "artist_id"
    ) == [("AR1",)]
    assert not list((tmp_path / "lake").rglob("artist_id=*"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "lake" / "artists")), "name"
    ) == [("Alma Reed",)]


def test_stream_stops_after_processing_available_data(run, spark, raw, tmp_path):
    run("stream", raw, tmp_path / "out", "--job", "ingest")
    assert LogIngest(spark, str(tmp_path / "out")).staging.read().count() == 2


def test_backfill_stage_and_purge(spark, run, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw",
        {
            "log_data/2018/11/a.json": [make_log_line()],
            "song_data/a.json": [make_song_json()],
        },
    )
    run("backfill", raw_dir, tmp_path / "backfill")
    assert collect_sorted_rows(
        Backfill(spark, str(tmp_path / "backfill")).read(), "songid"
    ) == [("SO1",)]

    (json_paths_file := tmp_path / "paths.json").write_text(
        json.dumps({"jsonpaths": ["$.song"]})
    )
    assert "Low Tide" in run(
        "stage",
        raw_dir,
        tmp_path / "titles",
        "--json-paths",
        json_paths_file,
        "--columns",
        "title string",
    )

    run("warehouse", raw_dir, tmp_path / "warehouse")
    assert "users/data/load=" in run(
        "purge", tmp_path / "warehouse", "--cutoff", "2019-01-01"
    )
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path / "warehouse")).read("songplays"), "userid"
    ) == [(None,)]
