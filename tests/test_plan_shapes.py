"""Tests that physical plans avoid unnecessary scans, shuffles and broadcasts."""

import re

import pytest

from tests.compare import get_executed_plan, settings
from tests.samples import make_log_line, write_files
from tunemart.analytics import engagement, sequences, traffic
from tunemart.operators.records import distinct_plays
from tunemart.plans import star
from tunemart.sources.deliveries import read_log, read_songs
from tunemart.sources.feeds import LOGS
from tunemart.sources.json_records import parse_records
from tunemart.sources.raw_files import read_texts


@pytest.fixture
def data_dir(spark, data_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield str(data_root / "sf0.001")


@pytest.fixture
def log(spark, data_dir):
    return read_log(spark, data_dir)


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("job", "needed"),
    [
        (star.user_rows, {"page", *star.USER_FIELDS}),
        (engagement.rolling_active_users, {"page", "userid", "ts"}),
        (
            sequences.transition_counts,
            {"page", "userid", "sessionid", "ts", "iteminsession", "artist", "song"},
        ),
    ],
)
def test_play_filter_is_pushed_down_and_columns_are_pruned(log, job, needed):
    plan = get_executed_plan(job(log))
    assert "EqualTo(page,NextSong)" in plan
    assert get_scanned_columns(plan) == needed


def test_deduplication_shuffles_once_with_only_required_columns(log):
    (shuffle,) = re.findall(
        r"Exchange hashpartitioning.*", get_executed_plan(distinct_plays(log, "ts"))
    )
    assert set(re.findall(r"(\w+)#", shuffle)) == {
        "fingerprint_high",
        "fingerprint_low",
        "ts",
    }


def test_catalog_is_broadcast_only_below_size_threshold(
    spark, log, data_dir, monkeypatch
):
    songs_df = read_songs(spark, data_dir)
    assert "Exchange hashpartitioning" not in get_executed_plan(
        star.build_songplay_rows(log, songs_df)
    )
    monkeypatch.setattr("tunemart.operators.joins.BROADCAST_BYTES", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        plan = get_executed_plan(star.build_songplay_rows(log, songs_df))
    assert "Broadcast" not in plan
    assert "_salt" in plan


def test_peak_concurrency_uses_single_scan_and_no_join(log):
    plan = get_executed_plan(traffic.compute_peak_concurrency(log))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


def test_key_prefix_is_pushed_down_and_filters_do_not_reparse_json(spark, data_dir):
    records_df = parse_records(
        read_texts(spark, data_dir, LOGS, "log_data/2018/11/"), LOGS
    )
    plan = get_executed_plan(
        records_df.filter("page = 'NextSong' AND userid IS NOT NULL").select(
            "song", "ts"
        )
    )
    assert "StringStartsWith(file_path,log_data/2018/11/)" in plan
    assert plan.count("from_json") == 1


def test_raw_lines_are_numbered_and_parsed_without_shuffle(spark, tmp_path):
    input_dir = write_files(tmp_path, {"log_data/a.json": [make_log_line()] * 3})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            parse_records(read_texts(spark, input_dir, LOGS), LOGS)
        )
    parse_to_scan_plan = plan[plan.index("from_json") : plan.index("FileScan text")]
    assert "Exchange" not in parse_to_scan_plan
