"""Tests for the data lake job, from raw JSON files to Parquet tables."""

from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_matches_sql, collect_sorted_rows, settings
from tests.samples import NOON_MS, make_log_line, make_song_json, write_files
from tunemart.plain_sql import plain_sql, with_common_ctes
from tunemart.plans import queries
from tunemart.plans.lake import run_lake_job, run_log_job, run_song_job
from tunemart.session import get_parallelism

# The truncated JSON records are synthetic test data.
FILES = {
    "song_data/A/A/A/one.json": [make_song_json(artist_id="007")],
    "song_data/A/A/B/copy.json": [make_song_json(artist_id="007")],
    "song_data/A/A/B/twin.json": [make_song_json(song_id="SO2", artist_id="", year=0)],
    "song_data/A/A/B/broken.json": ['{"title": "Low'],
    "song_data/A/stray.json": [make_song_json(song_id="SO9")],
    "log_data/2018/11/events.json": [
        make_log_line(ts=NOON_MS + 999),
        make_log_line(ts=NOON_MS + 999, userid="1"),
        make_log_line(length=218.9, ts=None, userid=""),
        make_log_line(page="Home"),
        '{"page": "NextS',
    ],
}


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("raw"), FILES)


def folders(root):
    return {str(file.parent.relative_to(root)) for file in root.rglob("*.parquet")}


def test_builds_five_tables_from_raw_files(spark, input_dir, tmp_path):
    lake = run_lake_job(spark, input_dir, str(tmp_path))

    start_time = datetime(2018, 11, 15, 12, 0, 0, 999_000)
    assert collect_sorted_rows(lake.read("songs"), "song_id", "artist_id", "year") == [
        ("SO1", "007", 1999),
        ("SO2", None, 0),
    ]
    assert collect_sorted_rows(lake.read("artists"), "artist_id", "latitude") == [
        ("", 51.5),
        ("007", 51.5),
    ]
    assert collect_sorted_rows(lake.read("users")) == [
        (None, "Ida", "Moss", "F", "free"),
        (1, "Ida", "Moss", "F", "free"),
    ]
    assert collect_sorted_rows(lake.read("time")) == [
        (None,) * 8,
        (start_time, "2018-11-15", 12, 15, 46, 11, 2018, 5),
    ]
    assert collect_sorted_rows(lake.read("songplays"), "start_time", "song_id") == [
        (None, None),
        (start_time, "SO1"),
        (start_time, "SO2"),
    ]
    truncated_record = (
        "log_data/2018/11/events.json",
        5,
        "not_object",
        '{"page": "NextS',
    )
    assert collect_sorted_rows(lake.read("unreadable_logs")) == [truncated_record]
    assert collect_sorted_rows(lake.read("unreadable_songs"), "file_path") == [
        ("song_data/A/A/B/broken.json",)
    ]
    assert folders(tmp_path) >= {
        "songs/year=1999/artist_id=007",
        "time/year=2018/month=11",
        "songplays/year=2018/month=11",
        "artists",
        "users",
    }

    lake.register_views("lake_")
    assert (
        spark.sql(
            "SELECT count(*) FROM lake_songplays JOIN lake_songs USING (song_id)"
        ).first()[0]
        == 2
    )


def test_overwrite_requires_replace_and_removes_stale_files(spark, input_dir, tmp_path):
    run_song_job(spark, input_dir, str(tmp_path))
    expected_summary = collect_sorted_rows(
        run_log_job(spark, input_dir, str(tmp_path)).account()
    )
    expected_folders = folders(tmp_path)
    stale_files = {
        "songs/year=1900/artist_id=X/part-0.parquet": [],
        "time/_temporary/0/part-0.parquet": [],
    }
    write_files(tmp_path, stale_files | {"notes.txt": ["not the lake's"]})

    with pytest.raises(FileExistsError, match="songs"):
        run_lake_job(spark, input_dir, str(tmp_path))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        rebuilt_lake = run_lake_job(spark, input_dir, str(tmp_path), replace=True)

    assert collect_sorted_rows(rebuilt_lake.account()) == expected_summary
    assert folders(tmp_path) == expected_folders
    assert (tmp_path / "notes.txt").exists()


def test_raw_files_and_compacted_tables_produce_same_results(
    spark, data_root, tmp_path
):
    compacted_dir = data_root / "sf0.001"
    raw_files = defaultdict(list)
    for row in (
        pq.read_table(compacted_dir / "log_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        raw_files[row["file_path"]].append(row["line"])
    for row in pq.read_table(compacted_dir / "song_files.parquet").to_pylist():
        raw_files[row["file_path"]].append(row["body"])

    lake = run_lake_job(
        spark, write_files(tmp_path / "raw", raw_files), str(tmp_path / "lake")
    )

    assert_matches_sql(lake.account(), plain_sql(queries.lake_full_job), compacted_dir)


def test_songplays_match_reference_sql_and_have_unique_ids(
    spark, data_root, awkward_dir
):
    sql = """
        SELECT
            epoch_ms(ts) AS start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id,
            location, useragent AS user_agent, month(epoch_ms(ts)) AS month, year(epoch_ms(ts)) AS year
        FROM lake_facts
    """
    for data_dir in (str(data_root / "sf0.01"), awkward_dir):
        songplays_df = queries.lake_log_job(spark, data_dir)
        assert_matches_sql(
            songplays_df.drop("songplay_id"), with_common_ctes(sql), data_dir
        )
        assert (
            songplays_df.select("songplay_id").dropna().distinct().count()
            == songplays_df.count()
        )


def test_writes_one_file_per_artist_partition(spark, input_dir, tmp_path):
    checksum_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with settings(spark, checksum_fs_conf):
        run_song_job(spark, input_dir, str(tmp_path))
    assert [
        len(list(folder.iterdir()))
        for folder in tmp_path.glob("songs/year=*/artist_id=*")
    ] == [1, 1]


def test_song_scan_task_count_does_not_grow_with_artist_count(spark, tmp_path):
    num_artists = 3 * get_parallelism(spark)
    song_files = {
        f"song_data/A/A/A/{i}.json": [make_song_json(artist_id=f"AR{i}")]
        for i in range(num_artists)
    }
    lake = run_song_job(
        spark, write_files(tmp_path / "raw", song_files), str(tmp_path / "lake")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        partition_ids = collect_sorted_rows(
            lake.read("songs").select(spark_partition_id())
        )
    assert len(partition_ids) == num_artists
    assert len(set(partition_ids)) <= get_parallelism(spark)
