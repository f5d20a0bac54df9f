"""Tests for reading and compacting raw JSON files."""

from datetime import datetime

import pytest

from tests.compare import collect_sorted_rows, settings
from tests.samples import write_files
from tunemart.sources.feeds import LOGS, SONGS
from tunemart.sources.packing import summarize_by_folder, pack_song_files
from tunemart.sources.raw_files import (
    render_key_template,
    read_objects,
    read_regular_texts,
    read_texts,
)

FILES = {
    "log_data/2018/10/a.json": ["one", "", "three"],
    "log_data/2018/11/b +%20é.json": ["four"],
    "log_data/2018/11/b.json.bak": ["five"],
    "log_data/2018/11/retry/b.json": ["six"],
    "log_data/2019/01/c.json": ["seven"],
}


@pytest.fixture
def input_dir(tmp_path):
    return write_files(tmp_path / "raw files", FILES)


def test_lines_include_file_path_and_line_number(spark, input_dir):
    expected = [
        (path, n, line)
        for path, lines in FILES.items()
        for n, line in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(
        read_texts(spark, input_dir, LOGS), "file_path", "line_no", "raw_text"
    ) == sorted(expected)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    write_files(tmp_path, {f"log_data/{name}.json": range(1, 3001) for name in "ab"})
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = read_texts(spark, str(tmp_path), LOGS)
        assert collect_sorted_rows(lines_df, "line_no", "raw_text") == [
            (n, str(n)) for n in range(1, 3001) for _ in "ab"
        ]


@pytest.mark.parametrize(
    ("prefix", "lines"),
    [
        ("log_data/2018/11/", {"four", "five", "six"}),
        ("log_data/2018/11/b.j", {"five"}),
        ("log_data/2019/0", {"seven"}),
        ("log_data/2018/1/", set()),
        ("log_data/*/", set()),
    ],
)
def test_prefix_matches_any_depth_and_suffix(spark, input_dir, prefix, lines):
    assert {
        row.raw_text for row in read_texts(spark, input_dir, LOGS, prefix).collect()
    } == lines


def test_reads_only_files_matching_prefix(spark, input_dir):
    assert (
        len(read_texts(spark, input_dir, LOGS, "log_data/2018/10/").inputFiles()) == 1
    )


def test_read_regular_texts_skips_files_outside_expected_layout(spark, input_dir):
    lines = {
        row.raw_text for row in read_regular_texts(spark, input_dir, LOGS).collect()
    }
    assert lines == {"one", "", "three", "four", "seven"}


def test_missing_feed_raises_file_not_found(spark, input_dir):
    with pytest.raises(FileNotFoundError):
        read_texts(spark, input_dir, SONGS)


def test_key_templates_render_zero_padded_fields():
    assert (
        render_key_template("log_data/{year}/{month}/{date}", datetime(2019, 1, 5, 7))
        == "log_data/2019/01/2019-01-05"
    )
    assert (
        render_key_template(
            "{execution_date.month:02d}/{run_time:%j}", datetime(2019, 2, 5)
        )
        == "02/036"
    )
    for invalid_template in ("log_data/{week}/", "{execution_date.week}"):
        with pytest.raises(ValueError, match="week"):
            render_key_template(invalid_template, datetime(2019, 1, 5))


def test_reads_multiline_and_concatenated_json_objects(spark, tmp_path):
    # All records, including the malformed ones, are synthetic test data.
    first = '{\n"a": "}\\"{",\n"b": {"c": 1}\n}'
    second = '{"a": "\\\\"}'
    raw_files = {
        "song_data/a.json": [first + second, "oops"],
        "song_data/b.json": ['{"cut', "{}"],
    }
    input_dir = write_files(tmp_path, raw_files)
    text_rows = collect_sorted_rows(
        read_texts(spark, input_dir, SONGS), "file_path", "line_no", "raw_text"
    )
    assert [text.strip() for _, _, text in text_rows] == [
        first,
        second,
        "oops",
        '{"cut',
        "{}",
        "",
    ]
    object_rows = collect_sorted_rows(
        read_objects(spark, input_dir), "file_path", "line_no", "raw_text"
    )
    assert object_rows == [*text_rows[:3], ("song_data/b.json", 1, '{"cut\n{}\n')]


def test_compaction_is_lossless_and_reads_match_raw_files(spark, tmp_path):
    raw_files = {f"song_data/A/{n % 2}/{n}.json": [f"body {n % 5}"] for n in range(40)}
    raw_files |= {
        "song_data/blank.json": [""],
        "song_data/no bytes.json": [],
        "song_data/two.json": ["first", "second"],
    }
    source = write_files(tmp_path / "loose", raw_files)
    target = str(tmp_path / "packed")

    pack_song_files(spark, source, target)
    compacted_df = pack_song_files(spark, source, target, replace=True)

    assert len(compacted_df.inputFiles()) == 1
    expected_bodies = {
        path: (tmp_path / "loose" / path).read_text() for path in raw_files
    }
    assert (
        dict(collect_sorted_rows(compacted_df, "file_path", "body")) == expected_bodies
    )
    assert collect_sorted_rows(
        summarize_by_folder(compacted_df), "folder", "file_count", "distinct_bodies"
    ) == [
        ("song_data", 3, 3),
        ("song_data/A/0", 20, 5),
        ("song_data/A/1", 20, 5),
    ]
    raw_texts_df, compacted_texts_df = (
        read_texts(spark, folder, SONGS).filter("raw_text <> ''")
        for folder in (source, target)
    )
    assert collect_sorted_rows(compacted_texts_df) == collect_sorted_rows(raw_texts_df)
    with pytest.raises(ValueError, match="onto itself"):
        pack_song_files(spark, target, target, replace=True)
