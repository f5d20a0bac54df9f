"""Tests for data quality rule enforcement and the daily quality gate."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tests.compare import collect_sorted_rows
from tests.samples import make_df, local, make_play, song, make_file_backed_df
from tests.scans import measure_rows_read
from tunemart.quality import constraints
from tunemart.quality.gate import DailyQualityGate
from tunemart.quality.rules import (
    QualityError,
    Rule,
    evaluate_rules,
    enforce,
    rules_to_dataframe,
)


@pytest.fixture
def tables(spark):
    return {
        "users": local(
            spark, "userid level", [(1, "free"), (None, "paid"), (None, None)]
        )
    }


def test_enforce_reports_first_failed_check(spark, tables):
    rules = [
        Rule("users", "count", None, 3),
        Rule("users", "null", "userid", 0),
        Rule("users", "count", None, 4),
    ]
    report_df = evaluate_rules(rules_to_dataframe(spark, rules), tables)
    assert collect_sorted_rows(
        report_df, "check_id", "actual", "status", "stops_run"
    ) == [
        (1, 3, "passed", False),
        (2, 2, "failed", True),
        (3, 3, "failed", False),
    ]
    with pytest.raises(QualityError, match=r"users\.userid.*found 2, expected 0"):
        enforce(report_df)


@pytest.mark.parametrize(
    "rule",
    [
        Rule("users", "freshness", "level"),
        Rule("users", "null", "USERID"),
        Rule("albums", "count"),
    ],
)
def test_enforce_raises_on_invalid_rule(spark, tables, rule):
    with pytest.raises(QualityError, match="invalid"):
        enforce(evaluate_rules(rules_to_dataframe(spark, [rule]), tables))


@pytest.mark.parametrize("rules", [[], [Rule("users", "null", "level", 1)]])
def test_enforce_accepts_report_without_failures(spark, tables, rules):
    enforce(evaluate_rules(rules_to_dataframe(spark, rules), tables))


def test_fact_rows_are_counted_without_materialization(spark):
    copy_index = explode(sequence(lit(1), lit(100_000)))
    log_df = (
        make_df(spark, "log_records", [make_play()])
        .withColumn("copy", copy_index)
        .drop("copy")
    )
    songs_df = make_df(spark, "song_records", [song()]).withColumn("copy", copy_index)
    songs_df = songs_df.withColumn("song_id", col("copy").cast("string"))

    report_df = evaluate_rules(
        rules_to_dataframe(spark, [Rule("songplays", "count")]),
        constraints.build_tables_for_checks(log_df, songs_df),
    )
    assert report_df.first().actual == 10**10
    assert collect_sorted_rows(
        constraints.find_duplicate_keys(log_df, songs_df), "table_name", "row_count"
    ) == [("songplays", 10**10)]


def test_batch_exactly_at_threshold_is_published(spark, tmp_path):
    rows = [
        make_play(
            iteminsession=n,
            sessionid=day,
            userid=None if n < null_count else 1,
            arrived_at=datetime(2018, 11, day),
        )
        for day, null_count in ((1, 29), (2, 30))
        for n in range(100)
    ]
    log_df = make_df(
        spark, "log_records", [*rows, rows[0] | {"arrived_at": datetime(2018, 11, 3)}]
    )
    gate = DailyQualityGate(spark, str(tmp_path), allowed_share=0.29)
    gate.run(log_df)

    assert collect_sorted_rows(gate.run(log_df).drop("batch_date")) == [
        (100, 29, "published", 100, 0),
        (100, 30, "held", 0, 100),
    ]
    assert collect_sorted_rows(
        gate.published.read().select("sessionid").distinct()
    ) == [(1,)]


def test_initial_load_is_written_without_staging_copy(spark, tmp_path):
    rows = [make_play(iteminsession=i) for i in range(1000)]
    log_df = make_file_backed_df(spark, tmp_path, "log_records", rows)
    gate = DailyQualityGate(spark, str(tmp_path / "gate"))
    audit_df, rows_read = measure_rows_read(spark, lambda: gate.run(log_df))
    assert collect_sorted_rows(audit_df, "published_rows", "held_rows") == [(1000, 0)]
    # Allow one scan each to deduplicate, find the timestamps and dates, audit and publish.
    assert len(rows) <= rows_read <= 4 * len(rows)


def test_gate_handles_empty_batches_duplicates_and_null_fields(spark, tmp_path):
    def run_gate(*rows):
        return collect_sorted_rows(gate.run(make_df(spark, "log_records", list(rows))))

    gate = DailyQualityGate(spark, str(tmp_path))
    null_play = dict.fromkeys(make_play()) | {
        "page": "NextSong",
        "arrived_at": datetime(2018, 11, 1),
    }
    assert run_gate() == []
    assert run_gate(make_play(arrived_at=None)) == [(None, 1, 0, "published", 1, 0)]
    assert run_gate(null_play, null_play) == [(date(2018, 11, 1), 1, 1, "held", 0, 1)]
    assert run_gate(null_play | {"arrived_at": datetime(2018, 11, 2)}) == []


def test_batch_in_both_published_and_held_tables_is_reprocessed(spark, tmp_path):
    gate = DailyQualityGate(spark, str(tmp_path))
    log_df = make_df(spark, "log_records", [make_play()])
    gate.run(log_df)
    gate.held.append(gate.published.read())
    assert collect_sorted_rows(gate.run(log_df), "published_rows", "held_rows") == [
        (1, 0)
    ]
