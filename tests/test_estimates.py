"""Tests that approximate queries stay within their error bounds."""

import math

import pytest

from tests.compare import collect_sorted_rows, run_sql
from tests.samples import make_df, make_play
from tunemart.analytics import queries
from tunemart.analytics.sketches import (
    build_daily_listener_sketches,
    find_heavy_hitter_tracks,
    estimate_listeners_by_period,
)
from tunemart.plain_sql import with_common_ctes


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def run_reference_sql(sql, data_dir):
    return sorted(run_sql(with_common_ctes(sql), data_dir)[1])


def test_listener_estimates_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT artist, period, count(DISTINCT start_time::DATE), count(DISTINCT userid)
        FROM (SELECT *, unnest([strftime(start_time, '%Y-%m'), 'all']) AS period FROM plays)
        WHERE artist IS NOT NULL AND userid IS NOT NULL AND ts IS NOT NULL
        GROUP BY ALL
    """
    estimates = collect_sorted_rows(queries.approx_artist_listeners(spark, data_dir))
    for actual, expected in zip(
        estimates, run_reference_sql(sql, data_dir), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05)


def test_session_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    sql = """
        SELECT date_trunc('month', started)::DATE, paid, list(span ORDER BY span)
        FROM (
            SELECT
                min(start_time) AS started, max(ts) - min(ts) AS span, coalesce(bool_or(level = 'paid'), false) AS paid
            FROM records
            WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
            GROUP BY userid, sessionid
        )
        GROUP BY ALL
    """
    groups = [
        (month, paid, percentile, durations)
        for month, paid, durations in run_reference_sql(sql, data_dir)
        for percentile in (50, 90, 99)
    ]
    for actual, (*key, durations) in zip(
        collect_sorted_rows(queries.approx_session_quantiles(spark, data_dir)),
        groups,
        strict=True,
    ):
        assert actual[:4] == (*key, len(durations))
        ranks = [
            rank
            for rank, duration in enumerate(durations, start=1)
            if duration == actual[4]
        ]
        assert (
            min(abs(rank - len(durations) * actual[2] / 100) for rank in ranks)
            <= len(durations) / 100 + 1
        )


def test_similar_listeners_have_no_false_positives_and_high_recall(spark, data_root):
    sql = """
        WITH tastes AS (
            SELECT *, count(*) OVER (PARTITION BY userid) AS size
            FROM (SELECT DISTINCT userid, artist FROM plays WHERE artist IS NOT NULL)
            QUALIFY size >= 10
        )
        SELECT a.userid, b.userid, count(*), count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM tastes a JOIN tastes b ON a.artist = b.artist AND a.userid < b.userid
        GROUP BY a.userid, b.userid, a.size, b.size
        HAVING jaccard >= 0.4
    """
    data_dir = str(data_root / "sf0.1")
    actual = collect_sorted_rows(queries.similar_listeners(spark, data_dir))
    expected = run_reference_sql(sql, data_dir)
    assert len(actual) == len(set(actual) & set(expected)) > 0
    assert len(expected) - len(actual) <= math.ceil(len(expected) * 0.03)


def test_detects_heavy_hitter_spread_across_partitions(spark):
    titles = [
        "steady" if n % 50 == 0 else "almost" if n % 51 == 1 else f"rare {n}"
        for n in range(5000)
    ]
    log_df = make_df(
        spark, "log_records", [make_play(song=title) for title in titles]
    ).repartition(7)
    assert collect_sorted_rows(find_heavy_hitter_tracks(log_df, min_share=0.02)) == [
        ("Alma Reed", "steady", 100, 5000)
    ]


def test_detects_heavy_hitters_when_sketches_overflow_in_every_task(spark):
    title_expr = "CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 2021 THEN 'early' ELSE concat('rare ', id) END AS song"
    log_df = spark.range(200_000, numPartitions=40).selectExpr(
        "'NextSong' AS page", "'Alma Reed' AS artist", title_expr
    )
    expected = [("Alma Reed", song, 2000, 200_000) for song in ("early", "spread")]
    assert (
        collect_sorted_rows(find_heavy_hitter_tracks(log_df, min_share=0.01))
        == expected
    )
    assert (
        collect_sorted_rows(find_heavy_hitter_tracks(log_df.filter("song = 'unheard'")))
        == []
    )


def test_monthly_periods_are_distinct_in_five_digit_years(spark):
    january_ms = 253_402_300_800_000
    february_ms = 253_404_979_200_000
    log_df = make_df(
        spark, "log_records", [make_play(ts=january_ms), make_play(ts=february_ms)]
    )
    periods = collect_sorted_rows(
        estimate_listeners_by_period(build_daily_listener_sketches(log_df)),
        "period",
        "active_days",
    )
    assert periods == [("10000-01", 1), ("10000-02", 1), ("all", 2)]
