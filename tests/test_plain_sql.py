"""Tests that each query with a reference SQL statement returns exactly the same rows as that statement."""

from functools import partial

import pytest

from tests.compare import assert_matches_sql, settings
from tests.samples import generate_extreme_value_tables, write_input_tables
from tunemart.plain_sql import plain_sql
from tunemart.registry import all_queries

QUERIES = all_queries()
EXACT_QUERY_NAMES = [name for name, query in QUERIES.items() if plain_sql(query)]

# Force large-data query plans on small inputs by disabling broadcast joins and shuffle partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def check(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, str(data_dir)), plain_sql(QUERIES[name]), data_dir
    )


def check_empty(spark, name, data_dir):
    if name in EXACT_QUERY_NAMES:
        check(spark, name, data_dir)
    else:
        assert QUERIES[name](spark, data_dir).count() == (
            336 if name == "hourly_play_forecast" else 0
        )


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_sample_tables(spark, data_root, sweep, name):
    sweep(partial(check, spark, data_dir=data_root / "sf0.01"))[name].result()


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_edge_cases(spark, awkward_dir, sweep, name):
    sweep(partial(check, spark, data_dir=awkward_dir))[name].result()


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_edge_cases_without_broadcasts(spark, awkward_dir, sweep, name):
    with settings(spark, LARGE_DATA_SETTINGS):
        sweep(partial(check, spark, data_dir=awkward_dir))[name].result()


@pytest.mark.parametrize("name", ["song_skip_rates", "next_song_transitions"])
def test_matches_sql_when_skewed_session_hours_are_split(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("tunemart.analytics.sequences.CROWDED_HOUR_PLAYS", 3)
    monkeypatch.setattr("tunemart.operators.joins._SAMPLED_SHARE", 1.0)
    check(spark, name, awkward_dir)


@pytest.mark.slow
@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_largest_tables_without_broadcasts(
    spark, data_root, sweep, name
):
    with settings(spark, LARGE_DATA_SETTINGS):
        sweep(partial(check, spark, data_dir=data_root / "sf0.1"))[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, tmp_path, sweep, name):
    sweep(partial(check_empty, spark, data_dir=write_input_tables(tmp_path)))[
        name
    ].result()


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("extreme"), **generate_extreme_value_tables()
    )


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES)
def test_handles_extreme_values_without_error(spark, extreme_dir, sweep, name):
    sweep(
        lambda name: QUERIES[name](spark, extreme_dir)
        .write.format("noop")
        .mode("append")
        .save()
    )[name].result()
