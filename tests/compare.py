"""Helpers for comparing Spark results with expected rows or with reference SQL run in DuckDB."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def assert_matches_sql(df, sql, data_dir):
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(collect_sorted_rows(df), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, in any order. Floats use a relative tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    if len(actual) == len(expected) and all(map(_rows_match, actual, expected)):
        return
    actual_counts = Counter(map(repr, actual))
    expected_counts = Counter(map(repr, expected))
    raise AssertionError(
        f"{len(actual)} rows, expected {len(expected)}\n"
        f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, changed):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _row_sort_key(row):
    exact_key = [
        (value is not None, "" if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _rows_match(one, other):
    return len(one) == len(other) and all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(one, other, strict=True)
    )
