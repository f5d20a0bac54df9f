"""Declarative null and row-count checks, with enforcement that fails the run on a violation."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    create_map,
    explode,
    isnull,
    lit,
    map_concat,
    when,
)

from tunemart.functions.numbers import sum_if
from tunemart.schemas import BIGINT, TEXT, columns
from tunemart.sources.deliveries import SCHEMAS
from tunemart.storage import files
from tunemart.storage.parquet import empty_frame, literal_frame

# Optional weight column for pre-aggregated input: the number of identical rows that each row represents.
ROW_WEIGHT_COLUMN = "_copies"

_ALL_ROWS = "*"
_METRICS_SCHEMA = columns(table_name=TEXT, measured=TEXT, actual=BIGINT)


class QualityError(Exception):
    """Raised when a data quality check does not pass."""


@dataclass(frozen=True)
class Rule:
    """A quality rule: 'null' requires exactly ``expected_results`` nulls, and 'count' at least that many rows."""

    table_name: str
    check_type: str
    column_name: str | None = None
    expected_results: int = 0


def read_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Read rules from a JSON array of objects with ``table``, ``check_type``, ``column`` and ``expected_results``."""
    entries = json.loads(files.read_text(spark, path))
    return [
        Rule(
            rule["table"],
            rule["check_type"],
            rule.get("column"),
            rule["expected_results"],
        )
        for rule in entries
    ]


def rules_to_dataframe(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Convert rules to a DataFrame, assigning sequential check ids starting at 1."""
    rows = [(check_id, *astuple(rule)) for check_id, rule in enumerate(rules, start=1)]
    return literal_frame(spark, rows, SCHEMAS["check_rules"])


def evaluate_rules(rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every rule with its ``actual`` count and ``status``, scanning each checked table once.

    A rule that references an unknown table, check type or column is 'invalid' and never passes.
    ``stops_run`` flags the first rule that did not pass.
    """
    is_count_check = col("check_type") == "count"
    is_null_check = (col("check_type") == "null") & (col("column_name") != _ALL_ROWS)
    keyed_rules = rules.withColumn(
        "measured",
        when(is_count_check, _ALL_ROWS).when(is_null_check, col("column_name")),
    )
    required_metrics = (
        keyed_rules.filter(col("table_name").isin(*tables))
        .groupBy("table_name")
        .agg(collect_set("measured"))
    )
    metrics = reduce(
        DataFrame.unionByName,
        (
            _compute_metrics(name, tables[name], metric_keys)
            for name, metric_keys in required_metrics.collect()
        ),
        empty_frame(rules.sparkSession, _METRICS_SCHEMA),
    )

    actual = col("actual")
    expected = col("expected_results")
    meets_expectation = when(is_count_check, actual >= expected).otherwise(
        actual == expected
    )
    status = (
        when(actual.isNull(), "invalid")
        .when(meets_expectation, "passed")
        .otherwise("failed")
    )
    first_failure_id = F.min(when(status != "passed", col("check_id"))).over(
        Window.orderBy("check_id")
    )
    return keyed_rules.join(metrics, ["table_name", "measured"], "left").select(
        *rules.columns,
        "actual",
        status.alias("status"),
        col("check_id").eqNullSafe(first_failure_id).alias("stops_run"),
    )


def enforce(report: DataFrame) -> None:
    """Raise ``QualityError`` for the first check in the report that did not pass."""
    check = report.filter("stops_run").first()
    if check is not None:
        qualified_name = ".".join(filter(None, (check.table_name, check.column_name)))
        raise QualityError(
            f"check {check.check_id} ({check.check_type} on {qualified_name}) has status {check.status}: "
            f"found {check.actual}, expected {check.expected_results}"
        )


def count_nulls(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return a single row with ``row_count`` and a ``null_rows`` map of column name to null count."""
    weight = col(ROW_WEIGHT_COLUMN) if ROW_WEIGHT_COLUMN in df.columns else lit(1)
    entries = (
        expr
        for name in column_names
        for expr in (lit(name), sum_if(isnull(name), weight))
    )
    null_counts = create_map(*entries).cast("map<string,bigint>")
    return df.agg(
        sum_if(lit(True), weight).alias("row_count"), null_counts.alias("null_rows")
    )


def _compute_metrics(
    table_name: str, df: DataFrame, metric_keys: Sequence[str]
) -> DataFrame:
    checked_columns = [
        name for name in df.columns if name in metric_keys and name != ROW_WEIGHT_COLUMN
    ]
    counts = map_concat("null_rows", create_map(lit(_ALL_ROWS), "row_count"))
    return count_nulls(df, checked_columns).select(
        lit(table_name).alias("table_name"), explode(counts).alias("measured", "actual")
    )
