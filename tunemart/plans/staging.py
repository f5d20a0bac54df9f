"""Bulk load raw JSON into typed staging tables and quarantine rejected records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when
from pyspark.sql.types import StructField, StructType

from tunemart.functions.numbers import whole_number
from tunemart.operators.joins import lookup_join, union_with_label
from tunemart.schemas import DOUBLE, WHOLE_DECIMAL, columns
from tunemart.sources.feeds import FEEDS, Feed
from tunemart.sources.json_paths import map_paths
from tunemart.sources.json_records import (
    nullify_unless_rejected,
    parse_records,
    reject_long_texts,
)
from tunemart.sources.raw_files import SOURCE_LOCATION, read_texts
from tunemart.sources.repair import repair_texts
from tunemart.storage.parquet import rebalance_for_write
from tunemart.storage.scratch import materialize
from tunemart.storage.table import REJECT_COLUMNS, Table, overwrite_table


class UnreadableInputError(Exception):
    """Raised when an all-or-nothing load encounters a malformed line."""


def stage(
    table: Table,
    raw_df: DataFrame,
    feed: Feed,
    column_mapping: Mapping[str, str] | None = None,
    load_id: str | None = None,
) -> None:
    """Overwrite a staging table with the valid records and its rejects with the invalid ones, in one pass.

    ``column_mapping`` maps each column to its source JSON key; unmapped columns are null. By default,
    columns are matched to keys by name. Records are not deduplicated.
    """
    records = reject_long_texts(parse_records(raw_df, feed), feed)
    table.replace(
        _to_staging_rows(
            nullify_unless_rejected(records, "raw_text"), table, feed, column_mapping
        ),
        load_id,
    )


def stage_by_json_paths(
    table_path: str,
    raw_df: DataFrame,
    json_paths: Sequence[str],
    target_schema: StructType,
) -> Table:
    """Overwrite the table at ``table_path`` with values extracted by one JSON path per target column.

    Paths can have any depth and are validated first. Rows keep their source file and line number, and
    records that do not match the schema are stored as rejects.
    """
    records = nullify_unless_rejected(
        map_paths(raw_df, json_paths, target_schema), "raw_text"
    )
    table = Table(
        raw_df.sparkSession, table_path, columns(*SOURCE_LOCATION, *target_schema)
    ).create_if_missing()
    table.replace(records)
    return table


def stage_valid_files(
    table: Table, raw_df: DataFrame, feed: Feed, all_or_nothing: bool = False
) -> DataFrame:
    """Overwrite a staging table with the records from files that have no malformed lines.

    With ``all_or_nothing``, any malformed line raises an error and leaves the table unchanged. Returns
    one row per file with its line counts, load status and row count in the table after the load.
    """
    records = materialize(
        nullify_unless_rejected(parse_records(raw_df, feed), "raw_text")
    )
    failed_files = (
        records.filter(col("reason").isNotNull())
        .groupBy("file_path")
        .agg(
            count("*").alias("unreadable_lines"),
            F.min("line_no").alias("first_bad_line"),
        )
    )
    if all_or_nothing and (first_failure := failed_files.orderBy("file_path").first()):
        raise UnreadableInputError(
            f"line {first_failure.first_bad_line} of {first_failure.file_path} is unreadable"
        )

    flagged_records = lookup_join(records, failed_files, ["file_path"])
    table.replace(
        _to_staging_rows(
            flagged_records.filter(isnull("first_bad_line") | isnotnull("reason")),
            table,
            feed,
        )
    )

    line_counts = raw_df.groupBy("file_path").agg(count("*").alias("total_lines"))
    stored_counts = (
        table.read().groupBy("file_path").agg(count("*").alias("stored_rows"))
    )
    return (
        line_counts.join(failed_files, "file_path", "left")
        .withColumn(
            "status", when(isnull("first_bad_line"), "loaded").otherwise("failed")
        )
        .join(stored_counts, "file_path", "left")
        .fillna(0, ["unreadable_lines", "stored_rows"])
    )


def replay_rejects(
    table: Table,
    feed: Feed,
    load_id: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Repair a staging table's rejected records where possible, append them, and return the appended rows.

    The original rejects are kept as an audit trail. Lines that were already replayed are skipped.
    """
    rejects = table.rejected().select(*SOURCE_LOCATION.names, "raw_text")
    replayed_df = table.read().join(rejects, SOURCE_LOCATION.names, "left_semi")
    repaired_df = repair_texts(
        rejects.join(replayed_df, SOURCE_LOCATION.names, "left_anti"), feed
    )
    records = nullify_unless_rejected(parse_records(repaired_df, feed), "raw_text")
    table.append(_to_staging_rows(records, table, feed, column_mapping), load_id)
    return table.read_load(load_id)


def quarantine(spark: SparkSession, input_dir: str, table_path: str) -> DataFrame:
    """Write all records from both feeds that staging would reject, with their feed, source location and reason."""
    rejects_by_feed = {
        feed.name: reject_long_texts(
            parse_records(read_texts(spark, input_dir, feed), feed), feed
        )
        .filter(col("reason").isNotNull())
        .select(*SOURCE_LOCATION.names, *REJECT_COLUMNS.names)
        for feed in FEEDS
    }
    return overwrite_table(
        rebalance_for_write(union_with_label(rejects_by_feed, "source")), table_path
    )


def _to_staging_rows(
    records: DataFrame,
    table: Table,
    feed: Feed,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    field_by_json_key = dict(zip(feed.keys.names, feed.record.names, strict=True))
    staging_cols = [
        _cast_to_target(
            (
                name
                if column_mapping is None
                else field_by_json_key.get(column_mapping.get(name))
            ),
            table.schema[name],
        )
        for name in feed.record.names
    ]
    return records.select(*staging_cols, *SOURCE_LOCATION.names, *REJECT_COLUMNS.names)


def _cast_to_target(source_col: str | None, target_field: StructField) -> Column:
    value = lit(None) if source_col is None else col(source_col)
    cast_value = (
        whole_number(value.try_cast(DOUBLE))
        if target_field.dataType == WHOLE_DECIMAL
        else value.try_cast(target_field.dataType)
    )
    return cast_value.alias(target_field.name)
