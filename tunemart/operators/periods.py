"""Collapse timestamped observations into validity periods, as in a type 2 slowly changing dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lead,
    max_by,
    min_by,
    when,
)

from tunemart.storage.scratch import materialize


def build_validity_periods(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    amount_col: str,
    bucket: Column,
) -> DataFrame:
    """Return each key's constant-value periods with ``version``, ``valid_from``, ``valid_to`` and the summed amount.

    ``df`` has one row per key and time. A period is valid until the next one starts; the last is
    open-ended. Periods are computed within each time ``bucket``, then merged across buckets using one
    summary row per bucket, so a skewed key is never sorted in a single task.
    """
    window = Window.partitionBy(key_col, "bucket").orderBy(time_col)
    segments = materialize(
        df.withColumn("bucket", bucket)
        .withColumn(
            "ends_at",
            when(
                lead(value_col).over(window) != col(value_col),
                lead(time_col).over(window),
            ),
        )
        .withColumn(
            "piece",
            count("ends_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .groupBy(key_col, "bucket", "piece", value_col)
        .agg(
            F.min(time_col).alias("starts_at"),
            F.max("ends_at").alias("ends_at"),
            F.sum(amount_col).alias(amount_col),
        )
    )
    version = (col("ended_before") + col("piece") + 1).cast("int")
    return (
        segments.join(
            _compute_bucket_boundaries(segments, key_col, value_col),
            [key_col, "bucket"],
        )
        .groupBy(key_col, version.alias("version"), value_col)
        .agg(
            F.min("starts_at").alias("valid_from"),
            F.max(coalesce("ends_at", "last_ends_at")).alias("valid_to"),
            F.sum(amount_col).alias(amount_col),
        )
    )


def _compute_bucket_boundaries(
    segments: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return each bucket's count of previously ended periods and its last period's end time (null if it continues)."""
    window = Window.partitionBy(key_col).orderBy("bucket")
    num_ended = col("changes") + isnotnull("last_ends_at").cast("int")
    changes_at_boundary = lead("first_value").over(window) != col("last_value")
    return (
        segments.groupBy(key_col, "bucket")
        .agg(
            F.max("piece").alias("changes"),
            F.min("starts_at").alias("starts_at"),
            min_by(value_col, "piece").alias("first_value"),
            max_by(value_col, "piece").alias("last_value"),
        )
        .withColumn(
            "last_ends_at", when(changes_at_boundary, lead("starts_at").over(window))
        )
        .select(
            key_col,
            "bucket",
            "last_ends_at",
            (F.sum(num_ended).over(window) - num_ended).alias("ended_before"),
        )
    )
