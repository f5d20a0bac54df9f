"""Window operations that avoid sorting all rows of a key in a single task.

A regular window sends each key to one task, which fails on skewed data, where one account, session
or day holds a large share of the rows. The operators here take a ``bucket``, an expression that is
non-decreasing in the sort order (e.g. a timestamp truncated to the hour). They compute results per
key and bucket, then propagate them across buckets using at most two rows per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    isnotnull,
    isnull,
    lead,
    length,
    regexp_extract,
    row_number,
    struct,
)

from tunemart.functions.numbers import ColumnOrName
from tunemart.storage.scratch import create_scratch_folder


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the group limit in every task before the shuffle (for ``n`` up to 1,000 by default),
    so a group's final task receives at most ``n`` rows from each upstream task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    fields: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``fields`` from the next row with the same key, or null for the key's last row."""
    next_row = lead(struct(*fields))
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy("_bucket", "_place")
    numbered = df.withColumn("_bucket", bucket).withColumns(
        {
            "_place": row_number().over(bucket_window),
            "next": next_row.over(bucket_window),
        }
    )
    is_last_in_bucket = col("next").isNull()
    last_rows = (
        numbered.filter((col("_place") == 1) | is_last_in_bucket)
        .withColumn("_bridge", next_row.over(key_window))
        .filter(is_last_in_bucket)
        .select(*df.columns, col("_bridge").alias("next"))
    )
    return (
        numbered.filter(~is_last_in_bucket)
        .select(*df.columns, "next")
        .unionByName(last_rows)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``amount`` per key, including the current row. Keys must not be null."""
    bucketed = df.withColumn("_bucket", bucket)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    bucket_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(*running_frame)
    )
    key_window = (
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*running_frame)
    )
    bucket_offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum(amount).alias("_total"))
        .select(
            *keys,
            "_bucket",
            (F.sum("_total").over(key_window) - col("_total")).alias("_opening"),
        )
    )
    return (
        bucketed.withColumn("_within", F.sum(amount).over(bucket_window))
        .join(bucket_offsets, [*keys, "_bucket"])
        .select(*df.columns, (col("_opening") + col("_within")).alias(output_col))
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket: Column,
    version_col: str,
) -> DataFrame:
    """Add the latest ``version_col`` for each row's key at or before the row's ``time_col``.

    ``versions`` contains the keys, ``time_col`` and ``version_col``, a struct whose first field is that time.
    Both inputs are unioned and sorted, which avoids row explosion for keys with many rows and many versions.
    """
    combined = df.unionByName(versions, allowMissingColumns=True).withColumn(
        "_bucket", bucket
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_max = combined.groupBy(*keys, "_bucket").agg(
        F.max(version_col).alias(version_col)
    )
    seeds = bucket_max.withColumn(
        version_col, F.max(version_col).over(preceding_window)
    ).filter(isnotnull(version_col))
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(
        asc_nulls_first(time_col)
    )
    return (
        combined.unionByName(seeds, allowMissingColumns=True)
        .withColumn("_latest", F.max(version_col).over(bucket_window))
        .filter(isnull(version_col))
        .select(*df.columns, col("_latest").alias(version_col))
    )


def write_sorted(
    df: DataFrame, order_by: Sequence[ColumnOrName], path: str, row_number_col: str
) -> DataFrame:
    """Write globally sorted Parquet files and read them back with a 1-based row number.

    The sort uses range partitioning, so tasks are balanced and file names follow the sort order.
    A row's number is derived from its index in its file and the row counts of the preceding files.
    """
    df.orderBy(*order_by).write.parquet(path)
    stored = (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(
            "*",
            col("_metadata.file_name").alias("_file"),
            col("_metadata.row_index").alias("_index"),
        )
    )
    part_number = regexp_extract("_file", r"part-(\d+)", 1).cast("int")
    rows_before = F.sum("count").over(
        Window.orderBy(part_number, length("_file"), "_file")
    ) - col("count")
    file_offsets = (
        stored.groupBy("_file")
        .count()
        .select("_file", (rows_before + 1).alias("_start"))
    )
    numbered = stored.join(
        broadcast(file_offsets), "_file"
    )  # Safe to broadcast: one row per sort task.
    return numbered.select(
        (col("_start") + col("_index")).alias(row_number_col), *df.columns
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], row_number_col: str
) -> DataFrame:
    """Add a global 1-based row number by writing sorted scratch files and reading them back."""
    path = f"{create_scratch_folder(df.sparkSession, 'sorted')}/rows"
    return write_sorted(df, order_by, path, row_number_col)
