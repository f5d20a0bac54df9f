"""Compaction of many single-record song files into a few large Parquet files.

Listing and opening millions of small files costs more than reading them. Every job accepts the
packed folder as input in place of the raw files.
"""

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    octet_length,
    regexp_extract,
)

from tunemart.functions.clock import utc_time
from tunemart.sources.deliveries import read_table, table_path
from tunemart.sources.feeds import SONGS
from tunemart.sources.raw_files import is_packed, read_whole_files
from tunemart.storage import files
from tunemart.storage.parquet import rebalance_for_write
from tunemart.storage.scratch import materialize


def pack_song_files(
    spark: SparkSession, input_dir: str, output_dir: str, replace: bool = False
) -> DataFrame:
    """Write each song file, even if blank or malformed, as one row with its path, body and arrival time.

    The number of output files scales with the data size. Returns the written table.
    """
    if is_packed(spark, input_dir, SONGS):
        if files.absolute(spark, input_dir) == files.absolute(spark, output_dir):
            raise ValueError("a packed table cannot be packed onto itself")
        files_df = read_table(spark, input_dir, SONGS.packed_table)
    else:
        files_df = _with_empty_files(
            read_whole_files(spark, input_dir, SONGS.prefix), input_dir
        )
    writer = rebalance_for_write(files_df).sortWithinPartitions("file_path").write
    writer.parquet(
        table_path(output_dir, SONGS.packed_table),
        mode="overwrite" if replace else "error",
    )
    return read_table(spark, output_dir, SONGS.packed_table)


def summarize_by_folder(packed_df: DataFrame) -> DataFrame:
    """Count files, bytes and distinct bodies per source folder, for reconciliation with a source listing."""
    return packed_df.groupBy(
        regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder")
    ).agg(
        count("*").alias("file_count"),
        F.sum(octet_length("body")).alias("body_bytes"),
        count_distinct("body").alias("distinct_bodies"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def _with_empty_files(raw_df: DataFrame, input_dir: str) -> DataFrame:
    """Add rows for zero-byte files, which Spark lists but skips when reading."""
    spark = raw_df.sparkSession
    files_df = materialize(raw_df)
    root = files.absolute(spark, input_dir).rstrip("/") + "/"
    paths = [
        (unquote(urlparse(uri).path).removeprefix(root),) for uri in raw_df.inputFiles()
    ]
    if files_df.count() == len(paths):
        return files_df
    missing_paths = (
        spark.createDataFrame(paths, "file_path string")
        .join(files_df, "file_path", "left_anti")
        .collect()
    )
    metadata = [
        (path, files.modification_time_ms(spark, f"{input_dir}/{path}"))
        for (path,) in missing_paths
    ]
    empty_files_df = spark.createDataFrame(
        metadata, "file_path string, modified bigint"
    )
    return files_df.union(
        empty_files_df.select("file_path", utc_time("modified"), lit(""))
    )
