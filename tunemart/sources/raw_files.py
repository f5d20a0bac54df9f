"""Readers for raw JSON text with source metadata: ``file_path``, ``line_no``, ``raw_text`` and ``arrived_at``.

An input folder stores a feed either as raw JSON Lines files (``log_data/...``, ``song_data/...``)
or as one packed Parquet table (``log_lines``, ``song_files``). Both yield the same rows, so every
job runs on either. The packed table takes precedence if it exists.
"""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    substr,
    unix_millis,
    url_decode,
    xxhash64,
)

from tunemart.functions.clock import utc_time
from tunemart.operators.joins import BROADCAST_BYTES, lookup_join
from tunemart.schemas import BIGINT, TEXT, TIME, columns
from tunemart.sources.deliveries import (
    FILES_PER_BATCH,
    read_table,
    stream_table,
    table_path,
)
from tunemart.sources.feeds import Feed
from tunemart.sources.json_objects import split_file_texts, split_top_level_values
from tunemart.storage import files
from tunemart.storage.parquet import empty_frame

SOURCE_LOCATION = columns(file_path=TEXT, line_no=BIGINT)
RAW_TEXTS = columns(*SOURCE_LOCATION, raw_text=TEXT, arrived_at=TIME)

_BYTES_PER_SPLIT = 32


def read_texts(
    spark: SparkSession, input_dir: str, feed: Feed, prefix: str | None = None
) -> DataFrame:
    """Read a feed's raw texts, optionally restricted to paths that start with a key prefix.

    The prefix limits which raw files are listed, and is pushed down to the scan of a packed table.
    """
    if is_packed(spark, input_dir, feed):
        raw_df = _packed_to_raw_texts(read_table(spark, input_dir, feed.packed_table))
        return _ensure_parallelism(
            raw_df.filter(col("file_path").startswith(prefix)) if prefix else raw_df
        )
    if not files.exists(spark, f"{input_dir}/{feed.prefix}"):
        raise FileNotFoundError(
            f"{input_dir} holds neither {feed.prefix} nor the table {feed.packed_table}"
        )
    key_prefix = prefix or feed.prefix
    pattern = files.escape_glob(key_prefix.rstrip("/")) + (
        "" if key_prefix.endswith("/") else "*"
    )
    if not files.list_matching_paths(spark, input_dir, pattern):
        return empty_frame(spark, RAW_TEXTS)
    if feed.small_files:
        return _packed_to_raw_texts(read_whole_files(spark, input_dir, pattern))
    lines_df = spark.read.text(
        f"{files.escape_glob(input_dir)}/{pattern}", recursiveFileLookup=True
    )
    return with_line_numbers(_with_file_metadata(lines_df, input_dir))


def read_regular_texts(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Read raw texts from files that match the feed's layout, where ``*`` does not match a slash."""
    path_regex = "[^/]*".join(map(re.escape, feed.layout.split("*")))
    return read_texts(spark, input_dir, feed, feed.prefix).filter(
        col("file_path").rlike(rf"\A{path_regex}\z")
    )


def read_whole_files(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    """Read matching paths recursively into one row per file: ``file_path``, ``arrived_at`` and ``body``."""
    files_df = spark.read.text(
        f"{files.escape_glob(input_dir)}/{pattern}",
        wholetext=True,
        recursiveFileLookup=True,
    )
    return files_df.select(
        *_file_metadata_columns(spark, input_dir), col("value").alias("body")
    )


def read_objects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all JSON objects under a folder, regardless of line breaks. ``line_no`` numbers each file's objects."""
    values = posexplode(split_top_level_values(col("body"))).alias("index", "raw_text")
    return _index_to_line_number(
        read_whole_files(spark, input_dir, "").select("*", values)
    )


def stream_texts(
    spark: SparkSession,
    input_dir: str,
    feed: Feed,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a feed's files as they arrive. Callers should apply ``with_line_numbers`` to each micro-batch."""
    if is_packed(spark, input_dir, feed):
        return _packed_to_raw_texts(
            stream_table(spark, input_dir, feed.packed_table, files_per_batch)
        )
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(
        reader.text(f"{input_dir}/{feed.prefix}", recursiveFileLookup=True), input_dir
    )


def is_packed(spark: SparkSession, input_dir: str, feed: Feed) -> bool:
    """Return whether the folder contains the feed as a packed table."""
    return files.exists(spark, table_path(input_dir, feed.packed_table))


def render_key_template(template: str, run_time: datetime) -> str:
    """Render a key template for a scheduled run time, raising ``ValueError`` on unknown placeholders.

    Supports zero-padded ``{year}``, ``{month}``, ``{day}``, ``{hour}`` and ``{date}``, plus the datetime itself
    as ``run_time`` or ``execution_date``: ``{run_time:%Y/%j}``, ``{execution_date.month:02d}``.
    """
    formats = {
        "year": "%Y",
        "month": "%m",
        "day": "%d",
        "hour": "%H",
        "date": "%Y-%m-%d",
    }
    date_parts = {name: run_time.strftime(fmt) for name, fmt in formats.items()}
    try:
        return template.format(**date_parts, run_time=run_time, execution_date=run_time)
    except (LookupError, AttributeError) as exc:
        raise ValueError(
            f"the key template {template!r} names an unknown field: {exc}"
        ) from None


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers per raw file. Lines from packed tables are already numbered.

    A large file is read by many tasks, so a first pass counts the lines per split and sorts only those
    counts. For up to a million splits, the resulting offsets are broadcast to avoid shuffling the lines.
    """
    if "line_no" in lines_df.columns:
        return _ensure_parallelism(lines_df)
    split_key = xxhash64("file_path", "split_start").alias("split")
    indexed_df = lines_df.withColumn("scan_position", monotonically_increasing_id())
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = (
        indexed_df.groupBy("file_path", "split_start")
        .agg(count("*").alias("lines"), F.max("scan_position").alias("last_position"))
        .select(split_key, (cumulative_lines - col("last_position")).alias("shift"))
    )
    # Upper bound on the split count: each file has at most one split that does not fill a task.
    max_splits = len(lines_df.inputFiles()) + lines_df.rdd.getNumPartitions()
    keyed_df = indexed_df.select("*", split_key)
    if max_splits * _BYTES_PER_SPLIT <= BROADCAST_BYTES:
        joined_df = keyed_df.join(broadcast(offsets_df), "split", "left")
    else:
        joined_df = lookup_join(keyed_df, offsets_df, ["split"])
    return joined_df.withColumn("line_no", col("scan_position") + col("shift")).select(
        *RAW_TEXTS.names
    )


def _file_metadata_columns(spark: SparkSession, input_dir: str) -> list[Column]:
    """Build the ``file_path`` (relative to the input folder) and ``arrived_at`` columns for a file scan."""
    root = files.absolute(spark, input_dir).rstrip("/")
    encoded_path = regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return [
        substr(path, lit(len(root) + 2)).alias("file_path"),
        utc_time(unix_millis("_metadata.file_modification_time")).alias("arrived_at"),
    ]


def _with_file_metadata(lines_df: DataFrame, input_dir: str) -> DataFrame:
    return lines_df.select(
        *_file_metadata_columns(lines_df.sparkSession, input_dir),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("raw_text"),
    )


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits, since packed JSON is small on disk but slow to parse."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *SOURCE_LOCATION.names)
        if 2 * df.rdd.getNumPartitions() <= cores
        else df
    )


def _packed_to_raw_texts(df: DataFrame) -> DataFrame:
    if "body" in df.columns:
        return _index_to_line_number(
            df.select(
                "*",
                posexplode(split_file_texts(col("body"))).alias("index", "raw_text"),
            )
        )
    return df.withColumnRenamed("line", "raw_text").select(*RAW_TEXTS.names)


def _index_to_line_number(df: DataFrame) -> DataFrame:
    return df.withColumn("line_no", (col("index") + 1).cast(BIGINT)).select(
        *RAW_TEXTS.names
    )
