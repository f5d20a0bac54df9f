"""Readers for the Parquet input tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.schemas import BIGINT, LOG_RECORD, SONG_RECORD, TEXT, TIME, USER, columns
from tunemart.storage.files import escape_glob

SCHEMAS = {
    "log_records": columns(*LOG_RECORD, arrived_at=TIME),
    "song_records": columns(*SONG_RECORD, arrived_at=TIME),
    "log_lines": columns(file_path=TEXT, line_no=BIGINT, line=TEXT, arrived_at=TIME),
    "song_files": columns(file_path=TEXT, body=TEXT, arrived_at=TIME),
    "stored_users": USER,
    "check_rules": columns(
        check_id=BIGINT,
        table_name=TEXT,
        check_type=TEXT,
        column_name=TEXT,
        expected_results=BIGINT,
    ),
    "json_paths": columns(path_no=BIGINT, json_path=TEXT),
}

FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed activity records, including duplicate deliveries."""
    return read_table(spark, data_dir, "log_records")


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed song records, including duplicate deliveries."""
    return read_table(spark, data_dir, "song_records")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, processing its files in arrival order."""
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches it.
    pattern = table_path(escape_glob(data_dir), f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
