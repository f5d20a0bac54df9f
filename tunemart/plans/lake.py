"""Data lake ETL job: load raw JSON folders into five plain Parquet star schema tables.

Transformations are minimal. Duplicate records are removed, but the dimensions keep one row per song
record or play, songs are matched on exact duration, and timestamps keep millisecond precision.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from tunemart.functions.clock import calendar_fields, utc_time, year_and_month
from tunemart.operators.joins import union_with_label
from tunemart.operators.records import is_play
from tunemart.operators.song_match import with_all_matches
from tunemart.schemas import BIGINT, DOUBLE, INT, TEXT, TIME, columns
from tunemart.session import get_parallelism, run_concurrently
from tunemart.sources.feeds import LOGS, SONGS, Feed
from tunemart.sources.json_records import nullify_unless_rejected, parse_records
from tunemart.sources.raw_files import SOURCE_LOCATION, RAW_TEXTS, read_regular_texts
from tunemart.storage import files
from tunemart.storage.parquet import rebalance_for_write
from tunemart.storage.scratch import materialize
from tunemart.storage.small_partitions import write_small_partitions
from tunemart.storage.table import REJECT_COLUMNS


@dataclass(frozen=True)
class LakeTable:
    """Schema and partition columns of a lake table."""

    schema: StructType
    partition_by: tuple[str, ...] = ()


MONTH_PARTITION_COLUMNS = ("year", "month")
SONG_ORDER = ("year", "artist_id", "song_id", "title", "duration")

TABLES = {
    "songs": LakeTable(
        columns(song_id=TEXT, title=TEXT, artist_id=TEXT, year=INT, duration=DOUBLE),
        ("year", "artist_id"),
    ),
    "artists": LakeTable(
        columns(
            artist_id=TEXT, name=TEXT, location=TEXT, latitude=DOUBLE, longitude=DOUBLE
        )
    ),
    "users": LakeTable(
        columns(
            user_id=BIGINT, first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT
        )
    ),
    "time": LakeTable(
        columns(
            start_time=TIME,
            play_date=TEXT,
            hour=INT,
            day=INT,
            week=INT,
            month=INT,
            year=INT,
            weekday=INT,
        ),
        MONTH_PARTITION_COLUMNS,
    ),
    "songplays": LakeTable(
        columns(
            songplay_id=BIGINT,
            start_time=TIME,
            user_id=BIGINT,
            level=TEXT,
            song_id=TEXT,
            artist_id=TEXT,
            session_id=BIGINT,
            location=TEXT,
            user_agent=TEXT,
            month=INT,
            year=INT,
        ),
        MONTH_PARTITION_COLUMNS,
    ),
    "unreadable_songs": LakeTable(columns(*SOURCE_LOCATION, *REJECT_COLUMNS)),
    "unreadable_logs": LakeTable(columns(*SOURCE_LOCATION, *REJECT_COLUMNS)),
}
# Fields that are not needed after deduplication.
_UNUSED_LOG_FIELDS = (
    "auth",
    "iteminsession",
    "method",
    "page",
    "registration",
    "status",
)

SONG_TABLES = ("songs", "artists", "unreadable_songs")
LOG_TABLES = ("users", "time", "songplays", "unreadable_logs")
STAR_KEYS = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "user_id",
    "time": "start_time",
    "songplays": "songplay_id",
}

# Maps raw field names to star schema column names.
STAR_COLUMN_RENAMES = {
    "userid": "user_id",
    "firstname": "first_name",
    "lastname": "last_name",
    "sessionid": "session_id",
    "useragent": "user_agent",
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}


@dataclass(frozen=True)
class Lake:
    """Reads and writes the lake tables, each in its own directory under ``root``.

    Writing to an existing table fails unless ``replace`` is set. Overwriting clears the whole table
    directory, so no files remain from a previous or interrupted run. For large catalogs with millions
    of artists and few songs each, disable ``artist_folders`` to partition songs by year only, sorted by artist.
    """

    spark: SparkSession
    root: str
    replace: bool = False
    artist_folders: bool = True

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, so all-digit IDs in partition paths remain strings."""
        schema = TABLES[name].schema
        path = f"{self.root}/{name}"
        # Spark lists explicit year paths in parallel, but lists them sequentially from the table root.
        year_paths = [
            f"{path}/{year}"
            for year in files.list_matching_paths(self.spark, path, "year=*")
        ]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*year_paths or [path])
            .select(*schema.names)
        )
        # Spark's per-file open cost is megabytes, so without coalescing it launches a task for every few artists.
        return (
            df.coalesce(get_parallelism(self.spark))
            if "artist_id" in TABLES[name].partition_by
            else df
        )

    def check_writable(self, names: Sequence[str]) -> None:
        """Fail fast if any of the tables already exists and ``replace`` is not set."""
        existing_tables = [
            name for name in names if files.exists(self.spark, f"{self.root}/{name}")
        ]
        if existing_tables and not self.replace:
            raise FileExistsError(
                f"{self.root} already holds {', '.join(existing_tables)}; ask to replace them"
            )

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the given tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self._write_one, name, df) for name, df in tables.items()),
        )

    def register_views(self, prefix: str = "") -> None:
        """Register the star schema tables as temporary views for ``spark.sql``."""
        for name in STAR_KEYS:
            self.read(name).createOrReplaceTempView(prefix + name)

    def account(self) -> DataFrame:
        """Count the rows, distinct keys and null keys in each star schema table."""
        counts = {
            name: self.read(name).agg(
                count("*").alias("row_count"),
                count_distinct(key).alias("distinct_keys"),
                count_if(col(key).isNull()).alias("null_keys"),
            )
            for name, key in STAR_KEYS.items()
        }
        return union_with_label(counts, "table_name")

    def _write_one(self, name: str, df: DataFrame) -> None:
        table, path = TABLES[name], f"{self.root}/{name}"
        partition_cols = [
            column
            for column in table.partition_by
            if self.artist_folders or column != "artist_id"
        ]
        output_df = df.select(*table.schema.names)
        mode = "overwrite" if self.replace else "error"
        if "artist_id" in partition_cols and files.is_local_path(self.spark, path):
            write_small_partitions(output_df, path, partition_cols, mode)
        else:
            output_df.write.mode(mode).option(
                "partitionOverwriteMode", "static"
            ).partitionBy(*partition_cols).parquet(path)


def run_song_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    replace: bool = False,
    partition_by_artist: bool = True,
) -> Lake:
    """Build the songs and artists tables from the song files."""
    lake = Lake(spark, output_dir, replace, partition_by_artist)
    lake.check_writable(SONG_TABLES)
    lake.write(_build_song_tables(_parse_feed(spark, input_dir, SONGS)))
    return lake


def run_log_job(
    spark: SparkSession, input_dir: str, output_dir: str, replace: bool = False
) -> Lake:
    """Build the users, time and songplays tables from the log and song files."""
    lake = Lake(spark, output_dir, replace)
    lake.check_writable(LOG_TABLES)
    lake.write(_build_log_tables(*_parse_feeds(spark, input_dir)))
    return lake


def run_lake_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    replace: bool = False,
    partition_by_artist: bool = True,
) -> Lake:
    """Build all five tables, parsing each feed once."""
    lake = Lake(spark, output_dir, replace, partition_by_artist)
    lake.check_writable(SONG_TABLES + LOG_TABLES)
    logs, songs = _parse_feeds(spark, input_dir)
    lake.write(_build_log_tables(logs, songs) | _build_song_tables(songs))
    return lake


def build_user_rows(plays: DataFrame) -> DataFrame:
    """Return one row of user attributes per play."""
    return plays.withColumnsRenamed(STAR_COLUMN_RENAMES).select(
        *TABLES["users"].schema.names
    )


def time_rows(plays: DataFrame) -> DataFrame:
    """Return one row of calendar fields per play, rebalanced by month for writing. Sunday is weekday 1."""
    timestamps = rebalance_for_write(
        plays.select(utc_time("ts").alias("start_time"), *year_and_month("ts")),
        MONTH_PARTITION_COLUMNS,
    )
    play_date = col("start_time").cast("date").cast("string")
    return timestamps.select(
        "start_time", play_date.alias("play_date"), *calendar_fields("start_time")
    )


def build_songplay_rows(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join plays to all matching song records and rebalance by month for writing."""
    joined_df = with_all_matches(plays, songs).withColumnsRenamed(STAR_COLUMN_RENAMES)
    facts = rebalance_for_write(
        joined_df.select(
            "*", utc_time("ts").alias("start_time"), *year_and_month("ts")
        ),
        MONTH_PARTITION_COLUMNS,
    )
    # Assign IDs after the last shuffle so a retried task cannot duplicate another task's IDs.
    return facts.withColumn("songplay_id", monotonically_increasing_id())


def _build_song_tables(parsed_songs: DataFrame) -> dict[str, DataFrame]:
    songs = _filter_valid(parsed_songs)
    # Creating a directory per artist costs more than writing its rows, so the task count is fixed, not size-based.
    # Range partitioning keeps a small artist in one file while splitting a very large one across several.
    partitioned_songs = songs.repartitionByRange(
        get_parallelism(parsed_songs.sparkSession), *SONG_ORDER
    )
    return {
        "songs": partitioned_songs.sortWithinPartitions(*SONG_ORDER),
        "artists": songs.withColumnsRenamed(STAR_COLUMN_RENAMES),
        "unreadable_songs": _filter_rejected(parsed_songs),
    }


def _build_log_tables(
    parsed_logs: DataFrame, parsed_songs: DataFrame
) -> dict[str, DataFrame]:
    plays = _filter_valid(parsed_logs)
    return {
        "users": build_user_rows(plays),
        "time": time_rows(plays),
        "songplays": build_songplay_rows(plays, _filter_valid(parsed_songs)),
        "unreadable_logs": _filter_rejected(parsed_logs),
    }


def _parse_feeds(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return run_concurrently(
        spark, *(partial(_parse_feed, spark, input_dir, feed) for feed in (LOGS, SONGS))
    )


def _parse_feed(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Parse and deduplicate a feed (plays only for logs), keeping malformed records with their source location."""
    records = parse_records(read_regular_texts(spark, input_dir, feed), feed)
    if feed is LOGS:
        records = records.filter(is_play() | col("reason").isNotNull())
    return materialize(
        nullify_unless_rejected(records, *RAW_TEXTS.names)
        .distinct()
        .drop(*_UNUSED_LOG_FIELDS)
    )


def _filter_valid(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNull())


def _filter_rejected(parsed_df: DataFrame) -> DataFrame:
    return rebalance_for_write(parsed_df.filter(col("reason").isNotNull()))
