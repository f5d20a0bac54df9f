"""Streaming loads for the staging table, the fact table and the user dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, struct

from tunemart.functions.clock import utc_time
from tunemart.operators.records import (
    filter_not_null,
    invalid_timestamp_reject_columns,
    is_play,
    filter_plays,
)
from tunemart.operators.song_match import SONG_JOIN_KEY, with_song_id
from tunemart.plans.lake import STAR_COLUMN_RENAMES
from tunemart.schemas import BIGINT, BOOLEAN, LOG_RECORD, TEXT, TIME, columns
from tunemart.sources.feeds import LOGS
from tunemart.sources.json_records import nullify_unless_rejected, parse_records
from tunemart.sources.raw_files import SOURCE_LOCATION, with_line_numbers
from tunemart.storage.table import REJECT_COLUMNS, Table
from tunemart.streaming.dated_table import MONTH, DeduplicatedLog, prepare_log_records
from tunemart.streaming.job import StreamJob


class LogIngest(StreamJob):
    """Ingests each raw log line exactly once, storing parseable lines as typed records and the rest as rejects."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.staging = Table(
            spark, f"{root}/staging_events", columns(*LOG_RECORD, *SOURCE_LOCATION)
        ).create_if_missing()

    def select(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self.staging.compact()
        self.staging.append(
            nullify_unless_rejected(
                parse_records(with_line_numbers(batch_df), LOGS), "raw_text"
            ),
            load_id,
        )

    def result(self) -> DataFrame:
        """Return the stored, rejected and play counts and the latest event time for each file."""
        stored_df = self.staging.read().select("file_path", "page", "ts")
        lines_df = stored_df.unionByName(
            self.staging.rejected().select("file_path", "reason"),
            allowMissingColumns=True,
        )
        return lines_df.groupBy("file_path").agg(
            count_if(isnull("reason")).alias("stored_rows"),
            count("reason").alias("rejected_rows"),
            count_if(is_play()).alias("plays"),
            F.max("ts").alias("last_event_ms"),
        )


class StreamingSongplays(StreamJob):
    """Appends deduplicated plays, joined to a static song catalog, to a fact table partitioned by year and month."""

    FIELDS = columns(
        start_time=TIME,
        user_id=BIGINT,
        level=TEXT,
        song_id=TEXT,
        session_id=BIGINT,
        location=TEXT,
        user_agent=TEXT,
    )

    def __init__(self, spark: SparkSession, root: str, songs: DataFrame) -> None:
        super().__init__(spark, root)
        self.fact = DeduplicatedLog(spark, f"{root}/songplays", self.FIELDS, MONTH)
        self._songs = songs

    def select(self, source_df: DataFrame) -> DataFrame:
        fields = (
            "ts",
            "userid",
            "level",
            "sessionid",
            "location",
            "useragent",
            *SONG_JOIN_KEY,
        )
        plays_df = prepare_log_records(
            filter_plays(source_df), utc_time("ts").alias("start_time"), *fields
        )
        return plays_df.withColumnsRenamed(STAR_COLUMN_RENAMES)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self.fact.add(with_song_id(batch_df, self._songs), load_id)

    def result(self) -> DataFrame:
        year = F.year("start_time").alias("year")
        month = F.month("start_time").alias("month")
        return self.fact.read().select(*self.FIELDS.names, year, month)


class StreamingUsers(StreamJob):
    """Maintains each user's latest attributes by event time, so late records never overwrite newer ones.

    Each batch appends one row per user in the batch, and those rows are merged on read. Every
    ``fold_every`` batches, the table is compacted to one row per user.
    """

    FIELDS = columns(
        user_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        level=TEXT,
        first_ts=BIGINT,
        last_ts=BIGINT,
        ever_paid=BOOLEAN,
    )

    def __init__(self, spark: SparkSession, root: str, fold_every: int = 48) -> None:
        super().__init__(spark, root)
        self.users = Table(spark, f"{root}/users", self.FIELDS).create_if_missing()
        self._fold_every = fold_every

    def select(self, source_df: DataFrame) -> DataFrame:
        derived_cols = {
            "first_ts": col("ts"),
            "last_ts": col("ts"),
            "ever_paid": col("level").eqNullSafe("paid"),
        }
        records_df = (
            filter_not_null(source_df, "userid", "ts")
            .select("*", *invalid_timestamp_reject_columns())
            .withColumns(derived_cols)
        )
        return records_df.withColumnsRenamed(STAR_COLUMN_RENAMES).select(
            *self.FIELDS.names, *REJECT_COLUMNS.names
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        if (self.users.load_count() + 1) % self._fold_every:
            self.users.append(self._merged(batch_df, *REJECT_COLUMNS.names), load_id)
        else:
            existing_df = self.users.rejected().unionByName(
                self.users.read(), allowMissingColumns=True
            )
            self.users.replace(
                self._merged(batch_df.unionByName(existing_df), *REJECT_COLUMNS.names),
                load_id,
            )

    def result(self) -> DataFrame:
        timestamp_cols = {name: utc_time(name) for name in ("first_ts", "last_ts")}
        users_df = self._merged(self.users.read()).withColumns(timestamp_cols)
        return users_df.withColumnsRenamed(
            {"first_ts": "first_seen", "last_ts": "last_seen"}
        )

    def _merged(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        merged_df = df.groupBy("user_id", *extra_cols).agg(
            F.max(
                struct("last_ts", "level", "last_name", "first_name", "gender")
            ).alias("newest"),
            F.min("first_ts").alias("first_ts"),
            bool_or("ever_paid").alias("ever_paid"),
        )
        return merged_df.select("*", "newest.*").select(*self.FIELDS.names, *extra_cols)
