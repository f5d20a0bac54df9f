"""The song catalog: the latest version of each song id, and its version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hour,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tunemart.functions.clock import utc_time
from tunemart.operators.ordered import as_of_join
from tunemart.operators.periods import build_validity_periods
from tunemart.operators.records import (
    distinct_records,
    fingerprinted_plays,
    filter_not_null,
    missing_field_reason,
)
from tunemart.operators.song_match import with_song_id
from tunemart.schemas import DOUBLE, INT, SONG_FIELDS, TEXT, TIME, columns
from tunemart.session import run_concurrently
from tunemart.sources.feeds import SONGS
from tunemart.sources.json_records import nullify_unless_rejected, parse_records
from tunemart.storage.scratch import materialize
from tunemart.storage.table import Table

_ATTRIBUTE_COLUMNS = ("title", "artist_id", "year", "duration")


class SongCatalog:
    """Upserts deliveries by song id and quarantines invalid records in the ``set_aside`` table.

    ``arrived_at`` tracks the latest version seen, so an older version never overwrites it, regardless
    of merge order. ``outcome`` records the effect of the last merge on the row.
    """

    SCHEMA = columns(
        song_id=TEXT,
        title=TEXT,
        artist_id=TEXT,
        year=INT,
        duration=DOUBLE,
        outcome=TEXT,
        arrived_at=TIME,
    )
    SET_ASIDE = columns(file_path=TEXT, reason=TEXT, raw_text=TEXT)

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(spark, f"{root}/songs", self.SCHEMA).create_if_missing()
        self.set_aside = Table(
            spark, f"{root}/set_aside", self.SET_ASIDE
        ).create_if_missing()

    def read(self) -> DataFrame:
        """Return the stored catalog without ``arrived_at``."""
        return self.table.read().drop("arrived_at")

    def merge_records(self, records: DataFrame, load_id: str | None = None) -> None:
        """Upsert typed song records."""
        null_string = lit(None).cast(TEXT)
        metadata_cols = {
            "file_path": null_string,
            "reason": null_string,
            "raw_text": to_json(struct(*SONG_FIELDS)),
        }
        self._merge(_validate_records(records.withColumns(metadata_cols)), load_id)

    def merge_files(self, raw_files: DataFrame, load_id: str | None = None) -> None:
        """Parse raw song files and upsert the valid records."""
        self._merge(
            materialize(_validate_records(parse_records(raw_files, SONGS))), load_id
        )

    def _merge(self, records: DataFrame, load_id: str | None) -> None:
        version = struct("arrived_at", *_ATTRIBUTE_COLUMNS)
        incoming = records.filter(isnull("reason")).select(
            "song_id", version.alias("new")
        )
        is_newer = isnull("old") | (col("new.arrived_at") > col("old.arrived_at"))
        has_changed = col("new").dropFields("arrived_at") != col("old").dropFields(
            "arrived_at"
        )
        outcome = (
            when(isnull("old"), "inserted")
            .when(is_newer & has_changed, "updated")
            .otherwise("kept")
        )
        merged = (
            self.table.read()
            .select("song_id", version.alias("old"))
            .unionByName(incoming, allowMissingColumns=True)
            .groupBy("song_id")
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .withColumn("newest", when(is_newer, col("new")).otherwise(col("old")))
            .select("song_id", "newest.*", outcome.alias("outcome"))
        )
        run_concurrently(
            records.sparkSession,
            lambda: self.set_aside.append(filter_not_null(records, "reason"), load_id),
            lambda: self.table.replace(merged, load_id),
        )


def build_version_history(songs: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each song id, so past reports can be reproduced.

    Conflicts within a delivery resolve to the maximum attribute struct, as they do in the catalog.
    ``records`` counts the rows delivered in each validity period, including duplicates.
    """
    deliveries = (
        filter_not_null(songs, "song_id")
        .groupBy("song_id", "arrived_at")
        .agg(
            F.max(struct(*_ATTRIBUTE_COLUMNS)).alias("details"),
            count("*").alias("records"),
        )
    )
    periods = build_validity_periods(
        deliveries,
        "song_id",
        "arrived_at",
        "details",
        "records",
        col("arrived_at").cast("date"),
    )
    is_current = isnull("valid_to").alias("is_current")
    return periods.select(
        "song_id",
        "version",
        "details.*",
        "valid_from",
        "valid_to",
        is_current,
        "records",
    )


def join_plays_as_of(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Join each distinct play to its song's attributes as of the play's start time.

    Later corrections therefore never restate a past report. ``status`` is 'known', 'not_yet_known' if
    the song's first record arrived after the play, or 'unmatched'.
    """
    matched = with_song_id(fingerprinted_plays(log, "ts"), songs)
    plays = distinct_records(
        matched, "ts", "userid", "sessionid", "song_id"
    ).withColumn("ts", utc_time("ts"))
    version = struct("arrived_at", *_ATTRIBUTE_COLUMNS).alias("version")
    versions = filter_not_null(songs, "song_id").select(
        "song_id", col("arrived_at").alias("start_time"), version
    )
    hour_bucket = struct(col("start_time").cast("date"), hour("start_time"))
    renamed_plays = materialize(
        plays.toDF("start_time", "user_id", "session_id", "song_id")
    )
    status = (
        when(isnull("song_id"), "unmatched")
        .when(isnull("version"), "not_yet_known")
        .otherwise("known")
    )
    return (
        as_of_join(
            renamed_plays, versions, ["song_id"], "start_time", hour_bucket, "version"
        )
        .select(
            *renamed_plays.columns,
            *(f"version.{name}" for name in _ATTRIBUTE_COLUMNS),
            status.alias("status"),
        )
        .withColumnRenamed("year", "release_year")
    )


def _validate_records(records: DataFrame) -> DataFrame:
    validated = records.withColumn(
        "reason", coalesce("reason", missing_field_reason("song_id"))
    )
    return nullify_unless_rejected(validated, "raw_text")
