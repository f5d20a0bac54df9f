"""User dimensions with unique keys: latest attributes (SCD Type 1) and level history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, lit, struct, when

from tunemart.functions.clock import HOUR_MS, utc_time
from tunemart.functions.numbers import floor_to
from tunemart.operators.periods import build_validity_periods
from tunemart.operators.records import (
    distinct_records,
    filter_not_null,
    is_play,
    filter_plays,
)
from tunemart.schemas import BIGINT, TEXT, columns
from tunemart.storage.table import Table

# User attributes, in tie-breaking order for versions with the same timestamp.
_ATTRIBUTE_COLUMNS = ("level", "last_name", "first_name", "gender")


class CurrentUsers:
    """An SCD Type 1 user dimension that has one row per user after each merge.

    ``ts`` is the event time of the stored attributes, so late-arriving plays never overwrite newer
    values. ``outcome`` records the result of the last merge for each row.
    """

    SCHEMA = columns(
        user_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        level=TEXT,
        outcome=TEXT,
        ts=BIGINT,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, self.SCHEMA).create_if_missing()

    def read(self) -> DataFrame:
        """Return the stored users."""
        return self.table.read().drop("ts")

    def start_from(self, users: DataFrame) -> None:
        """Seed the table from an existing user dimension, which may contain multiple rows per user."""
        renamed_df = users.withColumnRenamed("userid", "user_id")
        self.table.replace(
            renamed_df.withColumns({"outcome": lit(None), "ts": lit(None)})
        )

    def merge(self, events: DataFrame) -> None:
        """Upsert the attributes from each user's latest play by event time, including null values."""
        version = struct("ts", *_ATTRIBUTE_COLUMNS)
        plays = filter_plays(events, "userid", "ts").withColumnsRenamed(
            {"userid": "user_id", "firstname": "first_name", "lastname": "last_name"}
        )
        versions = (
            self.table.read()
            .select("user_id", version.alias("old"))
            .unionByName(
                plays.select("user_id", version.alias("new")), allowMissingColumns=True
            )
            .groupBy("user_id")
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .withColumn("latest", greatest("old", "new"))
        )
        outcome = (
            when(isnull("old"), "inserted")
            .when(isnull("new"), "kept")
            .when(
                col("old").dropFields("ts") == col("latest").dropFields("ts"),
                "unchanged",
            )
            .otherwise("updated")
        )
        self.table.replace(
            versions.select("user_id", "latest.*", outcome.alias("outcome"))
        )


def build_level_history(events: DataFrame, skip_conflicts: bool = False) -> DataFrame:
    """Build contiguous, non-overlapping validity periods for each user's level, with a play count per period.

    Events from all pages are used. If events with the same timestamp conflict, the maximum level is used;
    with ``skip_conflicts``, that timestamp is skipped and the previous level carries forward.
    """
    levels_by_timestamp = (
        distinct_records(
            filter_not_null(events, "userid", "ts", "level"),
            "userid",
            "ts",
            "level",
            "page",
        )
        .groupBy("userid", "ts")
        .agg(
            F.max("level").alias("level"),
            F.min("level").alias("least"),
            count_if(is_play()).alias("plays"),
        )
    )
    if skip_conflicts:
        levels_by_timestamp = levels_by_timestamp.filter(col("level") == col("least"))
    return build_validity_periods(
        levels_by_timestamp, "userid", "ts", "level", "plays", floor_to("ts", HOUR_MS)
    ).select(
        col("userid").alias("user_id"),
        "version",
        "level",
        utc_time("valid_from").alias("valid_from"),
        utc_time("valid_to").alias("valid_to"),
        isnull("valid_to").alias("is_current"),
        "plays",
    )
