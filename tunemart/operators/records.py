"""Filter play events and deduplicate redelivered records.

Records have no ID: two rows are duplicates if all fields except ``arrived_at`` match. Partial aggregation
removes duplicates before the shuffle, so each task shuffles one row per record regardless of its delivery count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    to_json,
    when,
)

from tunemart.functions.clock import is_valid_timestamp
from tunemart.functions.keys import FINGERPRINT, fingerprint
from tunemart.schemas import LOG_FIELDS, SONG_FIELDS

PLAY_PAGE = "NextSong"
OFFER_PAGE = "Upgrade"
SUBSCRIBE_PAGE = "Submit Upgrade"

SESSION_KEY = ("userid", "sessionid")
TRACK_KEY = ("artist", "song")


def is_play() -> Column:
    """Return a predicate that matches song play events."""
    return col("page") == PLAY_PAGE


def filter_not_null(df: DataFrame, *required: str) -> DataFrame:
    """Drop rows with a null in any required column. Unlike ``dropna``, this filter is pushed down to the scan."""
    return (
        df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in required))
        if required
        else df
    )


def filter_plays(events: DataFrame, *required: str) -> DataFrame:
    """Return play events whose required columns are non-null, including duplicates."""
    return filter_not_null(events.filter(is_play()), *required)


def fingerprinted_plays(events: DataFrame, *required: str) -> DataFrame:
    """Apply ``filter_plays`` and add a fingerprint, so plays can be deduplicated after a join drops columns."""
    return _with_fingerprint(filter_plays(events, *required))


def distinct_records(events: DataFrame, *cols: str) -> DataFrame:
    """Deduplicate records and select ``cols``. The other columns are shuffled only as a fingerprint."""
    return (
        _with_fingerprint(events).select(*_identity(cols)).distinct().drop(*FINGERPRINT)
    )


def distinct_plays(
    events: DataFrame, *cols: str, required: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate plays with non-null ``required`` columns, and select those columns plus ``cols``."""
    return distinct_records(filter_plays(events, *required), *required, *cols)


def get_first_deliveries(events: DataFrame, *cols: str) -> DataFrame:
    """Return ``cols`` and the earliest ``arrived_at`` for each distinct record."""
    grouped = _with_fingerprint(events).groupBy(*_identity(cols))
    return grouped.agg(F.min("arrived_at").alias("arrived_at")).drop(*FINGERPRINT)


def count_deliveries(events: DataFrame) -> DataFrame:
    """Return each distinct record with its delivery count and its first and last arrival times."""
    return events.groupBy(*LOG_FIELDS).agg(
        count("*").alias("copies"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def distinct_songs(songs: DataFrame) -> DataFrame:
    """Deduplicate song records."""
    return songs.select(*SONG_FIELDS).distinct()


def play_and_listener_counts() -> list[Column]:
    """Return aggregate expressions that count plays and distinct non-null users."""
    return [count("*").alias("plays"), count_distinct("userid").alias("listeners")]


def missing_field_reason(*required: str) -> Column:
    """Return ``missing_<name>`` for the first required column that is null, or null if none are missing."""
    return coalesce(*(when(col(name).isNull(), f"missing_{name}") for name in required))


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Return records whose ``ts`` is a valid timestamp. Load jobs store the others as rejects."""
    return events.filter(is_valid_timestamp("ts"))


def invalid_timestamp_reject_columns() -> list[Column]:
    """Return the ``reason`` and ``raw_text`` reject columns, which are null unless ``ts`` is out of range."""
    reject_exprs = {
        "reason": lit("impossible_time"),
        "raw_text": to_json(struct(*LOG_FIELDS)),
    }
    return [
        when(~is_valid_timestamp("ts"), expr).alias(name)
        for name, expr in reject_exprs.items()
    ]


def _with_fingerprint(events: DataFrame) -> DataFrame:
    return (
        events
        if set(FINGERPRINT) <= set(events.columns)
        else events.select("*", *fingerprint(LOG_FIELDS))
    )


def _identity(cols: Sequence[str]) -> Sequence[str]:
    return cols if set(cols) >= set(LOG_FIELDS) else (*FINGERPRINT, *cols)
