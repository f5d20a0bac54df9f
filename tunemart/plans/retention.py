"""Data retention: purge long-inactive users while keeping their plays in anonymised form."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from tunemart.functions.clock import to_epoch_ms
from tunemart.operators.joins import lookup_join
from tunemart.operators.records import filter_not_null
from tunemart.storage.scratch import materialize, release
from tunemart.storage.table import Table

# Columns that can identify a user. playid is derived from the session ID; raw_text holds the full rejected record.
PII_COLUMNS = (
    "userid",
    "sessionid",
    "location",
    "useragent",
    "user_agent",
    "playid",
    "raw_text",
)


def purge_users(
    events: Table, songplays: Table, users: Table, cutoff: datetime
) -> list[str]:
    """Delete the event and user rows of users with no events since the cutoff, and anonymise their plays.

    The same rules apply to rejected rows. Events of active users are never modified, so the purge is
    idempotent and safe to rerun after an interruption.

    Superseded files written by these ``Table`` instances are deleted. Files from earlier runs are not:
    their folders are returned, and the caller must delete them to complete the erasure.
    """
    recent_events = filter_not_null(events.read(), "userid").filter(
        col("ts") >= to_epoch_ms(cutoff)
    )
    active_users = materialize(
        recent_events.select("userid", lit(True).alias("_active")).distinct()
    )
    is_inactive = isnotnull("userid") & isnull("_active")

    plays = _flag_active_users(songplays, active_users)
    masked_cols = {
        name: when(~is_inactive, col(name))
        for name in PII_COLUMNS
        if name in plays.columns
    }
    songplays.replace(plays.withColumns(masked_cols))
    for table in (users, events):
        table.replace(_flag_active_users(table, active_users).filter(~is_inactive))
    release(active_users)

    for table in (songplays, users, events):
        table.erase_own_unused()
    return [
        folder
        for table in (songplays, users, events)
        for folder in table.unused_folders()
    ]


def count_retention_stats(table: Table) -> tuple[int, int, int]:
    """Count a table's rows, distinct users and rows containing PII."""
    has_pii = greatest(
        lit(False),
        *(isnotnull(name) for name in PII_COLUMNS if name in table.schema.names)
    )
    return tuple(
        table.read()
        .agg(count("*"), count_distinct("userid"), count_if(has_pii))
        .first()
    )


def _flag_active_users(table: Table, active_users: DataFrame) -> DataFrame:
    return lookup_join(
        table.rejected().unionByName(table.read(), allowMissingColumns=True),
        active_users,
        ["userid"],
    )
