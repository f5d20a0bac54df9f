"""UTC timestamps and calendar fields from epoch milliseconds.

Timestamps are ``timestamp_ntz`` values built arithmetically, so results are independent of the session and
system time zones. ``date_format``, ``date_trunc`` and ``timestamp_diff`` are avoided because they use the time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    floor,
    hour,
    lit,
    month,
    timestamp_add,
    trunc,
    weekofyear,
    when,
    year,
)

from tunemart.functions.numbers import ColumnOrName, as_column, floor_to

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Spark stores timestamps as 64-bit microseconds. A one-month margin keeps week and month starts in range.
MAX_TIMESTAMP_MS = 2**63 // 1000 - 31 * DAY_MS

_EPOCH = datetime(1970, 1, 1)
_MAX_PARTITION_DATE = datetime(2099, 12, 31)


def time_literal(dt: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_epoch_ms(dt: datetime) -> int:
    """Convert a naive UTC datetime to epoch milliseconds, so filters can be pushed down to the ``ts`` column."""
    return (dt - _EPOCH) // timedelta(milliseconds=1)


def is_valid_timestamp(ms: ColumnOrName) -> Column:
    """Check whether the value is within Spark's timestamp range, about 292,000 years either side of 1970."""
    return as_column(ms).between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def utc_time(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp. Values that fail ``is_valid_timestamp`` yield null, not an error."""
    return timestamp_add("MILLISECOND", _null_if_out_of_range(ms), time_literal(_EPOCH))


def utc_second(ms: ColumnOrName) -> Column:
    """Return the timestamp truncated toward zero to a whole second."""
    ms = as_column(ms)
    return utc_time(ms - ms % SECOND_MS)


def utc_date(ms: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(
        (floor_to(_null_if_out_of_range(ms), DAY_MS) / DAY_MS).cast("int")
    )


def to_partition_date(ms: ColumnOrName) -> Column:
    """Return the partition date: the UTC date clamped to the years 1970 to 2099.

    Rows keep their original timestamp. Clamping stops a client with a broken clock from creating a partition per row.
    """
    ms = as_column(ms)
    max_ms = to_epoch_ms(_MAX_PARTITION_DATE)
    return utc_date(when(ms < 0, 0).when(ms > max_ms, max_ms).otherwise(ms))


def utc_week(ms: ColumnOrName) -> Column:
    """Return the Monday that starts the week."""
    return trunc(utc_date(ms), "week")


def utc_month(ms: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(utc_date(ms), "month")


def epoch_ms(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch milliseconds, rounding down."""
    return floor(seconds_between(time_literal(_EPOCH), timestamp) * SECOND_MS).cast(
        "bigint"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")


def calendar_fields(timestamp: ColumnOrName, sunday: int = 1) -> list[Column]:
    """Extract hour, day, ISO week, month, calendar year and weekday. Weekday numbering starts at ``sunday``."""
    return [
        hour(timestamp).alias("hour"),
        dayofmonth(timestamp).alias("day"),
        weekofyear(timestamp).alias("week"),
        month(timestamp).alias("month"),
        year(timestamp).alias("year"),
        (dayofweek(timestamp) + (sunday - 1)).alias("weekday"),
    ]


def year_and_month(ms: ColumnOrName) -> list[Column]:
    """Return the ``year`` and ``month`` partition columns for plays."""
    date = utc_date(ms)
    return [year(date).alias("year"), month(date).alias("month")]


def _null_if_out_of_range(ms: ColumnOrName) -> Column:
    return when(is_valid_timestamp(ms), as_column(ms))
