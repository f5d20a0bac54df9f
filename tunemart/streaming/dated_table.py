"""Tables partitioned by event date for use in streaming jobs."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, month, struct, trunc, year
from pyspark.sql.types import StructType

from tunemart.functions.clock import to_partition_date
from tunemart.functions.keys import FINGERPRINT, FINGERPRINT_COLUMNS, fingerprint
from tunemart.operators.records import filter_not_null, invalid_timestamp_reject_columns
from tunemart.schemas import DATE, INT, LOG_FIELDS, LOG_RECORD, columns
from tunemart.storage.scratch import materialize, release
from tunemart.storage.table import REJECT_COLUMNS, Table

Days = Collection[date]


@dataclass(frozen=True)
class Period:
    """A partition granularity that maps a date column, or a single date, to partition values."""

    fields: StructType
    of_dates: Callable[[Column], tuple[Column, ...]]
    of_day: Callable[[date], tuple]


DAY = Period(columns(day=DATE), lambda date_col: (date_col,), lambda day: (day,))
WEEK = Period(
    columns(week=DATE),
    lambda date_col: (trunc(date_col, "week"),),
    lambda day: (day - timedelta(day.weekday()),),
)
MONTH = Period(
    columns(year=INT, month=INT),
    lambda date_col: (year(date_col), month(date_col)),
    lambda day: (day.year, day.month),
)


class DatePartitionedTable:
    """A table partitioned on ``event_date`` (from ``to_partition_date``) so that batches can prune partitions."""

    def __init__(
        self, spark: SparkSession, path: str, fields: StructType, period: Period = WEEK
    ) -> None:
        schema = columns(*columns(*fields, event_date=DATE), *period.fields)
        self.table = Table(
            spark, path, schema, tuple(period.fields.names)
        ).create_if_missing()
        self._fields = fields
        self._period = period

    def read(self) -> DataFrame:
        """Return all rows, without the date and partition columns."""
        return self.table.read().select(*self._fields.names)

    def on_days(self, days: Days) -> DataFrame:
        """Return the rows for the given event dates."""
        return self.table.read(self._partitions(days)).filter(_event_date_filter(days))

    def days_from(self, start_date: date) -> set[date]:
        """Return the distinct stored event dates on or after ``start_date``."""
        start = expr(f"DATE '{start_date}'")
        partition_filter = array(*self._period.fields.names) >= array(
            *self._period.of_dates(start)
        )
        return collect_event_dates(
            self.table.read().filter(partition_filter & (col("event_date") >= start))
        )

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append rows without changing existing ones."""
        self.table.compact()
        self.table.append(self._stored_form(df), load_id)

    def replace_days(self, df: DataFrame, days: Days, load_id: str) -> None:
        """Overwrite the given event dates with the rows of ``df`` that fall on those dates."""
        partitions = self._partitions(days)
        retained_df = self.table.read(partitions).filter(~_event_date_filter(days))
        replacement_df = self._stored_form(df.filter(_event_date_filter(days)))
        self.table.replace_partitions(
            replacement_df.unionByName(retained_df), partitions, load_id
        )

    def revise(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        compare_cols: Sequence[str],
        load_id: str,
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, rewriting only partitions with deletes or updates."""
        if not self.table.load_count():
            self.append(new_df, load_id)
        elif not self.table.has_load(load_id):
            new_df = materialize(self._stored_form(new_df))
            stale_df = materialize(_anti_join(old_df, new_df, compare_cols))
            partitions = self.table.partitions_of(stale_df)
            merged_df = _anti_join(
                self.table.read(partitions), stale_df, compare_cols
            ).union(_anti_join(new_df, old_df, compare_cols))
            self.table.replace_partitions(merged_df, partitions, load_id)
            release(new_df, stale_df)

    def _stored_form(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        partition_cols = zip(
            self._period.fields.names,
            self._period.of_dates(col("event_date")),
            strict=True,
        )
        return df.withColumns(dict(partition_cols)).select(
            *self.table.schema.names, *extra_cols
        )

    def _partitions(self, days: Days) -> set[tuple]:
        return {self._period.of_day(day) for day in days}


class DeduplicatedLog(DatePartitionedTable):
    """Stores each log record once. Duplicates share an event date, so they are detected however late they arrive."""

    def __init__(
        self, spark: SparkSession, path: str, fields: StructType, period: Period = WEEK
    ) -> None:
        super().__init__(spark, path, columns(*fields, *FINGERPRINT_COLUMNS), period)

    def add(self, records_df: DataFrame, load_id: str) -> set[date]:
        """Deduplicate the output of ``prepare_log_records``, append the new records and return their event dates."""
        incoming_df = self._stored_form(records_df, *REJECT_COLUMNS.names).distinct()
        if not self.table.load_count():
            self.table.append(incoming_df, load_id)
        elif not self.table.has_load(load_id):
            self.table.compact()
            try:
                existing_df = self.on_days(
                    collect_event_dates(incoming_df.persist())
                ).select(*FINGERPRINT)
                # An anti join always shuffles a large right side. Semi join first so a small batch only needs a scan.
                duplicates_df = existing_df.join(
                    incoming_df, list(FINGERPRINT), "left_semi"
                )
                self.table.append(
                    incoming_df.join(duplicates_df, list(FINGERPRINT), "left_anti"),
                    load_id,
                )
            finally:
                incoming_df.unpersist()
        return collect_event_dates(self.added_by(load_id))

    def added_by(self, load_id: str) -> DataFrame:
        """Return the records inserted by the given load."""
        return self.table.read_load(load_id)


def log_schema(*names: str) -> StructType:
    """Return a schema containing the named log record fields."""
    return columns(*(LOG_RECORD[name] for name in names))


def prepare_log_records(log_df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols`` from records with a non-null ``ts``, adding the event date and fingerprint.

    Records with an out-of-range ``ts`` get a ``reason``, so ``DeduplicatedLog`` stores them as rejects.
    """
    event_date = to_partition_date("ts").alias("event_date")
    return filter_not_null(log_df, "ts").select(
        *cols, event_date, *fingerprint(LOG_FIELDS), *invalid_timestamp_reject_columns()
    )


def collect_event_dates(df: DataFrame) -> set[date]:
    """Collect the distinct event dates to the driver."""
    return {row.event_date for row in df.select("event_date").distinct().collect()}


def with_adjacent_days(days: Days, by: int) -> set[date]:
    """Return ``days`` plus the day after each (``by=1``) or before each (``by=-1``)."""
    return {*days, *(day + timedelta(by) for day in days)}


def _anti_join(
    left_df: DataFrame, right_df: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    join_key = struct(*compare_cols).alias("_identity")
    return (
        left_df.select("*", join_key)
        .join(right_df.select(join_key), "_identity", "left_anti")
        .drop("_identity")
    )


def _event_date_filter(days: Days) -> Column:
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"event_date IN ({literals})") if days else lit(False)
