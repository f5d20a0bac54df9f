"""Incremental fact table updates: upserts, monthly partition overwrites and backfills."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    struct,
    when,
)

from tunemart.functions.clock import (
    to_partition_date,
    seconds_between,
    time_literal,
    year_and_month,
)
from tunemart.functions.keys import FINGERPRINT, fingerprint, play_id
from tunemart.operators.ordered import top_n_per_group
from tunemart.operators.records import (
    fingerprinted_plays,
    get_first_deliveries,
    filter_not_null,
)
from tunemart.operators.song_match import (
    SONG_JOIN_KEY,
    match_plays,
    song_id_per_key,
    aggregate_per_key,
    with_song_id,
)
from tunemart.plans.star import build_keyed_plays
from tunemart.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LOG_FIELDS,
    LOG_RECORD,
    TEXT,
    TIME,
    columns,
)
from tunemart.storage import files
from tunemart.storage.parquet import empty_frame, rebalance_for_write
from tunemart.storage.scratch import materialize, release
from tunemart.storage.table import Partitions, Table


class MergedFact:
    """A fact table with one row per ``playid``, into which each run upserts only newly delivered plays.

    The key includes the start time, so it always maps to the same day partition. A run appends new keys and
    rewrites a partition only if an existing row changes. The data and high-water mark are committed atomically.
    """

    SCHEMA = columns(
        playid=TEXT,
        start_time=TIME,
        user_id=BIGINT,
        session_id=BIGINT,
        level=TEXT,
        song_id=TEXT,
        day=DATE,
    )
    # The two key columns are much smaller than their hash, so ``playid`` is only added at write time.
    _KEY = ("session_id", "start_time")
    _VALUES = ("user_id", "level", "song_id")
    _REJECT_FIELDS = ("start_time", "user_id", "session_id", "reason", "raw_text")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, self.SCHEMA, ("day",)).create_if_missing()

    def read(self) -> DataFrame:
        """Read the fact table without its partition column."""
        return self.table.read().drop("day")

    def loaded_until(self) -> datetime | None:
        """Return the high-water mark: the arrival time up to which deliveries have been merged."""
        high_water_mark = self.table.progress()
        return datetime.fromisoformat(high_water_mark) if high_water_mark else None

    def merge(
        self,
        events: DataFrame,
        songs: DataFrame,
        until: datetime | None = None,
        cuts: Sequence[datetime] = (),
    ) -> None:
        """Upsert the plays that arrived since the last run, up to ``until`` (by default the latest arrival).

        For each key the latest-arriving row is kept, so an incoming row always replaces an existing
        one. Plays without a valid key or user are deduplicated and stored as the table's rejects.
        The previous run's last delivery is reprocessed because it may have been incomplete. The merge
        is idempotent.

        ``cuts`` are arrival times that split a backlog into batches. Each batch is committed separately,
        but the catalog is aggregated and the events are scanned for rejects only once.
        """
        since = self.loaded_until()
        until = (
            until
            or _filter_by_arrival_time(events, since)
            .agg(F.max("arrived_at"))
            .first()[0]
        )
        if until is None or (since and since > until):
            return
        incoming = _filter_by_arrival_time(events, since, until)
        plays = build_keyed_plays(incoming).withColumnsRenamed(
            {"userid": "user_id", "sessionid": "session_id"}
        )
        valid = plays.filter(isnull("reason"))
        rejected = materialize(
            filter_not_null(plays, "reason").select(*self._REJECT_FIELDS, "arrived_at")
        )
        catalog = materialize(song_id_per_key(songs))
        for end in sorted(
            {
                until,
                *(
                    cutoff
                    for cutoff in cuts
                    if (since or datetime.min) < cutoff < until
                ),
            }
        ):
            self._run(
                _filter_by_arrival_time(valid, since, end),
                _filter_by_arrival_time(rejected, since, end),
                catalog,
                end,
            )
            since = end
        release(rejected, catalog)

    def _run(
        self, valid: DataFrame, rejected: DataFrame, catalog: DataFrame, until: datetime
    ) -> None:
        """Upsert and commit one batch. Only plays in existing day partitions are compared with the table."""
        latest = materialize(self._winners(valid, catalog))
        in_existing_partition = _day_predicate(self.table.partitions())
        candidates = materialize(latest.filter(in_existing_partition))
        target = self.table.read(self.table.partitions_of(candidates))
        changed = struct(*self._VALUES) != col("offer")
        source = candidates.select(*self._KEY, struct(*self._VALUES).alias("offer"))
        matched = materialize(
            target.join(source, list(self._KEY)).select(
                *self._KEY, "day", changed.alias("differs")
            )
        )

        changed_days = self.table.partitions_of(matched.filter("differs"))
        candidates_to_write = candidates.join(
            matched.filter(~_day_predicate(changed_days)), list(self._KEY), "left_anti"
        )
        upserts = latest.filter(~in_existing_partition).unionByName(candidates_to_write)
        unchanged = (
            self.table.read(changed_days)
            .drop("playid")
            .join(matched, list(self._KEY), "left_anti")
        )
        new_rejects = (
            rejected.drop("arrived_at")
            .distinct()
            .join(self.table.rejected(), "raw_text", "left_anti")
        )
        keyed = unchanged.unionByName(upserts).withColumn("playid", play_id(*self._KEY))
        merged = keyed.unionByName(new_rejects, allowMissingColumns=True)
        self.table.replace_partitions(merged, changed_days, progress=until.isoformat())
        release(latest, candidates, matched)

    def _winners(self, plays: DataFrame, songs: DataFrame) -> DataFrame:
        """Return the latest play per key. Song IDs are joined last to avoid shuffling them along with titles."""
        order_by = map(
            desc, ("arrived_at", "ts", "user_id", "level", "song", "artist", "length")
        )
        latest = top_n_per_group(plays, list(self._KEY), list(order_by), 1, "place")
        matched = with_song_id(latest, songs, sampled_from=plays)
        return matched.select(
            *self._KEY, *self._VALUES, to_partition_date("ts").alias("day")
        )


class MonthlyPlays:
    """Deduplicated plays in plain Parquet, partitioned by year and month. Loads rewrite only months with new plays.

    Any tool can read this layout, but overwrites are not atomic: Spark replaces a partition in two
    steps. After a crash between them, reload that month's earlier deliveries as well.
    """

    SCHEMA = columns(*LOG_RECORD, arrived_at=TIME, year=INT, month=INT)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Read the stored plays, each with the arrival time of its first delivery."""
        if not files.exists(self.spark, self.path):
            return empty_frame(self.spark, self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def load(self, events: DataFrame) -> list[int]:
        """Load a batch of events and return the rewritten months as YYYYMM integers, e.g. 201811.

        Duplicates of stored plays are ignored, so the load is idempotent.
        """
        plays = fingerprinted_plays(events, "ts").select("*", *year_and_month("ts"))
        incoming = get_first_deliveries(plays, *LOG_FIELDS, "year", "month")
        if files.exists(self.spark, self.path):
            return self._add(incoming)
        if not filter_not_null(plays, "year").isEmpty():
            self._replace_months(incoming)
        return self._stored_months()

    @staticmethod
    def month_number() -> Column:
        """Return a row's year and month as a YYYYMM integer, the format that ``load`` returns."""
        return col("year") * 100 + col("month")

    def _add(self, plays: DataFrame) -> list[int]:
        """Insert deduplicated plays, rewriting only months where some incoming plays are not yet stored."""
        incoming = materialize(plays.select("*", *fingerprint(LOG_FIELDS)))
        incoming_counts = self._count_by_month(incoming)
        existing_keys = self._stored_in(list(incoming_counts)).select(
            *fingerprint(LOG_FIELDS)
        )
        incoming_keys = incoming.select(*FINGERPRINT, "year", "month")
        duplicates = materialize(
            incoming_keys.join(existing_keys, list(FINGERPRINT), "left_semi")
        )
        changed_months = sorted(incoming_counts - self._count_by_month(duplicates))
        if changed_months:
            new_plays = incoming.join(duplicates, list(FINGERPRINT), "left_anti").drop(
                *FINGERPRINT
            )
            self._replace_months(self._stored_in(changed_months).unionByName(new_plays))
        release(incoming, duplicates)
        return changed_months

    def _replace_months(self, plays: DataFrame) -> None:
        (
            rebalance_for_write(plays, ("year", "month"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(self.path)
        )

    def _count_by_month(self, plays: DataFrame) -> Counter[int]:
        return Counter(
            dict(
                filter_not_null(plays, "year")
                .groupBy(self.month_number())
                .count()
                .collect()
            )
        )

    def _stored_months(self) -> list[int]:
        folders = files.list_matching_paths(
            self.spark, self.path, "year=*/month=[0-9]*"
        )
        partition_values = (
            folder.removeprefix("year=").split("/month=") for folder in folders
        )
        return sorted(int(year) * 100 + int(month) for year, month in partition_values)

    def _stored_in(self, months: list[int]) -> DataFrame:
        return self.read().filter(self.month_number().isin(months))


class BackfilledFact:
    """A fact table with one row per play, where missing song IDs are backfilled from late-arriving song records.

    Unmatched rows are stored in their own partition, so a backfill neither reads nor rewrites
    matched rows. ``repaired_at`` is the arrival time of the song record used by the backfill.
    """

    SCHEMA = columns(
        ts=BIGINT,
        userid=BIGINT,
        sessionid=BIGINT,
        artist=TEXT,
        song=TEXT,
        length=DOUBLE,
        arrived_at=TIME,
        song_id=TEXT,
        repaired_at=TIME,
        waiting=BOOLEAN,
    )
    _WAITING = ((True,),)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, self.SCHEMA, ("waiting",)).create_if_missing()

    def load(self, events: DataFrame, songs: DataFrame) -> None:
        """Overwrite the table with deduplicated plays, each with the song ID known as of its arrival time."""
        matched = self._with_first_record(fingerprinted_plays(events), songs)
        plays = get_first_deliveries(
            matched,
            "ts",
            "userid",
            "sessionid",
            *SONG_JOIN_KEY,
            "first_song_id",
            "known_since"
        )
        song_id = when(col("known_since") <= col("arrived_at"), col("first_song_id"))
        self.table.replace(
            plays.withColumns(
                {
                    "song_id": song_id,
                    "repaired_at": lit(None),
                    "waiting": song_id.isNull(),
                }
            )
        )

    def backfill(self, songs: DataFrame) -> None:
        """Backfill each unmatched row from its earliest-arriving matching song. Rows with no match stay pending."""
        backfilled = self._with_first_record(
            self.table.read(self._WAITING), songs
        ).withColumns(
            {
                "song_id": col("first_song_id"),
                "repaired_at": col("known_since"),
                "waiting": isnull("known_since"),
            }
        )
        self.table.replace_partitions(backfilled, self._WAITING)

    def repairs(self) -> DataFrame:
        """Return the backfilled play count, distinct listener count and maximum delay for each late-arriving song."""
        return (
            filter_not_null(self.table.read(), "repaired_at")
            .groupBy("song_id")
            .agg(
                count("*").alias("repaired_plays"),
                count_distinct("userid").alias("listeners"),
                F.max(seconds_between("arrived_at", "repaired_at"))
                .cast(BIGINT)
                .alias("longest_wait_seconds"),
            )
        )

    @staticmethod
    def _with_first_record(plays: DataFrame, songs: DataFrame) -> DataFrame:
        earliest = F.min(struct("arrived_at", "song_id"))
        aggregates = (
            earliest["song_id"].alias("first_song_id"),
            earliest["arrived_at"].alias("known_since"),
        )
        return match_plays(
            plays, aggregate_per_key(filter_not_null(songs, "song_id"), *aggregates)
        )


def _filter_by_arrival_time(
    df: DataFrame, since: datetime | None, until: datetime | None = None
) -> DataFrame:
    filtered = df.filter(col("arrived_at") >= time_literal(since)) if since else df
    return (
        filtered.filter(col("arrived_at") <= time_literal(until)) if until else filtered
    )


def _day_predicate(days: Partitions) -> Column:
    return col("day").isin([day for (day,) in days])
