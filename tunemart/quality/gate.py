"""Write-audit-publish: each daily batch of plays is published only after it passes a quality check."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnull,
    struct,
    when,
)

from tunemart.functions.keys import FINGERPRINT, fingerprint
from tunemart.operators.joins import union_with_label
from tunemart.operators.records import get_first_deliveries, filter_plays
from tunemart.schemas import DATE, LOG_FIELDS, LOG_RECORD, TIME, columns
from tunemart.storage.scratch import (
    materialize_with_metrics,
    release,
    materialize_and_release,
)
from tunemart.storage.table import Partitions, Table


class DailyQualityGate:
    """Routes each daily batch of plays, as a unit, to the ``published`` or the ``held`` (quarantine) table.

    A play's batch date is the date of its first delivery. A batch is held if the fraction of plays with a
    null user exceeds ``allowed_share``. Input may be incremental or cumulative: plays are deduplicated
    against the stored tables, and only partitions that receive new plays are re-audited and rewritten.
    """

    SCHEMA = columns(*LOG_RECORD, arrived_at=TIME, batch_date=DATE)

    def __init__(
        self, spark: SparkSession, root: str, allowed_share: float = 0.01
    ) -> None:
        if not 0 <= allowed_share <= 1:
            raise ValueError(
                f"the allowed share must lie between 0 and 1, not {allowed_share}"
            )
        self.published = Table(
            spark, f"{root}/published", self.SCHEMA, ("batch_date",)
        ).create_if_missing()
        self.held = Table(
            spark, f"{root}/held", self.SCHEMA, ("batch_date",)
        ).create_if_missing()
        self._allowed_share = Decimal(str(allowed_share))

    def run(self, log: DataFrame) -> DataFrame:
        """Ingest the plays in ``log`` and return an audit of their batch dates, computed from the stored tables."""
        plays = get_first_deliveries(filter_plays(log), *LOG_FIELDS).withColumn(
            "batch_date", col("arrived_at").cast("date")
        )
        incoming_plays, metrics = materialize_with_metrics(
            plays,
            first=F.min("ts"),
            last=F.max("ts"),
            days=collect_set(struct("batch_date")),
        )
        incoming_partitions = set(map(tuple, metrics["days"]))
        new_plays = materialize_and_release(
            incoming_plays,
            self._not_yet_stored(incoming_plays, metrics["first"], metrics["last"]),
        )
        changed_partitions = (
            incoming_partitions
            if new_plays is incoming_plays
            else self.held.partitions_of(new_plays)
        )

        # An interrupted run can leave a partition in both tables, but never drops it from both.
        interrupted_partitions = (
            incoming_partitions & self.published.partitions() & self.held.partitions()
        )
        if partitions := {*changed_partitions, *interrupted_partitions}:
            self._file(
                self._stored(partitions).drop("side").distinct().unionByName(new_plays),
                partitions,
            )
        release(new_plays)
        row_counts = (
            count_if(col("side") == side).alias(f"{side}_rows")
            for side in ("published", "held")
        )
        return (
            self._stored(incoming_partitions)
            .groupBy("batch_date")
            .agg(*self._audit(), *row_counts)
        )

    def _not_yet_stored(
        self, plays: DataFrame, min_ts: int | None, max_ts: int | None
    ) -> DataFrame:
        if not (self.published.partitions() or self.held.partitions()):
            return plays
        stored_in_range = self._stored().filter(
            col("ts").between(min_ts, max_ts) | isnull("ts")
        )
        fingerprinted = plays.select("*", *fingerprint(LOG_FIELDS))
        duplicates = stored_in_range.select(*fingerprint(LOG_FIELDS)).join(
            fingerprinted, list(FINGERPRINT), "left_semi"
        )
        return fingerprinted.join(duplicates, list(FINGERPRINT), "left_anti").select(
            plays.columns
        )

    def _file(self, batches: DataFrame, partitions: set[tuple]) -> None:
        audit = batches.groupBy("batch_date").agg(*self._audit())
        failed_partitions = self.held.partitions_of(
            audit.filter(col("status") == "held")
        )
        promoted_partitions = self.held.partitions() & partitions.difference(
            failed_partitions
        )
        is_held = col("batch_date").isin(
            [batch_date for (batch_date,) in failed_partitions]
        )
        self.held.replace_partitions(batches.filter(is_held), failed_partitions)
        self.published.replace_partitions(batches.filter(~is_held), partitions)
        if promoted_partitions:
            self.held.replace_partitions(batches.limit(0), promoted_partitions)

    def _stored(self, partitions: Partitions | None = None) -> DataFrame:
        return union_with_label(
            {
                "published": self.published.read(partitions),
                "held": self.held.read(partitions),
            },
            "side",
        )

    def _audit(self) -> list[Column]:
        play_count = count("*")
        null_user_count = count_if(isnull("userid"))
        status = when(
            null_user_count > play_count * self._allowed_share, "held"
        ).otherwise("published")
        return [
            play_count.alias("plays"),
            null_user_count.alias("null_users"),
            status.alias("status"),
        ]
