"""Completeness and timeliness checks for the activity log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    try_subtract,
)

from tunemart.functions.clock import DAY_MS, MINUTE_MS, epoch_ms, utc_date
from tunemart.functions.numbers import floor_to
from tunemart.operators.ordered import with_next
from tunemart.operators.quantiles import exact_percentiles
from tunemart.operators.records import (
    get_first_deliveries,
    filter_not_null,
    filter_valid_timestamps,
)
from tunemart.storage.scratch import materialize

_ITEMS_PER_BUCKET = 65_536


def find_item_gaps(log: DataFrame) -> DataFrame:
    """Find ranges of missing item numbers between 0 and each session's maximum, which indicate lost records."""
    valid_records = filter_not_null(log, "sessionid").filter(col("iteminsession") >= 0)
    # Add a sentinel item -1 to every session so that a leading gap needs no special handling.
    items = valid_records.select(
        "sessionid", explode(array(lit(-1), "iteminsession")).alias("item")
    ).distinct()
    bucket = floor_to(greatest("item", lit(0)), _ITEMS_PER_BUCKET)
    gap_size = col("next.item").cast("bigint") - col("item") - 1
    return (
        with_next(items, ["sessionid"], ["item"], bucket, ["item"])
        .filter(gap_size > 0)
        .select(
            col("sessionid").alias("session_id"),
            (col("item") + 1).alias("first_missing"),
            (col("next.item") - 1).alias("last_missing"),
            gap_size.alias("missing_items"),
        )
    )


def compute_arrival_delays(log: DataFrame) -> DataFrame:
    """Compute first-arrival delay statistics per event date, including the exact median and 99th percentile."""
    records = get_first_deliveries(filter_valid_timestamps(log), "ts")
    delay_ms = try_subtract(epoch_ms("arrived_at"), "ts")
    delays = materialize(
        records.select(utc_date("ts").alias("event_date"), delay_ms.alias("delay"))
    )
    counts = delays.groupBy("event_date").agg(
        count("*").alias("records"),
        count_if(col("delay") < 0).alias("early_records"),
        count_if(col("delay") > DAY_MS).alias("late_records"),
    )
    percentiles = {"median_delay_ms": 50, "p99_delay_ms": 99, "max_delay_ms": 100}
    return counts.join(
        exact_percentiles(delays, "event_date", "delay", percentiles, MINUTE_MS),
        "event_date",
    )
