"""Hourly play forecast, for validating the row counts of hourly loads."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, lit, median, pmod

from tunemart.functions.clock import DAY_MS, HOUR_MS, to_epoch_ms, utc_time
from tunemart.functions.numbers import sum_if
from tunemart.learning.scorecard import write_scorecard
from tunemart.operators.records import distinct_plays, filter_valid_timestamps
from tunemart.storage.scratch import materialize
from tunemart.storage.table import overwrite_table

LEVEL_WEEKS = 4

_HOURS_PER_WEEK = 7 * 24
# Cap training counts at this multiple of the median for their hour of day, plus a margin for low-traffic hours.
_BURST_FACTOR = 3
_BURST_MARGIN = 20


def forecast_hourly_plays(
    log: DataFrame,
    cut: datetime,
    model_dir: str,
    days: int = 14,
    half_life_weeks: float = 8.0,
) -> DataFrame:
    """Return hourly ``forecast_plays`` and ``actual_plays`` for ``days`` days after the cutoff ``cut``.

    The forecast is the level of the last four weeks multiplied by hour-of-day and day-of-week seasonal
    factors. The factors are fitted on all earlier plays, with weights that halve every
    ``half_life_weeks``. Spikes are capped so that one runaway client does not inflate the forecast
    for weeks. The forecast is evaluated against a constant-mean baseline.
    """
    cutoff_ms = to_epoch_ms(cut)
    hour = col("hour")
    plays = col("actual_plays")
    hourly_counts = materialize(
        distinct_plays(
            filter_valid_timestamps(log).filter(col("ts") < cutoff_ms + days * DAY_MS),
            "ts",
        )
        .groupBy(floor((col("ts") - cutoff_ms) / HOUR_MS).alias("hour"))
        .agg(count("*").alias("actual_plays"))
    )
    weekly_profile, baseline = _fit_weekly_profile(
        hourly_counts.filter(hour < 0), decay=0.5 ** (1 / half_life_weeks)
    )
    horizon = (
        log.sparkSession.range(24 * days, numPartitions=1)
        .toDF("hour")
        .join(hourly_counts, "hour", "left")
        .fillna(0)
    )
    expected = lit(weekly_profile)[(hour % _HOURS_PER_WEEK).cast("int")].alias(
        "forecast_plays"
    )
    predictions = horizon.select(
        utc_time(cutoff_ms + hour * HOUR_MS).alias("hour_start"), plays, expected
    )

    forecast = overwrite_table(predictions, f"{model_dir}/forecast")
    metrics = forecast.agg(
        avg(F.abs(col("forecast_plays") - plays)).alias("mean_absolute_error"),
        avg(F.abs(baseline - plays)).alias("flat_mean_absolute_error"),
    )
    write_scorecard(log.sparkSession, model_dir, metrics.first().asDict())
    return forecast


def _fit_weekly_profile(
    hourly_counts: DataFrame, decay: float
) -> tuple[list[float], float]:
    """Return the expected plays for each hour of a week starting at the cutoff, and the unweighted recent mean.

    ``hourly_counts`` holds only hours with plays, as negative offsets from the cutoff. Empty hours since
    the first day need no rows, because only their total weight is required.
    """
    hour, plays = col("hour"), col("actual_plays")
    weeks_ago = floor((-1 - hour) / _HOURS_PER_WEEK)
    spike_cap = (
        _BURST_FACTOR * median(plays).over(Window.partitionBy(pmod(hour, 24)))
        + _BURST_MARGIN
    )
    # Use decimals so the sum does not depend on row order.
    weighted = (col("damped") * F.pow(lit(decay), weeks_ago)).cast("decimal(28, 15)")
    slot_stats = (
        hourly_counts.withColumn("damped", least(plays, spike_cap))
        .groupBy(pmod(hour, _HOURS_PER_WEEK).alias("slot"))
        .agg(
            F.sum(weighted).cast("double").alias("weighted"),
            sum_if(weeks_ago < LEVEL_WEEKS, "damped").alias("recent_damped"),
            sum_if(weeks_ago < LEVEL_WEEKS, plays).alias("recent"),
            F.min(hour).alias("first_hour"),
        )
        .collect()
    )
    if not any(row.recent for row in slot_stats):
        return [0.0] * _HOURS_PER_WEEK, 0.0

    history_hours = -24 * (min(row.first_hour for row in slot_stats) // 24)
    weights = (
        1 - decay ** ((history_hours + np.arange(_HOURS_PER_WEEK)) // _HOURS_PER_WEEK)
    ).reshape(7, 24) / (1 - decay)
    sums = np.bincount(
        [row.slot for row in slot_stats],
        [row.weighted for row in slot_stats],
        _HOURS_PER_WEEK,
    ).reshape(7, 24)
    expected = sum(row.recent_damped for row in slot_stats) / min(
        history_hours, LEVEL_WEEKS * _HOURS_PER_WEEK
    )
    for axis in (0, 1):
        uniform_sums = weights.sum(axis, keepdims=True) * sums.sum() / weights.sum()
        factors = np.divide(
            sums.sum(axis, keepdims=True),
            uniform_sums,
            out=np.ones_like(uniform_sums),
            where=uniform_sums > 0,
        )
        expected = expected * factors
    return expected.ravel().tolist(), sum(row.recent for row in slot_stats) / (
        LEVEL_WEEKS * _HOURS_PER_WEEK
    )
