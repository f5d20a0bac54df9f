"""Entry points that run a streaming job over all available data in a folder. Each run uses a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.sources.deliveries import read_songs, stream_table
from tunemart.sources.feeds import LOGS
from tunemart.sources.raw_files import stream_texts
from tunemart.storage.scratch import create_scratch_folder
from tunemart.streaming.loading import StreamingSongplays, StreamingUsers, LogIngest
from tunemart.streaming.monitor import DeliveryMonitor
from tunemart.streaming.spells import ListeningSessions
from tunemart.streaming.upgrades import PlaysAfterUpgrade
from tunemart.streaming.windows import HourlyPlays, TrendingSongs


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each raw log line exactly once and return per-file statistics."""
    return LogIngest(spark, create_scratch_folder(spark, "ingest")).catch_up(
        stream_texts(spark, data_dir, LOGS)
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the log stream, deduplicating plays and looking up their song ids."""
    job = StreamingSongplays(
        spark, create_scratch_folder(spark, "songplays"), read_songs(spark, data_dir)
    )
    return job.catch_up(_read_log_stream(spark, data_dir))


def stream_users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current user dimension from the log stream."""
    return StreamingUsers(spark, create_scratch_folder(spark, "users")).catch_up(
        _read_log_stream(spark, data_dir)
    )


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by event-time hour and level, with an allowed lateness of one day."""
    return HourlyPlays(spark, create_scratch_folder(spark, "hours")).catch_up(
        _read_log_stream(spark, data_dir)
    )


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs in each sliding 24-hour window."""
    return TrendingSongs(spark, create_scratch_folder(spark, "trending")).catch_up(
        _read_log_stream(spark, data_dir)
    )


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays using a 30-minute inactivity gap."""
    return ListeningSessions(spark, create_scratch_folder(spark, "spells")).catch_up(
        _read_log_stream(spark, data_dir)
    )


def stream_plays_after_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each new subscriber's plays in the first hour after upgrading."""
    return PlaysAfterUpgrade(spark, create_scratch_folder(spark, "upgrades")).catch_up(
        _read_log_stream(spark, data_dir)
    )


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total rows, unloadable plays and late rows in each hourly delivery."""
    return DeliveryMonitor(spark, create_scratch_folder(spark, "monitor")).catch_up(
        _read_log_stream(spark, data_dir)
    )


def _read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "log_records")
