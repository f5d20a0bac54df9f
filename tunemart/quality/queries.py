"""Entry points for running data quality checks and audits on a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunemart.functions.clock import time_literal
from tunemart.operators.joins import union_with_label
from tunemart.operators.records import count_deliveries
from tunemart.quality import constraints, delivery
from tunemart.quality.gate import DailyQualityGate
from tunemart.quality.profile import profile_columns
from tunemart.quality.reconcile import reconcile_facts
from tunemart.quality.rules import evaluate_rules
from tunemart.sources.deliveries import read_log, read_songs, read_table
from tunemart.storage.scratch import create_scratch_folder


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule in ``check_rules``. Pass the report to ``rules.enforce`` to fail the run on a violation."""
    tables = constraints.build_tables_for_checks(
        read_log(spark, data_dir), read_songs(spark, data_dir)
    )
    return evaluate_rules(read_table(spark, data_dir, "check_rules"), tables)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality, skew and width of every field in the typed log and song records."""
    tables = {
        name: read_table(spark, data_dir, name).drop("arrived_at")
        for name in ("log_records", "song_records")
    }
    return union_with_label(
        {name: profile_columns(df) for name, df in tables.items()}, "table_name"
    )


def not_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would violate each of the warehouse's seven NOT NULL constraints."""
    return constraints.count_not_null_violations(
        read_log(spark, data_dir), read_songs(spark, data_dir)
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that would violate the primary keys of songplays, songs and users."""
    return constraints.find_duplicate_keys(
        read_log(spark, data_dir), read_songs(spark, data_dir)
    )


def ambiguous_song_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys shared by multiple staged songs, and count the extra fact rows each produces."""
    return constraints.find_ambiguous_keys(
        read_log(spark, data_dir), read_songs(spark, data_dir)
    )


def referential_check(
    spark: SparkSession, data_dir: str, loaded_at: datetime = datetime(2018, 10, 1)
) -> DataFrame:
    """Find foreign keys in a newly built fact that are missing from dimensions last loaded at ``loaded_at``."""
    songs = read_songs(spark, data_dir)
    known_users = read_table(spark, data_dir, "stored_users")
    known_songs = songs.filter(col("arrived_at") < time_literal(loaded_at))
    return constraints.find_orphan_keys(
        read_log(spark, data_dir), songs, known_users, known_songs
    )


def lake_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake and warehouse fact tables by day."""
    return reconcile_facts(read_log(spark, data_dir), read_songs(spark, data_dir))


def daily_quality_gate(
    spark: SparkSession, data_dir: str, allowed_share: float = 0.01
) -> DataFrame:
    """Publish or hold each daily batch of plays based on its null user rate, and return a per-day audit."""
    return DailyQualityGate(
        spark, create_scratch_folder(spark, "gate"), allowed_share
    ).run(read_log(spark, data_dir))


def dedupe_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the activity log, adding each record's delivery count and arrival times."""
    return count_deliveries(read_log(spark, data_dir))


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each session's item numbers, which indicate lost log records."""
    return delivery.find_item_gaps(read_log(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per event date, to help decide when a day can be treated as complete."""
    return delivery.compute_arrival_delays(read_log(spark, data_dir))
