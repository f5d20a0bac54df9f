"""Entry points for running the load jobs on a data directory.

Each job writes to a new scratch folder and returns its output. Jobs that start from staging tables
read the typed deliveries in their place.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, trunc

from tunemart.functions.clock import MAX_TIMESTAMP_MS, time_literal, utc_date
from tunemart.operators.joins import union_with_label
from tunemart.operators.ordered import write_sorted
from tunemart.operators.records import (
    distinct_plays,
    distinct_songs,
    is_play,
    filter_plays,
)
from tunemart.plans import lake, star
from tunemart.plans.backfill import (
    MONTH_FOLDER_TEMPLATE,
    Backfill,
    list_months_with_logs,
)
from tunemart.plans.fact_updates import BackfilledFact, MergedFact, MonthlyPlays
from tunemart.plans.retention import count_retention_stats, purge_users
from tunemart.plans.staging import (
    quarantine,
    replay_rejects,
    stage_by_json_paths,
    stage_valid_files,
)
from tunemart.plans.user_updates import CurrentUsers, build_level_history
from tunemart.plans.warehouse import RetryPolicy, Warehouse, run_warehouse_job
from tunemart.schemas import BIGINT, BOOLEAN, LOG_FIELDS, SONG_FIELDS, TEXT, columns
from tunemart.sources.deliveries import read_log, read_songs, read_table
from tunemart.sources.feeds import LOGS, SONGS
from tunemart.sources.raw_files import render_key_template, read_texts
from tunemart.storage.parquet import literal_frame
from tunemart.storage.scratch import materialize, create_scratch_folder
from tunemart.storage.table import Table, overwrite_table

SONGPLAYS_SELECT = f"""
WITH plays AS (
    SELECT *, timestampadd(SECOND, ts DIV 1000, TIMESTAMP_NTZ '1970-01-01 00:00:00') AS start_time
    FROM staging_events
    WHERE page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL
        AND ts BETWEEN -{MAX_TIMESTAMP_MS} AND {MAX_TIMESTAMP_MS}
)
SELECT md5(sessionid || start_time), start_time, userid, level, song_id, artist_id, sessionid, location, useragent
FROM plays LEFT JOIN staging_songs ON song = title AND artist = artist_name AND length = duration
"""
TIME_SELECT = """
SELECT start_time, hour(start_time), day(start_time), weekofyear(start_time), month(start_time), year(start_time),
    dayofweek(start_time) - 1
FROM songplays
"""
# Maps each column of the client trials table to its data type and its JSON path in a log line.
TRIAL_COLUMNS = {
    "ts": (BIGINT, "$.ts"),
    "sessionid": (BIGINT, "$['sessionId']"),
    "page": (TEXT, "$.page"),
    "artist": (TEXT, "$.artist"),
    "app_version": (TEXT, "$.appVersion"),
    "offline": (BOOLEAN, "$.offline"),
    "trial_page": (TEXT, "$.trial.page"),
    "trial_arm": (BIGINT, "$['trial']['arms'][1]"),
}


def lake_song_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake's songs and artists tables from the raw song files and return their union."""
    data_lake = lake.run_song_job(spark, data_dir, create_scratch_folder(spark, "lake"))
    return union_with_label(
        {name: data_lake.read(name) for name in ("songs", "artists")}, "table_name"
    )


def lake_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake's users, time and songplays tables from the raw files and return songplays."""
    return lake.run_log_job(spark, data_dir, create_scratch_folder(spark, "lake")).read(
        "songplays"
    )


def lake_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five lake tables and return their row and key counts."""
    return lake.run_lake_job(
        spark, data_dir, create_scratch_folder(spark, "lake")
    ).account()


def lake_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake's time table with one row per distinct play, partitioned by year and month."""
    data_lake = lake.Lake(spark, create_scratch_folder(spark, "lake"))
    data_lake.write(
        {"time": lake.time_rows(distinct_plays(read_log(spark, data_dir), "ts"))}
    )
    return data_lake.read("time")


def lake_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake's users table with the user attributes as of each distinct play."""
    data_lake = lake.Lake(spark, create_scratch_folder(spark, "lake"))
    data_lake.write(
        {
            "users": lake.build_user_rows(
                distinct_plays(read_log(spark, data_dir), *star.USER_FIELDS)
            )
        }
    )
    return data_lake.read("users")


def songs_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the songs globally sorted by year and artist, with row numbers in that order."""
    songs = distinct_songs(read_songs(spark, data_dir)).select(
        *lake.TABLES["songs"].schema.names
    )
    return write_sorted(
        songs,
        lake.SONG_ORDER,
        f"{create_scratch_folder(spark, 'export')}/songs",
        "row_position",
    )


def warehouse_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full warehouse load from the raw files and count each table's stored and rejected rows."""
    output_dir = create_scratch_folder(spark, "warehouse")
    return run_warehouse_job(
        spark, data_dir, output_dir, "first-load", retries=RetryPolicy(delay_seconds=1)
    ).account()


def warehouse_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table by month folder, rerun the first month, and count rows by run and play date."""
    backfill = Backfill(spark, create_scratch_folder(spark, "backfill"))
    months = list_months_with_logs(spark, data_dir)
    backfill.run(data_dir, MONTH_FOLDER_TEMPLATE, months)
    backfill.run(data_dir, MONTH_FOLDER_TEMPLATE, months[:1])
    date_cols = {
        "execution_date": col("run_time").cast("date"),
        "play_date": col("start_time").cast("date"),
    }
    return (
        backfill.read()
        .withColumns(date_cols)
        .groupBy(*date_cols)
        .agg(
            count("*").alias("fact_rows"),
            count("songid").alias("matched_rows"),
            count_distinct("userid").alias("listeners"),
        )
    )


def load_from_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load songplays from staging and time from songplays using SQL. Return time, with one row per fact row."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.stage_records("staging_events", read_log(spark, data_dir))
    warehouse.stage_records("staging_songs", read_songs(spark, data_dir))
    warehouse.load_select("songplays", SONGPLAYS_SELECT)
    warehouse.load_select("time", TIME_SELECT)
    return warehouse.read("time")


def stage_songs(
    spark: SparkSession, data_dir: str, prefix: str = SONGS.prefix
) -> DataFrame:
    """Load ``staging_songs`` from the raw song files under a prefix, matching JSON keys to columns by name."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.stage_songs(data_dir, prefix)
    return warehouse.read("staging_songs").select(*SONG_FIELDS)


def stage_events_for_run(
    spark: SparkSession,
    data_dir: str,
    key_template: str = "log_data/{year}/{month}/",
    run_time: datetime = datetime(2018, 11, 30, 23),
) -> DataFrame:
    """Stage only the prefix rendered for a scheduled run and count its records by file and event date."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.stage_events(data_dir, render_key_template(key_template, run_time))
    return (
        warehouse.read("staging_events")
        .groupBy("file_path", utc_date("ts").alias("event_date"))
        .agg(count("*").alias("records"), count_if(is_play()).alias("plays"))
    )


def stage_nested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw log lines, using JSON paths to extract values from nested objects and arrays."""
    target_schema = columns(
        **{name: data_type for name, (data_type, _) in TRIAL_COLUMNS.items()}
    )
    json_paths = [path for _, path in TRIAL_COLUMNS.values()]
    return stage_by_json_paths(
        create_scratch_folder(spark, "trials"),
        read_texts(spark, data_dir, LOGS),
        json_paths,
        target_schema,
    ).read()


def stage_strict_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the log files with no malformed lines and return a load report for every file."""
    table = _create_scratch_warehouse(spark).table("staging_events")
    return stage_valid_files(table, read_texts(spark, data_dir, LOGS), LOGS)


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of raw records rejected by staging, with their source location and reason."""
    return quarantine(spark, data_dir, create_scratch_folder(spark, "quarantine"))


def replay_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw log lines, repair and replay the rejected ones, and return the appended rows."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.stage_events(data_dir)
    return replay_rejects(warehouse.table("staging_events"), LOGS, "replay")


def load_songplays_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse fact table with hash-keyed plays, matching song durations in whole seconds."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load_fact(read_log(spark, data_dir), read_songs(spark, data_dir))
    return warehouse.read("songplays")


def load_users_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the user dimension and reload it with the users seen in plays."""
    warehouse = _create_warehouse_with_stored_users(spark, data_dir)
    warehouse.load_dimension(
        "users", star.user_rows(read_log(spark, data_dir)), mode="truncate"
    )
    return warehouse.read("users")


def load_songs_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the song dimension with the distinct staged songs."""
    return _refresh_dimension(
        spark,
        "songs",
        star.song_rows(star.cast_to_staging_types(read_songs(spark, data_dir))),
    )


def load_artists_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the artist dimension with the distinct staged artists."""
    return _refresh_dimension(
        spark,
        "artists",
        star.artist_rows(star.cast_to_staging_types(read_songs(spark, data_dir))),
    )


def load_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the time dimension with the calendar fields of the fact start times, cast to the table schema."""
    facts = star.build_keyed_plays(read_log(spark, data_dir)).filter(isnull("reason"))
    return _refresh_dimension(spark, "time", star.time_rows(facts))


def load_dimension_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append users to the existing user dimension, in one batch per arrival month."""
    warehouse = _create_warehouse_with_stored_users(spark, data_dir)
    plays = filter_plays(read_log(spark, data_dir))
    monthly_users = materialize(
        plays.select(
            trunc("arrived_at", "month").alias("month"), *star.USER_FIELDS
        ).distinct()
    )
    for (month,) in sorted(monthly_users.select("month").distinct().collect()):
        users = monthly_users.filter(col("month") == month).drop("month")
        warehouse.load_dimension(
            "users", users, mode="insert", load_id=f"{month:%Y-%m}"
        )
    return warehouse.read("users")


def songplays_incremental_merge(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Incrementally merge deliveries into the fact table on the hash key, in runs covering equal time intervals."""
    events = read_log(spark, data_dir)
    songs = read_songs(spark, data_dir)
    fact_table = MergedFact(spark, create_scratch_folder(spark, "fact"))
    first_arrival, last_arrival = events.agg(
        F.min("arrived_at"), F.max("arrived_at")
    ).first()
    if first_arrival is not None:
        fact_table.merge(
            events,
            songs,
            until=last_arrival,
            cuts=[
                first_arrival + (last_arrival - first_arrival) * run / runs
                for run in range(1, runs)
            ],
        )
    return fact_table.read()


def songplays_month_rewrite(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2019, 1, 1)
) -> DataFrame:
    """Load plays that arrived before the cutoff, then the rest, and compare each month partition before and after."""
    events = read_log(spark, data_dir)
    monthly_plays = MonthlyPlays(
        spark, f"{create_scratch_folder(spark, 'months')}/plays"
    )
    is_before_cutoff = col("arrived_at") < time_literal(cutoff)
    monthly_plays.load(events.filter(is_before_cutoff))
    counts_before = materialize(
        monthly_plays.read()
        .groupBy("year", "month")
        .agg(count("*").alias("plays_before"))
    )
    rewritten_months = monthly_plays.load(events.filter(~is_before_cutoff))
    counts_after = (
        monthly_plays.read()
        .groupBy("year", "month")
        .agg(
            count("*").alias("plays_after"),
            count_distinct("userid").alias("users_after"),
        )
    )
    comparison_df = counts_before.join(counts_after, ["year", "month"], "right").fillna(
        0, ["plays_before"]
    )
    return comparison_df.withColumn(
        "rewritten", monthly_plays.month_number().isin(rewritten_months)
    )


def late_song_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table with the songs known at the time, backfill late-arriving songs, and list repairs by song."""
    songs = read_songs(spark, data_dir)
    fact_table = BackfilledFact(spark, create_scratch_folder(spark, "fact"))
    fact_table.load(read_log(spark, data_dir), songs)
    fact_table.backfill(songs)
    return fact_table.repairs()


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the attributes from each user's latest play and return all users with their merge outcome."""
    users = CurrentUsers(spark, create_scratch_folder(spark, "users"))
    users.start_from(read_table(spark, data_dir, "stored_users"))
    users.merge(read_log(spark, data_dir))
    return users.read()


def users_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each user's subscription level (free or paid)."""
    return overwrite_table(
        build_level_history(read_log(spark, data_dir)),
        create_scratch_folder(spark, "levels"),
    )


def purge_dormant_users(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2018, 11, 1)
) -> DataFrame:
    """Load events, plays and users, purge users inactive since the cutoff, and report counts before and after."""
    events = read_log(spark, data_dir)
    root = create_scratch_folder(spark, "retention")
    plays = filter_plays(events).select(
        "ts", "userid", "level", "song", "artist", "sessionid", "location", "useragent"
    )
    source_dfs = {
        "staging_events": events,
        "songplays": plays,
        "users": read_table(spark, data_dir, "stored_users"),
    }
    tables = {
        name: Table(spark, f"{root}/{name}", df.schema).create_if_missing()
        for name, df in source_dfs.items()
    }
    for name, df in source_dfs.items():
        tables[name].replace(df)

    counts_before = {
        name: count_retention_stats(table)[:2] for name, table in tables.items()
    }
    purge_users(*tables.values(), cutoff)
    count_fields = dict.fromkeys(
        (
            "rows_before",
            "users_before",
            "rows_after",
            "users_after",
            "traceable_rows_after",
        ),
        BIGINT,
    )
    report_rows = [
        (name, *counts_before[name], *count_retention_stats(table))
        for name, table in tables.items()
    ]
    return literal_frame(
        spark, report_rows, columns(table_name=TEXT, **count_fields)
    ).select(
        "table_name",
        "rows_before",
        "rows_after",
        "users_before",
        "users_after",
        "traceable_rows_after",
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def _create_warehouse_with_stored_users(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load_dimension("users", read_table(spark, data_dir, "stored_users"))
    return warehouse


def _refresh_dimension(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load_dimension(name, df)
    return warehouse.read(name)
