"""Command-line interface. Configure the master, memory and credentials through ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunemart.catalog.songs import SongCatalog
from tunemart.learning.forecast import forecast_hourly_plays
from tunemart.learning.propensity import predict_churn, predict_upgrades
from tunemart.learning.recommendations import recommend
from tunemart.learning.segments import segment_listeners
from tunemart.plans import lake
from tunemart.plans.backfill import (
    MONTH_FOLDER_TEMPLATE,
    Backfill,
    list_months_with_logs,
)
from tunemart.plans.fact_updates import MergedFact, MonthlyPlays
from tunemart.plans.retention import purge_users
from tunemart.plans.staging import stage_by_json_paths
from tunemart.plans.user_updates import CurrentUsers
from tunemart.plans.warehouse import (
    FINAL_CHECKS,
    LOAD_MODES,
    RetryPolicy,
    Warehouse,
    run_warehouse_job,
)
from tunemart.quality.gate import DailyQualityGate
from tunemart.quality.rules import read_rules
from tunemart.registry import all_queries
from tunemart.schemas import LOG_FIELDS
from tunemart.session import build_session
from tunemart.sources.deliveries import read_log, read_songs, stream_table
from tunemart.sources.feeds import LOGS, SONGS
from tunemart.sources.json_paths import paths_from_file, strict_keys_by_position
from tunemart.sources.packing import pack_song_files
from tunemart.sources.raw_files import render_key_template, read_texts, stream_texts
from tunemart.streaming.loading import StreamingSongplays, StreamingUsers, LogIngest
from tunemart.streaming.monitor import DeliveryMonitor
from tunemart.streaming.spells import ListeningSessions
from tunemart.streaming.upgrades import PlaysAfterUpgrade
from tunemart.streaming.windows import HourlyPlays, TrendingSongs

STREAM_JOBS = {
    "ingest": LogIngest,
    "songplays": StreamingSongplays,
    "users": StreamingUsers,
    "hourly": HourlyPlays,
    "trending": TrendingSongs,
    "spells": ListeningSessions,
    "upgrades": PlaysAfterUpgrade,
    "monitor": DeliveryMonitor,
}
UPDATE_JOBS = ("fact", "months", "users", "catalog", "gate")
MODELS = {
    "recommendations": recommend,
    "forecast": forecast_hourly_plays,
    "churn": lambda log, cutoff, model_dir: predict_churn(
        log, cutoff.date(), model_dir
    ),
    "upgrades": lambda log, cutoff, model_dir: predict_upgrades(
        log, cutoff.date(), model_dir
    ),
    "segments": lambda log, cutoff, model_dir: segment_listeners(log, model_dir),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tunemart").setLevel(logging.INFO)
    options.run(
        build_session(f"tunemart-{options.command}", dict(options.conf)), options
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(all_queries()[options.name](spark, options.input), options.output)


def _run_lake(spark: SparkSession, options: argparse.Namespace) -> None:
    job_args = (spark, options.input, options.output, options.replace)
    if options.part == "logs":
        lake.run_log_job(*job_args)
    elif options.part == "songs":
        lake.run_song_job(*job_args, options.artist_folders)
    else:
        lake.run_lake_job(*job_args, options.artist_folders).account().show()


def _run_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    paths_file = options.json_paths
    warehouse = run_warehouse_job(
        spark,
        options.input,
        options.output,
        run_id=f"{options.run_time:%Y-%m-%dT%H:%M:%S}",
        log_prefix=render_key_template(options.log_prefix, options.run_time),
        song_prefix=render_key_template(options.song_prefix, options.run_time),
        log_mapping=(
            strict_keys_by_position(paths_from_file(spark, paths_file), LOG_FIELDS)
            if paths_file
            else None
        ),
        repair=options.repair,
        checks=read_rules(spark, options.checks) if options.checks else FINAL_CHECKS,
        retries=RetryPolicy(options.retries, options.retry_delay),
    )
    warehouse.account().show()


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    run_times = options.run_time or list_months_with_logs(spark, options.input)
    Backfill(spark, options.output).run(options.input, options.log_prefix, run_times)


def _run_stage(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = paths_from_file(spark, options.json_paths)
    schema = StructType.fromDDL(options.columns)
    stage_by_json_paths(
        options.output, read_texts(spark, options.input, LOGS), paths, schema
    ).read().show()


def _run_purge(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = map(
        Warehouse(spark, options.warehouse).table,
        ("staging_events", "songplays", "users"),
    )
    print(
        "remove these superseded folders to complete the erasure:",
        *purge_users(*tables, options.cutoff),
        sep="\n",
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    if options.into:
        warehouse.load_select(options.into, options.select, options.mode)
    else:
        _write_or_show(warehouse.select(options.select), options.output)


def _run_update(spark: SparkSession, options: argparse.Namespace) -> None:
    source, target = options.input, options.output
    match options.job:
        case "fact":
            MergedFact(spark, target).merge(
                read_log(spark, source), read_songs(spark, source), options.until
            )
        case "months":
            print(
                "rewritten months:",
                MonthlyPlays(spark, target).load(read_log(spark, source)),
            )
        case "users":
            CurrentUsers(spark, target).merge(read_log(spark, source))
        case "catalog":
            SongCatalog(spark, target).merge_files(read_texts(spark, source, SONGS))
        case "gate":
            audit = DailyQualityGate(spark, target, options.allowed_share).run(
                read_log(spark, source)
            )
            audit.orderBy("status", "batch_date").show()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    extra_args = (
        [read_songs(spark, options.input)] if options.job == "songplays" else []
    )
    job = STREAM_JOBS[options.job](spark, options.output, *extra_args)
    if options.job == "ingest":
        source = stream_texts(spark, options.input, LOGS)
    else:
        source = stream_table(spark, options.input, "log_records")
    job.start(source, options.every).awaitTermination()


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    result = MODELS[options.model](
        read_log(spark, options.input), options.cut, options.output
    )
    _write_or_show(result, f"{options.output}/result")


def _run_pack(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        f"packed {pack_song_files(spark, options.input, options.output, options.replace).count()} song files"
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _parse_utc_datetime(text: str) -> datetime:
    """Parse an ISO timestamp or 'now' into a naive UTC datetime. Assume UTC if no offset is given."""
    dt = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tunemart", description="Load, check and analyse music streaming logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")
    output_help = (
        "a new folder for the whole result; without it the first rows are shown"
    )

    def add_command(
        name: str, handler: Callable, summary: str, io_args: bool = True
    ) -> Callable:
        """Register a subcommand and return its ``add_argument`` method."""
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, as key=value",
        )
        if io_args:
            subparser.add_argument(
                "input", help="the folder of raw files or Parquet tables"
            )
            subparser.add_argument("output", help="the folder to write to")
        return subparser.add_argument

    add_arg = add_command("query", _run_query, "run a ready-made query", io_args=False)
    add_arg("name", choices=all_queries(), metavar="name", help="as shown by 'list'")
    add_arg("input", help="the folder of Parquet tables")
    add_arg("--output", help=output_help)

    add_arg = add_command("lake", _run_lake, "build the lake's Parquet star tables")
    add_arg(
        "--part",
        choices=("all", "songs", "logs"),
        default="all",
        help="which tables to build",
    )
    add_arg("--replace", action="store_true", help="replace existing tables")
    add_arg(
        "--no-artist-folders",
        dest="artist_folders",
        action="store_false",
        help="partition songs by year alone",
    )

    add_arg = add_command(
        "warehouse", _run_warehouse, "stage, load and check the warehouse"
    )
    add_arg(
        "--run-time",
        type=_parse_utc_datetime,
        default="now",
        help="the run's time; repeat it to resume a run",
    )
    add_arg(
        "--log-prefix",
        default=LOGS.prefix,
        help="a key template such as log_data/{year}/{month}/",
    )
    add_arg(
        "--song-prefix",
        default=SONGS.prefix,
        help="a key template such as song_data/A/",
    )
    add_arg(
        "--json-paths",
        help="a JSONPaths file that maps log keys to columns by position",
    )
    add_arg(
        "--repair",
        action="store_true",
        help="stage rejected records after all, with their bad values cleared",
    )
    add_arg(
        "--checks", help="a JSON file of the null and count checks that end the run"
    )
    add_arg(
        "--retries",
        type=int,
        default=RetryPolicy.times,
        help="further tries of a failed step",
    )
    add_arg(
        "--retry-delay",
        type=float,
        default=RetryPolicy.delay_seconds,
        help="seconds between tries",
    )

    add_arg = add_command(
        "backfill",
        _run_backfill,
        "load a fact run by run, each replacing only its own rows",
    )
    add_arg(
        "--log-prefix",
        default=MONTH_FOLDER_TEMPLATE,
        help="a key template over the run's time",
    )
    add_arg(
        "--run-time",
        type=_parse_utc_datetime,
        action="append",
        help="a run to do; by default one for each month folder",
    )

    add_arg = add_command(
        "stage",
        _run_stage,
        "stage the logs into a table of your own, through paths of any depth",
    )
    add_arg(
        "--json-paths", required=True, help="a JSONPaths file with one path per column"
    )
    add_arg(
        "--columns",
        required=True,
        help="the columns, as in 'ts bigint, trial_page string'",
    )

    add_arg = add_command(
        "purge",
        _run_purge,
        "erase the warehouse's users who have long been inactive",
        io_args=False,
    )
    add_arg("warehouse", help="the warehouse's folder")
    add_arg(
        "--cutoff",
        type=_parse_utc_datetime,
        required=True,
        help="users without an event since this time are erased",
    )

    add_arg = add_command(
        "sql",
        _run_sql,
        "query the warehouse, or load one of its star tables from a query",
        io_args=False,
    )
    add_arg("warehouse", help="the warehouse's folder")
    add_arg("select", help="a Spark SQL query over the warehouse's tables")
    add_arg(
        "--into", choices=lake.STAR_KEYS, help="the table to load, by column position"
    )
    add_arg(
        "--mode",
        choices=LOAD_MODES,
        default="truncate",
        help="whether the load replaces rows or adds them",
    )
    add_arg("--output", help=output_help)

    add_arg = add_command(
        "update", _run_update, "bring a stored table up to date with the deliveries"
    )
    add_arg("--job", choices=UPDATE_JOBS, required=True)
    add_arg(
        "--until",
        type=_parse_utc_datetime,
        help="for 'fact': the last arrival to merge; by default the newest that has landed",
    )
    add_arg(
        "--allowed-share",
        type=float,
        default=0.01,
        help="for 'gate': the share of plays that may lack a user",
    )

    add_arg = add_command("stream", _run_stream, "run or resume a streaming job")
    add_arg("--job", choices=STREAM_JOBS, required=True)
    add_arg(
        "--every",
        help="keep running, with a batch this often ('5 minutes'); else stop when caught up",
    )

    add_arg = add_command(
        "train",
        _run_train,
        "train a model into a new folder, with its result and its scorecard",
    )
    add_arg("--model", choices=MODELS, required=True)
    add_arg(
        "--cut",
        type=_parse_utc_datetime,
        default="now",
        help="earlier events train the model, and later ones judge it",
    )

    add_arg = add_command(
        "pack", _run_pack, "pack the song files into a few large files"
    )
    add_arg("--replace", action="store_true", help="replace an existing packed table")
    return parser
