"""Backfill the fact table run by run, selecting log files with a key template rendered from each run time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from tunemart.functions.clock import to_epoch_ms, utc_time
from tunemart.plans import star
from tunemart.plans.staging import stage
from tunemart.schemas import BIGINT, columns
from tunemart.sources.feeds import LOGS, SONGS
from tunemart.sources.raw_files import render_key_template, read_texts
from tunemart.storage.table import Table

MONTH_FOLDER_TEMPLATE = "log_data/{execution_date.year}/{execution_date.month:02d}/"


class Backfill:
    """A fact table under ``root``, partitioned by run so that any run can be rerun independently."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.songs = Table(
            spark, f"{root}/staging_songs", star.TABLES["staging_songs"].schema
        ).create_if_missing()
        schema = columns(*star.TABLES["songplays"].schema, run_ms=BIGINT)
        self.fact = Table(
            spark, f"{root}/songplays", schema, ("run_ms",)
        ).create_if_missing()

    def events(self, run_time: datetime) -> Table:
        """Return a run's staging table, which also stores its rejected raw records."""
        path = f"{self.root}/staging_events/{to_epoch_ms(run_time)}"
        return Table(
            self.spark, path, star.TABLES["staging_events"].schema
        ).create_if_missing()

    def run(
        self, input_dir: str, key_template: str, run_times: Sequence[datetime]
    ) -> None:
        """Stage the songs, then overwrite each run's fact rows and rejected plays from the files under its key.

        A template with an unknown placeholder raises an error before anything is loaded.
        """
        keys = {
            run_time: render_key_template(key_template, run_time)
            for run_time in run_times
        }
        stage(self.songs, read_texts(self.spark, input_dir, SONGS), SONGS)
        for run_time, key in keys.items():
            events = self.events(run_time)
            run_ms = to_epoch_ms(run_time)
            stage(events, read_texts(self.spark, input_dir, LOGS, key), LOGS)
            plays = star.build_songplay_rows(
                events.read(), self.songs.read()
            ).withColumn("run_ms", lit(run_ms))
            self.fact.replace_partitions(plays, [(run_ms,)], with_rejects=True)

    def read(self) -> DataFrame:
        """Read the fact rows of all runs, each with its ``run_time``."""
        return (
            self.fact.read().withColumn("run_time", utc_time("run_ms")).drop("run_ms")
        )


def list_months_with_logs(spark: SparkSession, input_dir: str) -> list[datetime]:
    """Return the sorted start times of the months with logs in a ``MONTH_FOLDER_TEMPLATE`` folder."""
    month_folder = regexp_extract(
        "file_path", r"\Alog_data/([1-9][0-9]{3}/(?:0[1-9]|1[0-2]))/", 1
    )
    month_rows = (
        read_texts(spark, input_dir, LOGS).select(month_folder).distinct().collect()
    )
    return sorted(datetime.strptime(month, "%Y/%m") for (month,) in month_rows if month)
