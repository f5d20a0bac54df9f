"""Warehouse ETL job: create tables, stage raw JSON, load the fact and dimensions, and run quality checks."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tunemart.operators.joins import union_with_label
from tunemart.operators.records import missing_field_reason
from tunemart.plans import star
from tunemart.plans.staging import replay_rejects, stage
from tunemart.quality.rules import (
    QualityError,
    Rule,
    evaluate_rules,
    enforce,
    rules_to_dataframe,
)
from tunemart.schemas import BOOLEAN, TEXT, columns
from tunemart.session import run_concurrently
from tunemart.sources.feeds import LOGS, SONGS
from tunemart.sources.raw_files import SOURCE_LOCATION, read_texts
from tunemart.storage.parquet import conform_to_schema, literal_frame
from tunemart.storage.table import Table

logger = logging.getLogger(__name__)

LOAD_MODES = {"truncate": Table.replace, "insert": Table.append}
FINAL_CHECKS = (Rule("songplays", "null", "userid", expected_results=0),)


class Warehouse:
    """The warehouse tables stored under ``root``. Every load is atomic and retains its rejected rows."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._tables = {
            name: Table(spark, f"{root}/{name}", spec.schema)
            for name, spec in star.TABLES.items()
        }

    def table(self, name: str) -> Table:
        """Return the named table, creating it if it does not exist."""
        return self._tables[name].create_if_missing()

    def create_tables(self) -> None:
        """Create any of the seven warehouse tables that do not exist yet."""
        for name in star.TABLES:
            self.table(name)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def register_views(self, prefix: str = "") -> None:
        """Register the current snapshot of each table as a temporary view for ``spark.sql``."""
        for name in star.TABLES:
            self.read(name).createOrReplaceTempView(prefix + name)

    def select(self, sql: str) -> DataFrame:
        """Run a Spark SQL query that references the current table snapshots by name, leaving no temporary views."""
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{{name}}})" for name in star.TABLES
        )
        query = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        table_dfs = {name: self.read(name) for name in star.TABLES}
        return self.spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **table_dfs)

    def stage_records(self, name: str, records: DataFrame) -> None:
        """Overwrite a staging table with typed records, leaving the source file and line columns null."""
        self.table(name).replace(
            star.cast_to_staging_types(records).withColumns(
                dict.fromkeys(SOURCE_LOCATION.names, lit(None))
            )
        )

    def stage_events(
        self,
        input_dir: str,
        prefix: str | None = None,
        mapping: Mapping[str, str] | None = None,
        load_id: str | None = None,
    ) -> None:
        """Overwrite ``staging_events`` from the raw log lines, optionally filtered by key prefix."""
        stage(
            self.table("staging_events"),
            read_texts(self.spark, input_dir, LOGS, prefix),
            LOGS,
            mapping,
            load_id,
        )

    def stage_songs(
        self, input_dir: str, prefix: str | None = None, load_id: str | None = None
    ) -> None:
        """Overwrite ``staging_songs`` from the raw song files, optionally filtered by key prefix."""
        stage(
            self.table("staging_songs"),
            read_texts(self.spark, input_dir, SONGS, prefix),
            SONGS,
            None,
            load_id,
        )

    def load_fact(
        self, events: DataFrame, songs: DataFrame, load_id: str | None = None
    ) -> None:
        """Overwrite ``songplays``, rejecting plays with a missing timestamp, user or session."""
        self.table("songplays").replace(
            star.build_songplay_rows(events, songs), load_id
        )

    def load_dimension(
        self,
        name: str,
        df: DataFrame,
        mode: str = "truncate",
        load_id: str | None = None,
    ) -> None:
        """Overwrite ('truncate') or append to ('insert') a table, matching columns by position.

        Rows that violate a NOT NULL constraint are rejected.
        """
        load_fn = LOAD_MODES.get(mode.lower())
        if load_fn is None:
            raise ValueError(
                f"unknown load mode {mode!r}; use one of {', '.join(LOAD_MODES)}"
            )
        spec = star.TABLES[name]
        validated_df = conform_to_schema(df, spec.schema).withColumn(
            "reason", missing_field_reason(*spec.not_null)
        )
        load_fn(self.table(name), validated_df, load_id)

    def load_select(
        self, name: str, sql: str, mode: str = "truncate", load_id: str | None = None
    ) -> None:
        """Load the fact or a dimension from a Spark SQL query over the warehouse tables. See ``load_dimension``."""
        self.load_dimension(name, self.select(sql), mode, load_id)

    def account(self) -> DataFrame:
        """Return the stored and rejected row counts for each table."""
        accepted_flags = {
            name: self.read(name)
            .select(lit(True))
            .union(self.table(name).rejected().select(lit(False)))
            for name in star.TABLES
        }
        placeholders = literal_frame(
            self.spark,
            [(name, None) for name in accepted_flags],
            columns(table_name=TEXT, kept=BOOLEAN),
        )
        return (
            placeholders.union(union_with_label(accepted_flags, "table_name"))
            .groupBy("table_name")
            .agg(
                count_if("kept").alias("row_count"),
                count_if(~col("kept")).alias("rejected_rows"),
            )
        )


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step and the delay between attempts."""

    times: int = 3
    delay_seconds: float = 300.0

    def run(self, name: str, step: Callable[[], None]) -> None:
        """Run a step, raising its last exception once retries are exhausted. ``QualityError`` is not retried."""
        for attempt in range(1, self.times + 1):
            try:
                return step()
            except QualityError:
                raise
            except Exception:
                logger.exception(
                    "step %s failed; retry %d of %d follows", name, attempt, self.times
                )
                time.sleep(self.delay_seconds)
        return step()


def run_warehouse_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    *,
    log_prefix: str | None = None,
    song_prefix: str | None = None,
    log_mapping: Mapping[str, str] | None = None,
    repair: bool = False,
    checks: Sequence[Rule] = FINAL_CHECKS,
    retries: RetryPolicy | None = None,
) -> Warehouse:
    """Reload the warehouse at ``output_dir`` from the raw files under the log and song prefixes of ``input_dir``.

    Each table records the ``run_id`` that last loaded it, so reusing an id resumes an interrupted run,
    while any other id triggers a full reload. A failed quality check raises ``QualityError``.
    With ``repair``, records rejected during staging for an invalid value are replayed without that value.
    """
    warehouse = Warehouse(spark, output_dir)
    retries = retries or RetryPolicy()

    def run_steps(**steps: Callable[[], None]) -> None:
        run_concurrently(
            spark, *(partial(retries.run, name, step) for name, step in steps.items())
        )

    def replay_staging_rejects() -> None:
        replay_rejects(
            warehouse.table("staging_events"), LOGS, f"{run_id}-replay", log_mapping
        )
        replay_rejects(warehouse.table("staging_songs"), SONGS, f"{run_id}-replay")

    def load_fact() -> None:
        warehouse.load_fact(
            warehouse.read("staging_events"), warehouse.read("staging_songs"), run_id
        )

    def load_dimension(
        name: str, transform: Callable[[DataFrame], DataFrame], source_table: str
    ) -> None:
        warehouse.load_dimension(
            name, transform(warehouse.read(source_table)), load_id=run_id
        )

    def run_checks() -> None:
        enforce(
            evaluate_rules(
                rules_to_dataframe(spark, checks),
                {name: warehouse.read(name) for name in star.TABLES},
            )
        )

    run_steps(create_tables=warehouse.create_tables)
    run_steps(
        staging_events=partial(
            warehouse.stage_events, input_dir, log_prefix, log_mapping, run_id
        ),
        staging_songs=partial(warehouse.stage_songs, input_dir, song_prefix, run_id),
    )
    if repair:
        run_steps(replay=replay_staging_rejects)
    run_steps(songplays=load_fact)
    run_steps(
        users=partial(load_dimension, "users", star.user_rows, "staging_events"),
        songs=partial(load_dimension, "songs", star.song_rows, "staging_songs"),
        artists=partial(load_dimension, "artists", star.artist_rows, "staging_songs"),
        time=partial(load_dimension, "time", star.time_rows, "songplays"),
    )
    run_steps(checks=run_checks)
    return warehouse
