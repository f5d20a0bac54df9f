"""A Parquet table with atomic, idempotent loads.

Spark's ``overwrite`` mode clears a folder before writing, so a failed load would lose the data, and
a retried ``append`` would duplicate rows. Instead, each load is a regular partitioned write to its
own folder, committed afterwards by a small manifest that lists the active folders::

    <table>/data/load=<token>/rejected=false/[<partition>/]part-*.parquet
    <table>/data/load=<token>/rejected=true/[<partition>/]part-*.parquet
    <table>/versions/00000007.json
    <table>/applied/<generation>/<hash of a load id>

A table supports one writer at a time. Loads never delete files: see ``Table.unused_folders``.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import DataType, StructType

from tunemart.schemas import DATE, TEXT, columns
from tunemart.storage import files
from tunemart.storage.parquet import conform_to_schema, empty_frame, rebalance_for_write

REJECT_COLUMNS = columns(reason=TEXT, raw_text=TEXT)

# Compact a partition once appends have spread it across this many folders.
CROWDED_FOLDERS = 48

_COMPACTED = "compacted"
_ACCEPTED = "rejected=false"
_REJECTED = "rejected=true"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partitions = Collection[tuple]


@dataclass(frozen=True)
class _Version:
    number: int
    layout: str
    folders: list[str]
    loads: dict[str, str]
    progress: str | None
    generation: int = 0


class Table:
    """A versioned Parquet table at ``path``. Partition columns must be dates, integers or booleans.

    Input may include ``reason`` and ``raw_text`` in addition to the table's columns. Rows with a reason
    are stored as rejects in the same write. A load is skipped if its ``load_id`` was already committed,
    however long ago, unless the table has been fully overwritten since.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: tuple[str, ...] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._last_seen: _Version | None = None
        self._own_loads: dict[str, files.OwnedFolder] = {}

    def create_if_missing(self) -> Table:
        """Create an empty table if it does not exist."""
        if self._newest() is None:
            self._publish(_Version(0, self._layout(), [], {}, None))
        return self

    def load_count(self) -> int:
        """Return the number of committed loads."""
        return self._current().number

    def has_load(self, load_id: str) -> bool:
        """Return whether the load with this ID has been committed."""
        return self._folder_of(load_id) is not None

    def progress(self) -> str | None:
        """Return the source high-water mark last recorded by ``replace_partitions``."""
        return self._current().progress

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the accepted rows, pruning the scan to ``partitions`` if given."""
        folder_filter = _is_accepted if partitions is None else self._within(partitions)
        return self._scan(self.schema, folder_filter)

    def read_load(self, load_id: str) -> DataFrame:
        """Read the accepted rows of one load, excluding any since replaced or compacted."""
        prefix = self._folder_of(load_id)
        return self._scan(
            self.schema,
            lambda folder: folder.startswith(prefix) and _is_accepted(folder),
        )

    def rejected(self) -> DataFrame:
        """Read the rejected rows with their ``reason`` and ``raw_text``."""
        return self._scan(
            self._with_notes(REJECT_COLUMNS.names), lambda folder: _REJECTED in folder
        )

    def replace(self, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        self._load(df, load_id, superseded=_match_all)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows to the table."""
        self._load(df, load_id, superseded=lambda folder: False)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Partitions,
        load_id: str | None = None,
        progress: str | None = None,
        with_rejects: bool = False,
    ) -> None:
        """Atomically drop the given partitions, append ``df`` and record ``progress``."""
        self._load(df, load_id, self._within(partitions, with_rejects), progress)

    def compact(self) -> None:
        """Compact partitions fragmented by many appends. Each row is compacted at most once."""
        partition_by_folder = {
            f: f.partition("/")[2]
            for f in self._current().folders
            if _COMPACTED not in f
        }
        counts = Counter(partition_by_folder.values())
        to_compact = {
            f
            for f, partition in partition_by_folder.items()
            if counts[partition] >= CROWDED_FOLDERS
        }
        if to_compact:
            df = self._scan(
                self._with_notes(REJECT_COLUMNS.names),
                lambda folder: folder in to_compact,
            )
            self._load(
                df,
                None,
                superseded=lambda folder: folder in to_compact,
                label=_COMPACTED,
            )

    def partitions(self) -> set[tuple]:
        """Return the partitions that contain accepted rows, parsed from folder names without a scan."""
        data_types = [self.schema[name].dataType for name in self.partition_by]
        partition_paths = (
            folder.split("/")[2:]
            for folder in self._current().folders
            if _is_accepted(folder)
        )
        return {
            tuple(map(_parse_partition_value, segments, data_types))
            for segments in partition_paths
        }

    def partitions_of(self, df: DataFrame) -> list[tuple]:
        """Return the distinct partition values in ``df``, one tuple per partition."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def unused_folders(self) -> list[str]:
        """List folders of superseded and failed loads, for a retention job to delete while no load is running."""
        unused = set(self._leaf_folders("load=*")) - set(self._current().folders)
        return [f"{self.path}/data/{folder}" for folder in sorted(unused)]

    def erase_own_unused(self) -> None:
        """Delete superseded and failed loads written by this instance. Files from earlier runs are kept."""
        active_loads = {folder.partition("/")[0] for folder in self._current().folders}
        for load in self._own_loads.keys() - active_loads:
            self._own_loads.pop(load).remove()

    def _load(
        self,
        df: DataFrame,
        load_id: str | None,
        superseded: Callable[[str], bool],
        progress: str | None = None,
        label: str = "v",
    ) -> None:
        if load_id is not None and self.has_load(load_id):
            return
        base_version = self._current()
        load_folder = files.OwnedFolder(
            self.spark, f"{self.path}/data", f"load={label}{base_version.number + 1}"
        )
        self._own_loads[load_folder.name] = load_folder
        self._write(df, load_folder.path)
        folders = [
            f for f in base_version.folders if not superseded(f)
        ] + self._leaf_folders(load_folder.name)

        # A version records only its own load ID, so persist the previous one as a marker before committing.
        for previous_id, folder in base_version.loads.items():
            if superseded is not _match_all and not files.exists(
                self.spark, marker := self._marker(previous_id)
            ):
                files.create_text(self.spark, marker, folder)
        loads = {} if load_id is None else {load_id: load_folder.name}
        generation = base_version.generation + (superseded is _match_all)
        progress = progress or base_version.progress
        self._publish(
            _Version(
                base_version.number + 1,
                base_version.layout,
                folders,
                loads,
                progress,
                generation,
            )
        )

    def _folder_of(self, load_id: str) -> str | None:
        if load_id in (current_loads := self._current().loads):
            return current_loads[load_id]
        marker = self._marker(load_id)
        return (
            files.read_text(self.spark, marker)
            if files.exists(self.spark, marker)
            else None
        )

    def _marker(self, load_id: str) -> str:
        return f"{self.path}/applied/{self._current().generation}/{sha256(load_id.encode()).hexdigest()}"

    def _write(self, df: DataFrame, path: str) -> None:
        schema = self._with_notes(df.columns)
        output_df = conform_to_schema(df.select(*schema.names), schema)
        if self.partition_by:
            output_df = rebalance_for_write(output_df, self.partition_by)
        if "reason" in schema.names and "reason" not in self.schema.names:
            flagged_df = output_df.withColumn("rejected", isnotnull("reason"))
            flagged_df.write.partitionBy("rejected", *self.partition_by).parquet(path)
        else:
            output_df.write.partitionBy(*self.partition_by).parquet(
                f"{path}/{_ACCEPTED}"
            )

    def _with_notes(self, column_names: Collection[str]) -> StructType:
        """Return the table schema extended with any reject columns in ``column_names`` that it lacks."""
        reject_fields = (
            f
            for f in REJECT_COLUMNS
            if f.name in column_names and f.name not in self.schema.names
        )
        return columns(*self.schema, *reject_fields)

    def _scan(
        self, schema: StructType, folder_filter: Callable[[str], bool]
    ) -> DataFrame:
        root = f"{self.path}/data"
        paths = [
            f"{root}/{folder}"
            for folder in self._current().folders
            if folder_filter(folder)
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _within(
        self, partitions: Partitions, with_rejects: bool = False
    ) -> Callable[[str], bool]:
        parent = "" if with_rejects else _ACCEPTED
        suffixes = tuple(
            "/".join([parent, *map(_partition_folder, self.partition_by, values)])
            for values in partitions
        )
        return lambda folder: folder.endswith(suffixes)

    def _leaf_folders(self, load_glob: str) -> list[str]:
        partition_globs = [f"{name}=*" for name in ("rejected", *self.partition_by)]
        return files.list_matching_paths(
            self.spark, f"{self.path}/data", "/".join([load_glob, *partition_globs])
        )

    def _layout(self) -> str:
        return f"{self.schema.simpleString()} partitioned by ({', '.join(self.partition_by)})"

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:08d}.json"

    def _newest(self) -> _Version | None:
        """Return the latest version, if any. Manifests are listed once; later calls only probe for the next one."""
        if self._last_seen is None and (
            paths := files.list_matching_paths(self.spark, self.path, "versions/*.json")
        ):
            self._read_version(f"{self.path}/{paths[-1]}")
        while self._last_seen and files.exists(
            self.spark, next_path := self._version_file(self._last_seen.number + 1)
        ):
            self._read_version(next_path)
        return self._last_seen

    def _current(self) -> _Version:
        version = self._newest()
        if version is None:
            raise FileNotFoundError(f"no table has been created at {self.path}")
        if version.layout != self._layout():
            raise ValueError(
                f"{self.path} holds {version.layout}, not {self._layout()}"
            )
        return version

    def _read_version(self, path: str) -> None:
        self._last_seen = _Version(**json.loads(files.read_text(self.spark, path)))

    def _publish(self, version: _Version) -> None:
        files.create_text(
            self.spark,
            self._version_file(version.number),
            json.dumps(asdict(version), indent=1),
        )
        self._last_seen = version


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite an unpartitioned table at ``path`` and return the written rows."""
    table = Table(df.sparkSession, path, df.schema).create_if_missing()
    table.replace(df)
    return table.read()


def _match_all(folder: str) -> bool:
    return True


def _is_accepted(folder: str) -> bool:
    return _ACCEPTED in folder


def _partition_folder(name: str, value: object) -> str:
    return f"{name}={_NULL_PARTITION if value is None else str(value).lower()}"


def _parse_partition_value(folder: str, kind: DataType) -> object:
    raw_value = folder.partition("=")[2]
    if raw_value == _NULL_PARTITION:
        return None
    return date.fromisoformat(raw_value) if kind == DATE else json.loads(raw_value)
