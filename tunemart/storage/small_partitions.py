"""Writer for Parquet tables with many small partitions on a locally mounted file system.

Without its native library, Hadoop spawns a process for every local folder, file and checksum file, which
takes far longer than writing the rows. This module writes the same layout from the tasks using Arrow.
"""

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tunemart.session import ship_module_to_executors
from tunemart.storage import files

ship_module_to_executors(__name__)

_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_small_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    """Write rows already sorted by the partition columns within each task. ``mode`` is ``error`` or ``overwrite``.

    Output is visible only after all tasks succeed, and a retried task overwrites its own files.
    """
    spark = df.sparkSession
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    df.limit(0).write.mode(mode).options(**options).partitionBy(*partition_by).parquet(
        path
    )
    staging_folder = files.OwnedFolder(spark, path, "_draft")
    try:
        write_batches = partial(
            _write_task, files.absolute(spark, staging_folder.path), list(partition_by)
        )
        df.mapInArrow(write_batches, df.schema).write.format("noop").mode(
            "append"
        ).save()
        for folder in files.list_matching_paths(
            spark, staging_folder.path, f"{partition_by[0]}=*"
        ):
            files.move(spark, f"{staging_folder.path}/{folder}", f"{path}/{folder}")
    finally:
        staging_folder.remove()
    files.create_text(spark, f"{path}/_SUCCESS", "")


def _write_task(
    root: str, levels: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    temp_path = f"{root}/attempt-{task.taskAttemptId()}"
    for file_index, (folder, group) in enumerate(
        groupby(_split_by_partition(batches, levels), itemgetter(0))
    ):
        os.makedirs(os.path.join(os.fsencode(root), folder), exist_ok=True)
        partition_batches = map(itemgetter(1), group)
        first = next(partition_batches)
        with pa.OSFile(temp_path, "wb") as sink, pq.ParquetWriter(
            sink, first.schema, write_page_checksum=True
        ) as writer:
            writer.write_batch(first)
            for batch in partition_batches:
                writer.write_batch(batch)
        file_name = f"part-{task.partitionId():05d}-{file_index:05d}.snappy.parquet"
        os.replace(
            temp_path, os.path.join(os.fsencode(root), folder, file_name.encode())
        )
    yield from ()


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], levels: list[str]
) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    """Yield ``(folder, batch)`` for consecutive rows in the same partition, dropping the partition columns."""
    for batch in batches:
        data_batch, offset = batch.drop_columns(levels), 0
        for values, group in groupby(
            zip(*(batch[level].to_pylist() for level in levels), strict=True)
        ):
            num_rows = len(list(group))
            yield "/".join(
                map(_partition_folder, levels, values)
            ).encode(), data_batch.slice(offset, num_rows)
            offset += num_rows


def _partition_folder(level: str, value: object) -> str:
    escaped = (
        _NULL_PARTITION
        if value in (None, "")
        else _ESCAPE_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", str(value))
    )
    return f"{level}={escaped}"
