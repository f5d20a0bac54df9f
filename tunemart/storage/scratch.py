"""Scratch space on the cluster's shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from tunemart.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: WeakKeyDictionary[DataFrame, files.OwnedFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _create_folder(spark, label).path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, so it is computed only once.

    This truncates the lineage. Unlike a cache or an RDD checkpoint, it also allows downstream column
    pruning and gives the planner accurate size statistics for broadcast decisions.
    """
    folder = _create_folder(df.sparkSession, "step")
    df.write.parquet(f"{folder.path}/rows")
    stored_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _scratch_folders[stored_df] = folder
    return stored_df


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the named aggregates computed over all rows."""
    stored_df = materialize(df)
    return (
        stored_df,
        stored_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _scratch_folders.pop(df, None):
            folder.remove()


def materialize_and_release(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize an iteration's result, then release the previous result it was computed from.

    The write is skipped if the iteration returned its already materialized input.
    """
    if df is previous_df and previous_df in _scratch_folders:
        return previous_df
    stored_df = materialize(df)
    release(previous_df)
    return stored_df


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, so the files do not accumulate across materialized steps."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _create_folder(spark: SparkSession, label: str) -> files.OwnedFolder:
    folder = files.OwnedFolder(spark, _get_shared_folder(spark), f"tunemart-{label}")
    folder.make_temporary()
    return folder


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
