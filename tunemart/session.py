"""SparkSession configuration and helpers for running independent Spark jobs concurrently."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# None of these settings affect query results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE measures skew by compressed size, which understates it because rows with the same key compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Deduplication has nearly as many groups as rows, so a small first-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tunemart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and credentials are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for work whose size Spark cannot estimate."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
