"""Measure a job's shuffle size from the shuffle files written by a local Spark session."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event


def measure_shuffle_bytes(spark, job):
    """Run ``job`` and return its result and the total size of its shuffle files in bytes.

    File sizes are polled in the background because Spark deletes shuffle files while the job runs.
    """
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    local_dirs, job_done = [
        Path(local_dir.getPath()) for local_dir in local_dirs
    ], Event()

    def get_file_sizes():
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def poll_file_sizes():
        observed_sizes = {}
        while not job_done.wait(0.1):
            observed_sizes |= get_file_sizes()
        return observed_sizes | get_file_sizes()

    existing_files = get_file_sizes()
    with ThreadPoolExecutor(1) as pool:
        sizes_future = pool.submit(poll_file_sizes)
        try:
            result = job()
        finally:
            job_done.set()
    return result, sum(
        size
        for file, size in sizes_future.result().items()
        if file not in existing_files
    )
