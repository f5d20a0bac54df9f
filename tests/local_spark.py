"""Spark session settings for short jobs in local mode."""

import os
import sys


def local_settings(cores: int | None = None, memory: str = "8g") -> dict[str, str]:
    """Return ``build_session`` settings tuned for local mode, where overhead dominates small jobs."""
    cores = cores or os.cpu_count() or 1
    java_options = ["-XX:+UseParallelGC", "-Xmn768m", "-XX:ReservedCodeCacheSize=512m"]
    if sys.platform == "linux":
        java_options += [
            "-XX:+UseTransparentHugePages",
            "-Djdk.lang.Process.launchMechanism=vfork",
        ]
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Short tasks run faster reusing small pages than paying the first-touch cost of large allocations.
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        # Without its native library, Hadoop spawns a process for every local file, including checksum files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Disable isolation so generated code is compiled once, not once per session and task class loader.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
