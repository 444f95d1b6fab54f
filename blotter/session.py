"""Helpers for creating a Spark session and running concurrent jobs on it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# These settings only affect performance and disk usage. Results do not depend on them or on the session time zone.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without Hadoop's native library, the default streaming checkpoint file manager spawns several subprocesses for
# every local file.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. If `master` is omitted, it is taken from spark-submit."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    merged_settings = {**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    builder = SparkSession.builder.appName("blotter").config(map=merged_settings)
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    All jobs run to completion; the first failure in input order is then raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job))
            for key, job in jobs.items()
        }
    return {key: future.result() for key, future in futures.items()}
