"""Checkpointing and staging of intermediate results so they survive executor loss.

Results are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from blotter.storage.files import Folder, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. If none is configured, only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        path = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if path is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            path = _get_local_temp_dir().name
        if checkpoint_dir is None:
            sc.setCheckpointDir(path)
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named subfolder of the shared folder."""
    return get_shared_folder(spark) / unique_name(prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_measured(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute `aggregates` in the same pass, avoiding a second job."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed, observation.get


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame to Parquet so downstream steps benefit from column pruning."""
    return _materialize_to_parquet(rows, new_scratch_folder(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame and delete its files on exit, so long-running jobs do not accumulate a copy of every batch."""
    with get_shared_folder(rows.sparkSession).temporary("stage") as folder:
        yield _materialize_to_parquet(rows, folder / "rows")


def _materialize_to_parquet(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="blotter-", ignore_cleanup_errors=True)
