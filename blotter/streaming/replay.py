"""Replay stored tables through a streaming job for backfills and testing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from blotter.functions.calendar import date_ranges
from blotter.functions.conditions import first_match
from blotter.session import run_concurrently
from blotter.streaming.job import StreamJob


def replay(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    arrival_col: str,
    split_dates: Sequence[date],
) -> DataFrame:
    """Replay the tables through the job as batches of files, splitting `arrival_col` at each of `split_dates`.

    For each batch, the job resumes from its checkpoint, processes the new files and stops, as in a scheduled run.
    Returns the job's final output.
    """
    batch_conditions = date_ranges(to_date(arrival_col), split_dates)
    batch_name_expr = first_match(
        (condition, name) for name, condition in batch_conditions.items()
    )
    staging_dir = job.folder / "waiting"
    input_dir = job.folder / "inbox"

    def stage_table(name: str) -> None:
        df = tables[name].select(*job.inputs[name], batch_name_expr.alias("delivery"))
        df.write.partitionBy("delivery").parquet((staging_dir / name).path)

    run_concurrently(
        job.folder.spark, {name: partial(stage_table, name) for name in tables}
    )
    streams = job.file_streams(input_dir)
    for batch_name in batch_conditions:
        for name in tables:
            partition_dir = staging_dir / name / f"delivery={batch_name}"
            if partition_dir.exists():
                partition_dir.move_to(input_dir / name / batch_name)
        job.start(streams).awaitTermination()
    return job.read()
