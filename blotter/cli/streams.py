"""CLI command for running streaming jobs."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from blotter.cli.options import Commands, add_command, positive_number
from blotter.sources.feeds import PWC
from blotter.storage.files import Folder
from blotter.streaming.alerts import AddressBursts, SpikeAlerts
from blotter.streaming.counts import CorrectedDailyCounts, SlidingHotspots
from blotter.streaming.ingest import DeduplicateRecords, LandPages, UpsertFacts

JOBS = {
    "land-pages": LandPages,
    "upsert-facts": UpsertFacts,
    "drop-repeats": partial(DeduplicateRecords, feed=PWC),
    "daily-counts": CorrectedDailyCounts,
    "sliding-hotspots": SlidingHotspots,
    "spike-alerts": SpikeAlerts,
    "address-bursts": AddressBursts,
}


def add_commands(subparsers: Commands) -> None:
    """Register the stream subcommand."""
    parser = add_command(subparsers, stream)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--state", required=True, help="the folder of the job's progress and tables"
    )
    parser.add_argument(
        "--inbox",
        required=True,
        help="holds a folder of Parquet files for each of the job's inputs",
    )
    parser.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    parser.add_argument(
        "--max-files",
        type=positive_number,
        help="the most files of one input in a batch",
    )


def stream(spark: SparkSession, options: Namespace) -> int:
    """Start or resume a streaming job. By default, process all available files and then stop."""
    job = JOBS[options.job](Folder(spark, options.state))
    job.start(
        job.file_streams(Folder(spark, options.inbox), options.max_files), options.every
    ).awaitTermination()
    return 0
