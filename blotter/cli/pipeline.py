"""CLI commands for the daily pipeline: end-to-end runs, individual steps and maintenance."""

from __future__ import annotations

import os
from argparse import Namespace

from pyspark.sql import SparkSession

from blotter.cli.options import (
    Commands,
    add_warehouse_command,
    open_warehouse,
    positive_number,
    wall_clock_time,
)
from blotter.plans import recovery
from blotter.plans import refresh as daily_run
from blotter.publish.email import SITE_PLACEHOLDER, Outbox
from blotter.publish.share_card import write_share_card
from blotter.snapshot import Snapshot
from blotter.sources.feeds import FEEDS
from blotter.sources.fetching import Client
from blotter.spatial.global_grid import GlobalGrid
from blotter.spatial.grid import FLAT_GRID
from blotter.storage.files import Folder
from blotter.storage.scratch import checkpoint
from blotter.warehouse.constraints import check_constraints, enforce_constraints

GRIDS = {"flat": FLAT_GRID, "h3": GlobalGrid()}

# Environment variable for the optional app token that raises Socrata's rate limit.
APP_TOKEN_VARIABLE = "SOCRATA_APP_TOKEN"

_FEEDS = {feed.name: feed for feed in FEEDS}
_SITE_OUTPUT_HELP = "the site's folder"


def add_commands(subparsers: Commands) -> None:
    """Register the pipeline subcommands."""
    pull_parser = add_warehouse_command(subparsers, pull, output=_SITE_OUTPUT_HELP)
    pull_parser.add_argument(
        "--lanes",
        type=positive_number,
        default=Client.lanes,
        help="concurrent requests per pull",
    )
    refresh_parser = add_warehouse_command(
        subparsers, refresh, output=_SITE_OUTPUT_HELP, needs_input=True
    )
    load_parser = add_warehouse_command(subparsers, load)
    load_parser.add_argument(
        "--full",
        action="store_true",
        help="read all raw history again, after a rule change",
    )
    export_parser = add_warehouse_command(subparsers, export, output=_SITE_OUTPUT_HELP)
    for parser in (pull_parser, refresh_parser, export_parser):
        parser.add_argument(
            "--grid", choices=GRIDS, default="flat", help="the grid of the hotspots"
        )

    add_warehouse_command(subparsers, card, output=_SITE_OUTPUT_HELP)
    email_parser = add_warehouse_command(
        subparsers, email, output="the outbox's folder"
    )
    email_parser.add_argument(
        "--site-url",
        default=SITE_PLACEHOLDER,
        help="the page that the message links to",
    )
    add_warehouse_command(subparsers, recover, needs_input=True)
    add_warehouse_command(subparsers, check)
    add_warehouse_command(subparsers, compact)
    add_warehouse_command(subparsers, status)
    rewind_parser = add_warehouse_command(subparsers, rewind)
    rewind_parser.add_argument("feed", choices=_FEEDS)
    rewind_parser.add_argument(
        "to", type=wall_clock_time, help="the new watermark, as an ISO time"
    )


def pull(spark: SparkSession, options: Namespace) -> int:
    """Extract from the agencies' APIs, load the warehouse and publish the site."""
    client = Client(app_token=os.environ.get(APP_TOKEN_VARIABLE), lanes=options.lanes)
    warehouse = open_warehouse(spark, options)
    return daily_run.refresh_live(
        warehouse, client, options.output, options.as_of, GRIDS[options.grid]
    )


def refresh(spark: SparkSession, options: Namespace) -> int:
    """Extract from recorded responses, load the warehouse and publish the site."""
    return daily_run.refresh(
        spark,
        options.input,
        options.state,
        options.output,
        options.as_of,
        GRIDS[options.grid],
    )


def recover(spark: SparkSession, options: Namespace) -> int:
    """Use recorded responses to backfill records skipped by the watermarks, and repair the watermarks."""
    responses = Snapshot(spark, options.input).responses()
    recovery.recover(open_warehouse(spark, options), responses, options.as_of).show(
        truncate=False
    )
    return 0


def load(spark: SparkSession, options: Namespace) -> int:
    """Update the fact table from the raw zone."""
    open_warehouse(spark, options).load(options.as_of, full=options.full)
    return 0


def export(spark: SparkSession, options: Namespace) -> int:
    """Publish the site's datasets from the current fact table."""
    daily_run.publish(
        open_warehouse(spark, options),
        options.output,
        options.as_of,
        GRIDS[options.grid],
    )
    return 0


def card(spark: SparkSession, options: Namespace) -> int:
    """Render the share card for the latest data day."""
    write_share_card(
        open_warehouse(spark, options).facts.read(),
        options.as_of,
        Folder(spark, options.output),
    )
    return 0


def email(spark: SparkSession, options: Namespace) -> int:
    """Queue the daily brief in an outbox, unless one is already queued for that day."""
    outbox = Outbox(Folder(spark, options.output), options.site_url)
    outbox.queue(open_warehouse(spark, options).facts.read(), options.as_of)
    return 0


def check(spark: SparkSession, options: Namespace) -> int:
    """Count warehouse constraint violations and fail if any are blocking."""
    warehouse = open_warehouse(spark, options)
    report = checkpoint(
        check_constraints(
            warehouse.facts.read(), warehouse.offense_map(), options.as_of
        )
    )
    report.show(truncate=False)
    enforce_constraints(report)
    return 0


def compact(spark: SparkSession, options: Namespace) -> int:
    """Compact the fact table's key index to speed up subsequent loads."""
    open_warehouse(spark, options).facts.compact()
    return 0


def status(spark: SparkSession, options: Namespace) -> int:
    """Show each feed's watermark and ingestion results from the last run, and exit with that run's exit code."""
    warehouse = open_warehouse(spark, options)
    last_run = warehouse.runs.latest()
    if last_run is None:
        print("The warehouse has not finished a run yet.")
        return 1
    daily_run.get_last_run_report(warehouse).orderBy("source").show(truncate=False)
    return last_run["exit_code"]


def rewind(spark: SparkSession, options: Namespace) -> int:
    """Rewind a feed's watermark to re-ingest a period or recover from a mistyped year."""
    open_warehouse(spark, options).watermarks.rewind(_FEEDS[options.feed], options.to)
    return 0
