"""Daily refresh pipeline: ingest the feeds, load the warehouse and publish the site."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter.operators.frames import local_frame, union_all
from blotter.publish.site import export_site
from blotter.session import run_concurrently
from blotter.snapshot import Snapshot
from blotter.sources.feeds import FEEDS, Feed
from blotter.sources.fetching import Client
from blotter.sources.ingest import IngestResult, ingest
from blotter.sources.live import pull
from blotter.sources.responses import ResponseBatch
from blotter.spatial.grid import FLAT_GRID, Grid
from blotter.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_REPORT_COLUMNS = """
    source string, landed_rows bigint, raw_rows bigint, watermark_at timestamp_ntz, fact_rows bigint,
    severity_sum bigint, failed_runs bigint, exit_code int
"""


def refresh(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    output_dir: str,
    as_of: datetime,
    grid: Grid = FLAT_GRID,
) -> int:
    """Run the daily refresh on recorded responses and return the exit code. The fact load is idempotent.

    `input_dir` is a snapshot containing the responses and, optionally, the initial warehouse tables.
    """
    warehouse = Warehouse.open(spark, state_dir, input_dir)
    exit_code = update_warehouse(
        warehouse, Snapshot(spark, input_dir).responses(), as_of
    )
    publish(warehouse, output_dir, as_of, grid)
    return exit_code


def refresh_live(
    warehouse: Warehouse,
    client: Client,
    output_dir: str,
    as_of: datetime,
    grid: Grid = FLAT_GRID,
) -> int:
    """Run the daily refresh against the live agency APIs and return the exit code.

    The watermarks determine what the next live run requests, so they are advanced conservatively (see `ingest`).
    """
    responses = pull(warehouse.spark, warehouse.watermarks, as_of, client)
    exit_code = update_warehouse(warehouse, responses, as_of, cautious=True)
    publish(warehouse, output_dir, as_of, grid)
    return exit_code


def update_warehouse(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
    feeds: Sequence[Feed] = FEEDS,
    *,
    cautious: bool = False,
) -> int:
    """Ingest the feeds concurrently, then load the landed rows. A failed feed does not block the others.

    This also backfills an empty warehouse and resumes an interrupted run. Returns exit code 1 if any run failed,
    so that the scheduler alerts even though the remaining work completed, and 0 otherwise.
    """
    batch = ResponseBatch.of(responses)

    def try_ingest_feed(feed: Feed) -> IngestResult:
        try:
            return ingest(
                batch,
                feed,
                warehouse.raw_zone,
                warehouse.watermarks,
                as_of,
                cautious=cautious,
            )
        except Exception:
            log.exception("%s: the feed could not be ingested", feed.name)
            return IngestResult(failed_runs=1)

    results = run_concurrently(
        warehouse.spark, {feed.name: partial(try_ingest_feed, feed) for feed in feeds}
    )
    exit_code = int(any(result.failed_runs for result in results.values()))
    fact_rows = warehouse.load(as_of)
    feed_metrics = {name: asdict(result) for name, result in results.items()}
    warehouse.runs.append(
        {
            "as_of": str(as_of),
            "feeds": feed_metrics,
            "fact_rows": fact_rows,
            "exit_code": exit_code,
        }
    )
    return exit_code


def publish(
    warehouse: Warehouse, output_dir: str, as_of: datetime, grid: Grid = FLAT_GRID
) -> None:
    """Export the site from the current facts. Datasets with a lookback window read only the days they cover."""
    export_site(
        warehouse.facts.read(), output_dir, as_of, grid, warehouse.facts.reader()
    )


def get_last_run_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per feed with the last completed run's ingest metrics and the resulting warehouse state."""
    last_run = warehouse.runs.latest()
    if last_run is None:
        raise LookupError("the warehouse has not finished a run yet")
    results = {
        feed: IngestResult(**last_run["feeds"][feed.name])
        for feed in FEEDS
        if feed.name in last_run["feeds"]
    }
    totals = warehouse.facts.totals()
    sources = union_all(
        warehouse.raw(feed).select(lit(feed.name).alias("source")) for feed in results
    )
    raw_row_counts = dict(sources.groupBy("source").count().collect())

    def build_report_row(feed: Feed, result: IngestResult) -> tuple:
        ingest_metrics = (
            result.landed_rows,
            raw_row_counts.get(feed.name, 0),
            warehouse.watermarks.of(feed),
        )
        fact_metrics = totals[f"{feed.name}_rows"], totals[f"{feed.name}_severity"]
        return (
            feed.name,
            *ingest_metrics,
            *fact_metrics,
            result.failed_runs,
            last_run["exit_code"],
        )

    return local_frame(
        warehouse.spark, _REPORT_COLUMNS, starmap(build_report_row, results.items())
    )
