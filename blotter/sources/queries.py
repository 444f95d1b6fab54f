"""Extraction jobs that run against a snapshot and write any output to a new scratch folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.snapshot import SNAPSHOT_TIME, Snapshot
from blotter.sources.discovery import year_layers
from blotter.sources.failures import summarize_failed_requests, write_failure_log
from blotter.sources.feeds import DC, FAIRFAX, FEEDS, MOCO, PGC, PWC, Feed
from blotter.sources.ingest import ingest
from blotter.sources.live import replay_pulls
from blotter.sources.pulls import audit_pulls
from blotter.sources.raw_zone import RawZone, get_landing_schema
from blotter.sources.responses import ResponseBatch, filter_responses_by_feed
from blotter.sources.watermarks import (
    Watermarks,
    compute_next_watermarks,
    parse_watermarks,
)
from blotter.storage.scratch import checkpoint, new_scratch_folder


def extract_moco(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Ingest and return moco's records past its watermark, with a one-day lookback."""
    return _ingest_feed(Snapshot(spark, data_dir), MOCO, as_of).drop(
        "endpoint", "crimename1", "offence_code"
    )


def extract_pgc(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Ingest pgc's new records, reading its historical dataset only if the pull starts before the cutover."""
    return _ingest_feed(Snapshot(spark, data_dir), PGC, as_of)


def extract_dc(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Ingest dc's new records from the yearly layers covering the period since its watermark."""
    return _ingest_feed(Snapshot(spark, data_dir), DC, as_of).drop("endpoint", "shift")


def extract_fairfax(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Ingest the allowlisted fields and coordinates from fairfax's three services, skipping any that failed."""
    return _ingest_feed(Snapshot(spark, data_dir), FAIRFAX, as_of)


def extract_pwc(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Ingest pwc's allowlisted fields and coordinates, with a seven-day lookback for late-arriving reports."""
    return _ingest_feed(Snapshot(spark, data_dir), PWC, as_of).drop("endpoint")


def pull_live_feeds(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Plan the live pulls from the saved watermarks, replay them against recorded responses, and report on each."""
    snapshot = Snapshot(spark, data_dir)
    return replay_pulls(snapshot.responses(), _load_watermarks(snapshot), as_of)


def failed_request_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every failed attempt, and report each affected request's failure causes and whether a retry succeeded."""
    return summarize_failed_requests(
        write_failure_log(
            Snapshot(spark, data_dir).responses(), new_scratch_folder(spark, "failures")
        )
    )


def audit_feed_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each recorded pull completed with a short page, failed or stopped early."""
    return audit_pulls(Snapshot(spark, data_dir).responses())


def discover_year_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dc run's year-to-layer mapping from the service's listing, falling back to the pinned layers."""
    return year_layers(Snapshot(spark, data_dir).responses())


def read_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore pgc's batches, whose schemas differ, into a raw zone and read them back as one table."""
    raw_zone = RawZone(new_scratch_folder(spark, "raw"))
    raw_zone.restore(PGC, Snapshot(spark, data_dir).raw(PGC))
    return raw_zone.read(PGC)


def advance_watermarks(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute and save every feed's next watermark from its landed rows, flagging any that are in the future."""
    snapshot = Snapshot(spark, data_dir)
    watermarks = _load_watermarks(snapshot)
    report = checkpoint(
        compute_next_watermarks(snapshot.raw_tables(), watermarks, as_of)
    )
    new_watermarks = dict(report.select("source", "new_watermark").collect())
    for feed in FEEDS:
        watermarks.advance(feed, new_watermarks[feed.name])
    return report


def _load_watermarks(snapshot: Snapshot) -> Watermarks:
    return Watermarks(
        new_scratch_folder(snapshot.spark, "watermarks"),
        parse_watermarks(snapshot.watermarks()),
    )


def _ingest_feed(snapshot: Snapshot, feed: Feed, as_of: datetime) -> DataFrame:
    raw_zone = RawZone(new_scratch_folder(snapshot.spark, "raw"))
    ingest(
        ResponseBatch.of(filter_responses_by_feed(snapshot.responses(), feed)),
        feed,
        raw_zone,
        _load_watermarks(snapshot),
        as_of,
    )
    records = raw_zone.read(feed, columns=get_landing_schema(feed))
    return records.select(
        "response_id", "position", "extract_date", "endpoint", *feed.columns
    )
