"""Queries that replay snapshot tables through the streaming jobs in arrival order, restarting between batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.reports.windows import filter_plausible_dates
from blotter.schema import FACT_COLUMNS
from blotter.snapshot import LOAD_DATES, SNAPSHOT_TIME, Snapshot
from blotter.sources.feeds import FEEDS, MOCO, PWC, Feed
from blotter.storage.scratch import new_scratch_folder
from blotter.streaming.alerts import AddressBursts, SpikeAlerts
from blotter.streaming.counts import CorrectedDailyCounts, SlidingHotspots
from blotter.streaming.ingest import DeduplicateRecords, LandPages, UpsertFacts
from blotter.streaming.job import StreamJob
from blotter.streaming.replay import replay
from blotter.taxonomy.offense_map import seeded


def stream_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten incoming pages into a raw zone, record malformed pages separately, and list the landed records."""
    job = LandPages(new_scratch_folder(spark, "stream"))
    return replay(
        job,
        {"responses": Snapshot(spark, data_dir).responses()},
        "fetched_at",
        LOAD_DATES,
    )


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the five raw streams into a fact table, applying corrections regardless of how late they arrive."""
    snapshot = Snapshot(spark, data_dir)
    job = UpsertFacts(
        new_scratch_folder(spark, "stream"), seeded(snapshot.offense_map())
    )
    return _replay_raw(job, snapshot, *FEEDS).selectExpr(*FACT_COLUMNS)


def stream_corrected_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain moco's daily counts per district as corrections change incident dates and districts."""
    return _replay_raw(
        CorrectedDailyCounts(new_scratch_folder(spark, "stream")),
        Snapshot(spark, data_dir),
        MOCO,
    )


def stream_drop_overlap_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pwc records repeated by the seven-day overlap between extracts."""
    return _replay_raw(
        DeduplicateRecords(new_scratch_folder(spark, "stream"), PWC),
        Snapshot(spark, data_dir),
        PWC,
    )


def stream_sliding_hotspots(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Maintain seven-day counts per hexagonal cell, sliding daily."""
    return _replay_incidents(
        SlidingHotspots(new_scratch_folder(spark, "stream")),
        Snapshot(spark, data_dir),
        as_of,
    )


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Raise an alert when a slice's daily count reaches its spike threshold, and update it for late incidents."""
    return _replay_incidents(
        SpikeAlerts(new_scratch_folder(spark, "stream")),
        Snapshot(spark, data_dir),
        as_of,
    )


def stream_address_bursts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Track incident bursts per address, merging bursts when a late incident closes the gap between them."""
    return _replay_incidents(
        AddressBursts(new_scratch_folder(spark, "stream")),
        Snapshot(spark, data_dir),
        as_of,
    )


def _replay_raw(job: StreamJob, snapshot: Snapshot, *feeds: Feed) -> DataFrame:
    return replay(
        job,
        {feed.name: snapshot.raw(feed) for feed in feeds},
        "extract_date",
        LOAD_DATES,
    )


def _replay_incidents(job: StreamJob, snapshot: Snapshot, as_of: datetime) -> DataFrame:
    return replay(
        job,
        {"incidents": filter_plausible_dates(snapshot.facts(), as_of)},
        "loaded_at",
        LOAD_DATES,
    )
