"""Data quality audits run against a snapshot. Any output files are written to a new scratch folder."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.quality.facts import find_coverage_gaps, reconcile_facts
from blotter.quality.raw import count_late_arrivals, detect_schema_drift
from blotter.quality.revisions import compare_daily_counts, build_revision_history
from blotter.quality.upkeep import compact_into, quarantine
from blotter.snapshot import SNAPSHOT_TIME, Snapshot
from blotter.sources.feeds import DC, FEEDS, MOCO
from blotter.sources.raw_zone import RawZone
from blotter.storage.scratch import new_scratch_folder
from blotter.taxonomy.offense_map import seeded
from blotter.warehouse.normalize import build_facts


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw tables without duplicates from overlapping extracts and return row counts before and after."""
    raw_tables = {feed: Snapshot(spark, data_dir).received(feed) for feed in FEEDS}
    return compact_into(raw_tables, RawZone(new_scratch_folder(spark, "compacted")))


def validate_raw_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Quarantine raw rows with an invalid ID, timestamp or location, and list them with their quality flags."""
    return quarantine(
        Snapshot(spark, data_dir).raw_tables(),
        new_scratch_folder(spark, "quarantine"),
        as_of,
    )


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that appeared or disappeared between batches, the first sign of an upstream rename."""
    return detect_schema_drift(Snapshot(spark, data_dir).raw_tables())


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving records each overlap window would miss, to help tune a feed's overlap."""
    return count_late_arrivals(Snapshot(spark, data_dir).raw_tables())


def source_coverage_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report date ranges in which a jurisdiction has no incidents, to detect outages and stale feeds."""
    return find_coverage_gaps(Snapshot(spark, data_dir).facts(), as_of)


def warehouse_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored fact table with one rebuilt from the raw tables."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile_facts(
        snapshot.facts(),
        build_facts(snapshot.raw_tables(), seeded(snapshot.offense_map())),
    )


def incident_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each dc incident after every batch that changed it."""
    return build_revision_history(Snapshot(spark, data_dir).raw(DC))


def preliminary_count_revisions(
    spark: SparkSession, data_dir: str, published_on: date = date(2026, 5, 31)
) -> DataFrame:
    """Report how late arrivals and corrections have changed moco's daily counts since publication."""
    return compare_daily_counts(Snapshot(spark, data_dir).raw(MOCO), published_on)
