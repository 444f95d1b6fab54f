"""Export jobs that run on a snapshot. Each writes to a new scratch folder and reads its output back."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from blotter.publish import datasets
from blotter.publish.email import Outbox
from blotter.publish.packing import unpack
from blotter.publish.share_card import share_card
from blotter.publish.site import Site, export_site
from blotter.reports.brief import Brief
from blotter.snapshot import SNAPSHOT_TIME, Snapshot
from blotter.spatial.global_grid import GlobalGrid
from blotter.storage.scratch import new_scratch_folder

# Three daily email runs, plus an extra run at noon on the last day.
EMAIL_RUNS = tuple(SNAPSHOT_TIME - timedelta(hours=hours) for hours in (48, 24, 6, 0))


def export_site_datasets(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish all six datasets and return the row count, incident count and size in bytes of each."""
    site = export_site(
        Snapshot(spark, data_dir).facts(), new_scratch_folder(spark, "site").path, as_of
    )
    return site.measure(datasets.site_datasets())


def export_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish the home page's totals, recent counts, week-over-week change and percentage of missing coordinates."""
    return _round_trip(Snapshot(spark, data_dir), as_of, datasets.Summary())


def export_recent_incidents(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish the last 90 days of incidents."""
    return _round_trip(Snapshot(spark, data_dir), as_of, datasets.Incidents())


def export_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish daily counts per jurisdiction and category over the full history."""
    return _round_trip(Snapshot(spark, data_dir), as_of, datasets.Trends())


def export_heatmap(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish counts by weekday and hour for the last 90 days."""
    return _round_trip(Snapshot(spark, data_dir), as_of, datasets.Heatmap())


def export_hex_hotspots(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish the 7- and 30-day hotspots on the flat regional grid."""
    return _round_trip(Snapshot(spark, data_dir), as_of, datasets.Hexes()).selectExpr(
        "window_days",
        "bigint(split_part(hex, ':', 1)) AS q",
        "bigint(split_part(hex, ':', 2)) AS r",
        "* EXCEPT (window_days, hex)",
    )


def export_global_grid_hotspots(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish hotspots with H3 resolution 8 cell IDs and boundaries, so they can be joined to external map data."""
    hexes = datasets.Hexes(GlobalGrid())
    folder = (
        _publish_datasets(Snapshot(spark, data_dir), as_of, [hexes]).current_release()
        / hexes.name
    )
    return hexes.read(folder).join(hexes.read_boundaries(folder), "hex")


def export_daily_digest(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish the daily brief as one nested document."""
    return _round_trip(Snapshot(spark, data_dir), as_of, datasets.Digest())


def digest_email_outbox(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = EMAIL_RUNS
) -> DataFrame:
    """Run the email job for each of `run_times` against a shared outbox and return the queued messages."""
    facts = Snapshot(spark, data_dir).facts()
    outbox = Outbox(new_scratch_folder(spark, "outbox"))
    for as_of in run_times:
        outbox.queue(facts, as_of)
    return outbox.read()


def daily_share_card(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Render the SVG share card for the latest data date."""
    return share_card(Brief.of(Snapshot(spark, data_dir).facts(), as_of).digest())


def unpack_published_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse published incident files into rows with named, typed columns."""
    return unpack(
        Snapshot(spark, data_dir).published_files().drop("published_at"),
        datasets.INCIDENT_COLUMNS,
    )


def _publish_datasets(
    snapshot: Snapshot, as_of: datetime, selected_datasets: Sequence[datasets.Dataset]
) -> Site:
    site = Site(new_scratch_folder(snapshot.spark, "site"))
    site.publish(snapshot.facts(), as_of, selected_datasets)
    return site


def _round_trip(
    snapshot: Snapshot, as_of: datetime, dataset: datasets.Dataset
) -> DataFrame:
    return _publish_datasets(snapshot, as_of, [dataset]).read(dataset)
