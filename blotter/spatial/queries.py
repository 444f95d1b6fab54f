"""Spatial queries over a snapshot's fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.reports.windows import filter_recent
from blotter.snapshot import SNAPSHOT_TIME, Snapshot
from blotter.spatial.clusters import find_density_clusters, find_hotspot_regions
from blotter.spatial.hotspots import (
    find_emerging_hotspots,
    compute_hotspot_vertices,
    compute_priority_scores,
    sample_points,
)
from blotter.spatial.repeats import count_near_repeats, rank_repeated_addresses


def hex_boundaries(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the six vertices of each hotspot cell, so a map can render it without the grid definition."""
    return compute_hotspot_vertices(Snapshot(spark, data_dir).facts(), as_of)


def emerging_hotspots(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Classify each cell's incident trend by comparing the latest week with the previous eight."""
    return find_emerging_hotspots(Snapshot(spark, data_dir).facts(), as_of)


def priority_cases(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Score the last month's incidents by severity, recency and their cell's incident volume."""
    return compute_priority_scores(Snapshot(spark, data_dir).facts(), as_of)


def sample_map_points(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return a weighted sample of each cell's recent incidents for browser rendering, keeping sparse areas visible."""
    return sample_points(filter_recent(Snapshot(spark, data_dir).facts(), as_of))


def hotspot_regions(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Merge adjacent hotspot cells from the last 90 days into regions, across jurisdiction borders."""
    return find_hotspot_regions(filter_recent(Snapshot(spark, data_dir).facts(), as_of))


def incident_density_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Cluster the last month's incidents by density (DBSCAN), labeling unclustered incidents as noise."""
    return find_density_clusters(
        filter_recent(Snapshot(spark, data_dir).facts(), as_of, days=30)
    )


def repeat_addresses(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rank blocks with repeat incidents in the past year, with their cumulative share of the jurisdiction's total."""
    return rank_repeated_addresses(Snapshot(spark, data_dir).facts(), as_of)


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, count same-category offenses within 250 metres in the preceding two weeks."""
    return count_near_repeats(Snapshot(spark, data_dir).facts())
