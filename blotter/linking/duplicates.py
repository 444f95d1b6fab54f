"""Detect duplicate incidents near a jurisdiction border that two agencies recorded under different keys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct

from blotter.functions.arithmetic import floor_div
from blotter.functions.calendar import MICROSECOND
from blotter.functions.geometry import distance_km, project_to_km
from blotter.operators.proximity import (
    POINT_COLUMNS,
    GRID_CELL_COLUMNS,
    SpatiotemporalIndex,
    with_grid_cell,
    explode_overlapping_cells,
    filter_border_candidates,
    filter_spatiotemporal_candidates,
    search,
)
from blotter.storage.scratch import checkpoint

DUPLICATE_RADIUS_KM = 0.15
DUPLICATE_WINDOW = timedelta(minutes=60)


def find_probable_duplicates(
    facts: DataFrame,
    radius_km: float = DUPLICATE_RADIUS_KM,
    window: timedelta = DUPLICATE_WINDOW,
) -> DataFrame:
    """Return incidents with a same-category match in another jurisdiction within `radius_km` and `window`.

    Each row includes its `match_count` and best match: the closest in time, with ties broken by lowest key. The
    best match is either the last one at or before the incident's timestamp or the first one after it, so each
    timestamp probes both time ranges for every other jurisdiction nearby. Incidents that are far from all other
    agencies' incidents in space or time are filtered out before the search.
    """
    incidents = facts.select(
        "incident_key",
        "jurisdiction",
        "offense_category",
        "occurred_at",
        *POINT_COLUMNS,
    )
    border_incidents = filter_border_candidates(
        incidents, "jurisdiction", radius_km, ["offense_category"]
    )
    candidates = checkpoint(
        filter_spatiotemporal_candidates(
            border_incidents, "jurisdiction", radius_km, window, ["offense_category"]
        )
    )
    index = SpatiotemporalIndex.of(
        candidates,
        ["offense_category", "jurisdiction"],
        F.min("incident_key").alias("lowest_key"),
    )
    join_keys = [*GRID_CELL_COLUMNS, "era", "offense_category"]
    sources = with_grid_cell(index.sources(window, "lowest_key"), radius_km)
    sources = sources.withColumnRenamed("jurisdiction", "agency")
    probe_ranges = index.probes(-window, timedelta(0), window).union(
        index.probes(MICROSECOND, window, window)
    )
    agencies = sources.select(*join_keys, "agency").distinct()
    probes = checkpoint(
        explode_overlapping_cells(probe_ranges, radius_km)
        .join(agencies, join_keys)
        .filter("agency <> jurisdiction")
    )

    def build_match(side: str) -> Column:
        time_gap = F.abs(col(f"{side}.instant") - col("probe.instant"))
        distance = distance_km(
            *(
                project_to_km(f"{prefix}.latitude", f"{prefix}.longitude")
                for prefix in ("probe", side)
            )
        )
        return struct(
            time_gap.alias("gap"), f"{side}.lowest_key", distance.alias("distance_km")
        )

    matches = (
        search(probes, sources, [*join_keys, "agency"], radius_km)
        .groupBy("probe")
        .agg(
            F.sum("count").alias("match_count"),
            F.min(least(build_match("first"), build_match("last"))).alias("best"),
        )
        .select("probe.*", "match_count", "best")
    )
    return index.per_incident(matches, "inner").select(
        "incident_key",
        "match_count",
        col("best.lowest_key").alias("best_match_key"),
        floor_div(col("best.gap"), timedelta(seconds=1) // MICROSECOND).alias(
            "gap_seconds"
        ),
        "best.distance_km",
    )
