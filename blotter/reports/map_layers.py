"""Legends, bounding boxes and playback frames for the map."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    to_date,
    zeroifnull,
)

from blotter.functions.calendar import in_date_range, days_before
from blotter.functions.conditions import first_match, sum_if
from blotter.functions.labels import (
    CATEGORIES,
    category_description,
    category_label,
    category_order,
)
from blotter.operators.frames import local_frame, numbered
from blotter.reports.browse import filter_geolocated
from blotter.reports.windows import occurred_since, filter_recent

# Options for the map's date range and severity filters.
RANGE_DAYS = (1, 7, 30, 90)
MIN_SEVERITIES = (1, 4, 7)

PLAYBACK_FRAMES = 30


def build_legends(
    facts: DataFrame,
    as_of: datetime,
    ranges: Sequence[int] = RANGE_DAYS,
    severities: Sequence[int] = MIN_SEVERITIES,
) -> DataFrame:
    """Compute category counts, the total and the bounding box for each date range and minimum severity.

    Incidents are pre-aggregated once by the narrowest range that contains them, then rolled up for each view.
    """
    view_keys = ["range_days", "min_severity"]
    bounds = {"south": (F.min, "latitude"), "north": (F.max, "latitude")}
    bounds |= {"west": (F.min, "longitude"), "east": (F.max, "longitude")}
    narrowest_range = first_match(
        (occurred_since(as_of, days), days) for days in sorted(ranges)
    )
    partial_aggregates = (
        filter_recent(facts, as_of, max(ranges))
        .dropna(subset=["latitude", "longitude"])
        .groupBy(
            narrowest_range.alias("narrowest"), "severity_weight", "offense_category"
        )
        .agg(
            count("*").alias("incidents"),
            *(agg_fn(axis).alias(bound) for bound, (agg_fn, axis) in bounds.items()),
        )
        .withColumn("range_days", explode(lit(list(ranges))))
        .withColumn("min_severity", explode(lit(list(severities))))
        .filter("narrowest <= range_days AND severity_weight >= min_severity")
    )
    all_views = local_frame(
        facts.sparkSession,
        "range_days int, min_severity int",
        product(ranges, severities),
    )
    return (
        partial_aggregates.unionByName(all_views, allowMissingColumns=True)
        .groupBy(*view_keys)
        .agg(
            *(
                sum_if(col("offense_category") == code, "incidents").alias(code)
                for code in CATEGORIES
            ),
            zeroifnull(F.sum("incidents")).alias("shown_total"),
            *(agg_fn(bound).alias(bound) for bound, (agg_fn, _) in bounds.items()),
        )
        .unpivot(
            [*view_keys, "shown_total", *bounds],
            list(CATEGORIES),
            "offense_category",
            "incident_count",
        )
        .select(
            *view_keys, "offense_category", "incident_count", "shown_total", *bounds
        )
    )


def build_category_guide(incidents: DataFrame) -> DataFrame:
    """Return the label, description and count of each category in `incidents`, numbered in display order."""
    category = col("offense_category")
    category_counts = incidents.groupBy(category).agg(
        category_label(category).alias("label"),
        category_description(category).alias("description"),
        count("*").alias("incident_count"),
    )
    return numbered(category_counts, [category_order(category), category])


def assign_playback_frames(
    incidents: DataFrame, num_frames: int = PLAYBACK_FRAMES
) -> DataFrame:
    """Assign geolocated incidents to daily playback frames ending on the latest incident date."""
    occurred_at = col("occurred_at")
    end_date = incidents.agg(F.max(occurred_at).cast("date")).first()[0]
    playback_incidents = (
        filter_geolocated(incidents)
        .filter(
            in_date_range(
                occurred_at, end_date - timedelta(days=num_frames - 1), end_date
            )
            if end_date
            else lit(False)
        )
        .withColumns(
            {
                "frame_no": num_frames - 1 - days_before(end_date, occurred_at),
                "frame_date": to_date(occurred_at),
            }
        )
    )
    frame_totals = playback_incidents.groupBy("frame_no").agg(
        count("*").alias("frame_total")
    )
    return playback_incidents.join(broadcast(frame_totals), "frame_no").select(
        "incident_key",
        "frame_no",
        "frame_date",
        "frame_total",
        "offense_category",
        "latitude",
        "longitude",
    )
