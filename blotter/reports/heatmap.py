"""Heatmaps of incident counts by weekday and time of day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    hour,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    struct,
    zeroifnull,
)

from blotter.functions.calendar import DAYPARTS, daypart, weekday
from blotter.reports.signals import SLICE_COLUMNS
from blotter.reports.windows import RECENT_DAYS, occurred_since

MONDAY_FIRST = [1, 2, 3, 4, 5, 6, 0]


def count_by_weekday_hour(
    facts: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Count incidents since `days` ago, including future ones, by weekday (0 is Sunday), hour, jurisdiction and category."""
    return (
        facts.filter(occurred_since(as_of, days))
        .groupBy(
            weekday(col("occurred_at")).alias("weekday"),
            hour("occurred_at").alias("hour"),
            *SLICE_COLUMNS,
        )
        .agg(F.count("*").alias("incident_count"))
    )


def build_daypart_grids(hourly_counts: DataFrame) -> DataFrame:
    """Aggregate `count_by_weekday_hour` output into a dense weekday-by-daypart grid for each filter combination.

    A null jurisdiction or category marks a rollup over all values. Ties for the busiest or quietest cell go to the
    earliest one, ordered from Monday morning to Sunday night.
    """
    cell_key = struct("weekday", "daypart")
    cells = (
        hourly_counts.withColumn("daypart", daypart(col("hour")))
        .withColumn("jurisdiction", explode(array("jurisdiction", lit(None))))
        .withColumn("offense_category", explode(array("offense_category", lit(None))))
        .groupBy(*SLICE_COLUMNS, cell_key.alias("cell"))
        .agg(F.sum("incident_count").alias("incidents"))
        .groupBy(*SLICE_COLUMNS)
        .agg(
            map_from_entries(collect_list(struct("cell", "incidents"))).alias(
                "occupied"
            )
        )
        .select("*", posexplode(lit(MONDAY_FIRST)).alias("weekday_place", "weekday"))
        .select("*", posexplode(lit(list(DAYPARTS))).alias("daypart_place", "daypart"))
        .withColumn("incident_count", zeroifnull(col("occupied")[cell_key]))
    )
    window = Window.partitionBy(*SLICE_COLUMNS)
    count = col("incident_count")
    tiebreakers = ("weekday_place", "daypart_place")
    return cells.select(
        *SLICE_COLUMNS,
        "weekday",
        "daypart",
        "incident_count",
        (count / F.max(count).over(window)).alias("intensity"),
        (row_number().over(window.orderBy(count.desc(), *tiebreakers)) == 1).alias(
            "is_busiest"
        ),
        (row_number().over(window.orderBy(count, *tiebreakers)) == 1).alias(
            "is_quietest"
        ),
    )
