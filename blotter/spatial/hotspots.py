"""Counts, trends, scores and samples per hexagonal cell."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log2,
    posexplode,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.functions.calendar import in_date_range, days_before, timestamp_ntz_literal
from blotter.functions.conditions import first_match, lookup
from blotter.functions.geometry import hex_cell, has_valid_coordinates
from blotter.operators.joins import join_group_attributes
from blotter.operators.ranking import weighted_mode, top_n_per_group
from blotter.reports.signals import DEFAULT_RULE, SignalRule
from blotter.reports.windows import occurred_since, filter_recent
from blotter.spatial.grid import CELL, FLAT_GRID, Grid
from blotter.storage.scratch import checkpoint_measured

HOTSPOT_WINDOWS = (7, 30)

# An exponent below 1 keeps typical cells visible next to the highest-count cell.
INTENSITY_EXPONENT = 0.6

# Minimum weekly incident count for a cell without a usable baseline to qualify as a new hotspot.
NEW_HOTSPOT_COUNT = 5

PRIORITY_DAYS = 30
PRIORITY_HALF_LIFE_DAYS = 7

# Increase in the density bonus each time a cell's incident count doubles.
BONUS_PER_DOUBLING = 0.1

POINTS_PER_CELL = 20


def compute_hotspots(
    facts_df: DataFrame,
    as_of: datetime,
    grid: Grid = FLAT_GRID,
    windows: Sequence[int] = HOTSPOT_WINDOWS,
) -> DataFrame:
    """Compute the incident count, top category and shading `intensity` per `window_days` and cell.

    Each window includes incidents dated at most `window_days` days before the `as_of` date.
    """
    window_days = col("window_days")
    incident_count = col("incident_count")
    cells_df, max_counts = checkpoint_measured(
        grid.with_cells(filter_recent(facts_df, as_of, max(windows)))
        .withColumn("window_days", explode(lit(list(windows))))
        .filter(days_before(as_of.date(), col("occurred_at")) <= window_days)
        .groupBy(window_days, *grid.cell_columns, "offense_category")
        .count()
        .groupBy(window_days, *grid.cell_columns)
        .agg(
            F.sum("count").alias("incident_count"),
            weighted_mode(col("offense_category"), col("count")).alias("top_category"),
        ),
        **{
            f"in_{days}_days": F.max(when(window_days == days, incident_count))
            for days in windows
        },
    )
    max_count = first_match(
        (window_days == days, max_counts[f"in_{days}_days"] or 1) for days in windows
    )
    return cells_df.withColumn(
        "intensity", F.pow(incident_count / max_count, INTENSITY_EXPONENT)
    )


def compute_hotspot_vertices(
    facts_df: DataFrame, as_of: datetime, grid: Grid = FLAT_GRID
) -> DataFrame:
    """Return one row per vertex of each cell that is a hotspot in any window."""
    return (
        grid.with_cells(filter_recent(facts_df, as_of, max(HOTSPOT_WINDOWS)))
        .select(*grid.cell_columns)
        .distinct()
        .withColumn("outline", grid.outline())
        .select(*grid.cell_columns, posexplode("outline").alias("vertex_no", "vertex"))
        .withColumns({"latitude": col("vertex")[0], "longitude": col("vertex")[1]})
        .drop("vertex")
    )


def find_emerging_hotspots(
    facts_df: DataFrame, as_of: datetime, rule: SignalRule = DEFAULT_RULE
) -> DataFrame:
    """Compare each cell's count for the last seven days with its weekly mean over the preceding weeks."""
    today = as_of.date()
    occurred_at = col("occurred_at")
    week_count = col("week_count")
    week_start = today - timedelta(days=6)
    is_this_week = occurred_at >= timestamp_ntz_literal(week_start)
    status = (
        when(
            ~rule.is_thin,
            lookup(
                rule.direction(week_count),
                {"spike": "rising", "lull": "fading"},
                "steady",
            ),
        )
        .when(week_count >= NEW_HOTSPOT_COUNT, "new")
        .otherwise("thin")
    )
    return (
        FLAT_GRID.with_cells(
            facts_df.filter(
                in_date_range(
                    occurred_at, week_start - timedelta(days=rule.lookback_days), today
                )
            )
        )
        .groupBy(*CELL)
        .agg(
            count_if(is_this_week).alias("week_count"),
            count_if(~is_this_week).alias("baseline_total"),
        )
        .withColumns(
            {
                "baseline": rule.baseline,
                "ratio": try_divide(week_count, rule.baseline),
                "status": status,
            }
        )
        .drop("baseline_total")
    )


def compute_priority_scores(facts_df: DataFrame, as_of: datetime) -> DataFrame:
    """Score the last month's incidents as severity times recency decay (one-week half-life) times a density bonus.

    The bonus grows logarithmically with the cell's incident count, so thefts at a mall do not outrank a homicide.
    """
    occurred_at = col("occurred_at")
    is_geolocated = has_valid_coordinates()
    incidents_df = facts_df.filter(
        occurred_since(as_of, PRIORITY_DAYS)
        & (occurred_at <= timestamp_ntz_literal(as_of))
    ).select(
        "incident_key",
        "severity_weight",
        days_before(as_of.date(), occurred_at).alias("age_days"),
        *(
            when(is_geolocated, axis).alias(name)
            for name, axis in zip(CELL, hex_cell(), strict=True)
        ),
    )
    neighbor_counts_df = incidents_df.groupBy(*CELL).agg(
        (count("*") - 1).alias("others")
    )
    recency_decay = F.pow(0.5, col("age_days") / PRIORITY_HALF_LIFE_DAYS)
    density_bonus = 1 + BONUS_PER_DOUBLING * log2(1 + col("cell_incidents"))
    return (
        join_group_attributes(
            incidents_df, neighbor_counts_df, CELL, spread_by=["incident_key"]
        )
        .select(
            "incident_key",
            "severity_weight",
            "age_days",
            zeroifnull("others").alias("cell_incidents"),
        )
        .withColumn("score", col("severity_weight") * recency_decay * density_bonus)
    )


def sample_points(
    incidents_df: DataFrame, max_per_cell: int = POINTS_PER_CELL, seed: int = 0
) -> DataFrame:
    """Sample incidents uniformly within each cell, with weights that sum to the cell's incident count.

    Rows are ordered by a hash of the incident key, so the sample is deterministic across reruns and task retries.
    """
    geolocated_df = FLAT_GRID.with_cells(incidents_df).select(*CELL, "incident_key")
    cell_counts_df = geolocated_df.groupBy(*CELL).agg(
        count("*").alias("cell_incidents")
    )
    sampled_df = top_n_per_group(
        geolocated_df,
        CELL,
        [xxhash64(lit(seed), "incident_key"), "incident_key"],
        max_per_cell,
    )
    weight = col("cell_incidents") / least("cell_incidents", lit(max_per_cell))
    return sampled_df.join(cell_counts_df, CELL).select(
        *CELL,
        col("position").alias("slot"),
        "incident_key",
        "cell_incidents",
        weight.alias("weight"),
    )
