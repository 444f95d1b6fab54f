"""Repeat and near-repeat analysis: incidents at the same address, or close in space and time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, zeroifnull

from blotter.functions.calendar import MICROSECOND, in_date_range, from_epoch_micros
from blotter.functions.text import address_key
from blotter.operators.frames import union_all
from blotter.operators.proximity import (
    POINT_COLUMNS,
    GRID_CELL_COLUMNS,
    SpatiotemporalIndex,
    with_grid_cell,
    explode_overlapping_cells,
    search,
)
from blotter.operators.ranking import weighted_mode, rank_within_groups

REPEAT_DAYS = 365

NEAR_REPEAT_RADIUS_KM = 0.25
NEAR_REPEAT_WINDOW = timedelta(days=14)


def rank_repeated_addresses(
    facts: DataFrame, as_of: datetime, days: int = REPEAT_DAYS
) -> DataFrame:
    """Rank each jurisdiction's addresses with more than one incident.

    `cumulative_share` is the fraction of the jurisdiction's incidents at this address and all higher-ranked ones.
    Incidents are pre-aggregated by raw address to avoid normalizing the same string for every incident.
    """
    today = as_of.date()
    totals = F.sum("incident_count").alias("incident_count"), F.sum(
        "severity_sum"
    ).alias("severity_sum")
    addresses = (
        facts.filter(
            in_date_range(col("occurred_at"), today - timedelta(days=days - 1), today)
        )
        .filter(col("block_address").rlike(r"[^ \t\r\n]"))
        .groupBy("block_address", "jurisdiction", "offense_category")
        .agg(
            count("*").alias("incident_count"),
            F.sum("severity_weight").alias("severity_sum"),
        )
        .groupBy(
            address_key(col("block_address")).alias("address"),
            "jurisdiction",
            "offense_category",
        )
        .agg(*totals)
        .groupBy("address", "jurisdiction")
        .agg(
            *totals,
            weighted_mode(col("offense_category"), col("incident_count")).alias(
                "top_category"
            ),
        )
    )
    return (
        rank_within_groups(
            addresses,
            ["jurisdiction"],
            [desc("incident_count"), "address"],
            weight="incident_count",
        )
        .filter("incident_count > 1")
        .select(
            "jurisdiction",
            "address",
            "incident_count",
            "severity_sum",
            "top_category",
            "position",
            (col("running_weight") / col("group_weight")).alias("cumulative_share"),
        )
    )


def count_near_repeats(
    facts: DataFrame,
    radius_km: float = NEAR_REPEAT_RADIUS_KM,
    window: timedelta = NEAR_REPEAT_WINDOW,
) -> DataFrame:
    """For each geolocated incident, count strictly earlier same-category incidents within the radius and window."""
    index = SpatiotemporalIndex.of(facts, ["offense_category"])
    probes = index.probes(-window, -MICROSECOND, window)
    sources = index.sources(window)
    join_keys = ["era", *index.kind]
    nearby_matches = search(
        explode_overlapping_cells(probes, radius_km),
        with_grid_cell(sources, radius_km),
        GRID_CELL_COLUMNS + join_keys,
        radius_km,
    )
    same_point_matches = search(
        probes, sources, POINT_COLUMNS + join_keys, radius_km
    ).selectExpr("probe", "count AS same_point")
    counts = (
        union_all(
            [
                nearby_matches.select("probe", "count", "last.instant"),
                same_point_matches,
            ],
            pad=True,
        )
        .groupBy("probe")
        .agg(
            F.sum("count").alias("priors"),
            F.sum("same_point").alias("same_point"),
            F.max("instant").alias("latest"),
        )
        .select("probe.*", "priors", "same_point", "latest")
    )
    return index.per_incident(counts, "left").select(
        "incident_key",
        zeroifnull("priors").alias("prior_count"),
        zeroifnull("same_point").alias("same_point_count"),
        from_epoch_micros(col("latest")).alias("latest_prior_at"),
    )
