"""Detect spatial clusters of arbitrary shape and size using connected components."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    median,
    min_by,
    struct,
    when,
)

from blotter.functions.geometry import (
    HEX_NEIGHBOR_OFFSETS,
    has_valid_coordinates,
    project_to_km,
)
from blotter.operators.components import connected_components
from blotter.operators.joins import join_group_attributes, broadcast_if_small
from blotter.operators.proximity import (
    POINT_COLUMNS,
    GRID_CELL_COLUMNS,
    with_grid_cell,
    explode_overlapping_cells,
    search,
)
from blotter.spatial.grid import CELL, FLAT_GRID
from blotter.storage.scratch import checkpoint

MIN_HOT_COUNT = 2

CLUSTER_RADIUS_KM = 0.25
MIN_CORE_NEIGHBORS = 5

# Tile side length as a fraction of the search radius. This keeps the diagonal shorter than the radius and limits
# the search to two tiles in each direction.
_TILE_SIDE = 0.7


def find_hotspot_regions(incidents_df: DataFrame) -> DataFrame:
    """Merge adjacent hot cells into regions, each identified by its minimum cell. Return one row per hot cell.

    A cell is hot if its incident count is at least `MIN_HOT_COUNT` and at least the median across non-empty cells.
    """
    cells_df = checkpoint(
        FLAT_GRID.with_cells(incidents_df)
        .groupBy(*CELL)
        .agg(count("*").alias("incident_count"))
    )
    threshold = max(
        cells_df.agg(median("incident_count")).first()[0] or 0, MIN_HOT_COUNT
    )
    q, r = map(col, CELL)
    hot_cells_df = cells_df.filter(col("incident_count") >= threshold).withColumn(
        "node", _node_id(q, r)
    )

    self_and_neighbors = array(
        *(_node_id(q + dq, r + dr) for dq, dr in [(0, 0), *HEX_NEIGHBOR_OFFSETS])
    )
    edges_df = hot_cells_df.withColumn("neighbor", explode(self_and_neighbors)).join(
        hot_cells_df.select(col("node").alias("neighbor")), "neighbor", "left_semi"
    )
    members_df = hot_cells_df.join(connected_components(edges_df), "node")
    regions_df = members_df.groupBy("component").agg(
        min_by("q", "node").alias("region_q"),
        min_by("r", "node").alias("region_r"),
        count("*").alias("region_cells"),
        F.sum("incident_count").alias("region_incidents"),
    )
    return join_group_attributes(
        members_df, regions_df, ["component"], spread_by=["node"]
    ).drop("component", "node")


def find_density_clusters(
    incidents_df: DataFrame,
    radius_km: float = CLUSTER_RADIUS_KM,
    min_neighbors: int = MIN_CORE_NEIGHBORS,
) -> DataFrame:
    """Run exact DBSCAN and return each geolocated incident's `neighbor_count`, `role` and `cluster_key`.

    The cluster key is the minimum incident key among its core incidents; border incidents join the neighboring
    cluster with the lowest key. Points are deduplicated first. Core points are then grouped into tiles small
    enough that all points in a tile are neighbors, which bounds the graph's degree regardless of point density.
    """
    geolocated_df = incidents_df.filter(has_valid_coordinates()).select(
        "incident_key", *POINT_COLUMNS
    )
    points_df = checkpoint(
        geolocated_df.groupBy(*POINT_COLUMNS).agg(
            count("*").alias("count"), F.min("incident_key").alias("lowest_key")
        )
    )
    probes_df = _as_probes(points_df)
    sources_df = _as_sources(points_df)
    neighbor_counts_df = checkpoint(
        search(
            explode_overlapping_cells(probes_df, radius_km),
            with_grid_cell(sources_df, radius_km),
            GRID_CELL_COLUMNS,
            radius_km,
        )
        .groupBy("probe")
        .agg(F.sum("count").alias("neighbor_count"))
        .select("probe.*", "neighbor_count")
        .withColumn(
            "core_tile",
            when(col("neighbor_count") >= min_neighbors, _tile_id(radius_km)),
        )
    )
    core_points_df = neighbor_counts_df.filter("core_tile IS NOT NULL")
    reachable_df = checkpoint(
        _find_reachable_tiles(neighbor_counts_df, core_points_df, radius_km)
    )
    clustered_df = (
        join_group_attributes(
            reachable_df,
            _cluster_tiles(core_points_df, reachable_df),
            ["node"],
            spread_by=POINT_COLUMNS,
        )
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("cluster_key").alias("cluster_key"))
    )
    role = (
        when(isnotnull("core_tile"), "core")
        .when(isnotnull("cluster_key"), "border")
        .otherwise("noise")
    )
    roles_df = neighbor_counts_df.join(clustered_df, POINT_COLUMNS, "left").select(
        *POINT_COLUMNS, "neighbor_count", role.alias("role"), "cluster_key"
    )
    return join_group_attributes(
        geolocated_df, roles_df, POINT_COLUMNS, spread_by=["incident_key"]
    ).drop(*POINT_COLUMNS)


def _tile_id(radius_km: float) -> Column:
    return _node_id(*(floor(km / (_TILE_SIDE * radius_km)) for km in project_to_km()))


def _as_probes(points_df: DataFrame) -> DataFrame:
    """Convert points to search probes. Time bounds are set to 0 because the search is purely spatial."""
    return points_df.withColumns({"probe": struct("*"), "start": lit(0), "end": lit(0)})


def _as_sources(points_df: DataFrame) -> DataFrame:
    return points_df.withColumns({"source": struct(*POINT_COLUMNS), "instant": lit(0)})


def _find_reachable_tiles(
    points_df: DataFrame, core_points_df: DataFrame, radius_km: float
) -> DataFrame:
    """Pair each point with the tiles (`node`) that have a core point in range. Core points probe only higher tile IDs."""
    tile_offsets = array(
        *(_node_id(lit(dx), lit(dy)) for dx, dy in product(range(-2, 3), repeat=2))
    )
    sources_df = _as_sources(core_points_df).withColumnRenamed("core_tile", "node")
    candidates_df = (
        points_df.select(
            *POINT_COLUMNS, "core_tile", explode(tile_offsets).alias("step")
        )
        .select(
            *POINT_COLUMNS,
            "core_tile",
            (_tile_id(radius_km) + col("step")).alias("node"),
        )
        .filter("core_tile IS NULL OR node > core_tile")
        .join(
            broadcast_if_small(sources_df.select("node").distinct()),
            "node",
            "left_semi",
        )
    )
    matches_df = search(
        _as_probes(candidates_df), sources_df, ["node"], radius_km
    ).select("probe.*")
    return matches_df.unionByName(
        core_points_df.selectExpr(*POINT_COLUMNS, "core_tile", "core_tile AS node")
    )


def _cluster_tiles(core_points_df: DataFrame, reachable_df: DataFrame) -> DataFrame:
    """Assign a `cluster_key` to each tile (`node`) based on point-to-tile reachability."""
    edges_df = (
        reachable_df.filter("core_tile <= node")
        .select("node", col("core_tile").alias("neighbor"))
        .distinct()
    )
    components_df = connected_components(edges_df)
    cluster_keys_df = (
        core_points_df.groupBy(col("core_tile").alias("node"))
        .agg(F.min("lowest_key").alias("lowest_key"))
        .join(components_df, "node")
        .groupBy("component")
        .agg(F.min("lowest_key").alias("cluster_key"))
    )
    return join_group_attributes(
        components_df, cluster_keys_df, ["component"], spread_by=["node"]
    ).drop("component")


def _node_id(grid_x: Column, grid_y: Column) -> Column:
    """Pack two grid coordinates into one order-preserving integer. Assumes the grid has fewer than 2^31 rows."""
    return grid_x * 2**32 + grid_y
