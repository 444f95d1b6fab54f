"""Tests for the H3 grid against published cell IDs and invariants of any global tessellation."""

import numpy as np
import pytest

from blotter.operators.frames import local_frame
from blotter.publish.queries import export_global_grid_hotspots
from blotter.publish.queries_sql import HEX_HOTSPOTS
from blotter.spatial.global_grid import GlobalGrid
from tests.builders import collect_sorted
from tests.comparison import run_sql

# Examples from the H3 documentation. Cells at odd resolutions are replaced with their parent cell.
KNOWN_CELLS = [
    (37.775938728915946, -122.41795063018799, 8, "8828308281fffff"),
    (37.3615593, -122.0553238, 6, "86283472fffffff"),
    (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
    (45.0, 40.0, 2, "822d57fffffffff"),
]

PENTAGON_BASE_CELLS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}


def assign_cells(spark, grid, points):
    cells_df = grid.with_cells(
        local_frame(spark, "latitude double, longitude double", points).repartition(2)
    )
    return cells_df.withColumn("hex", grid.cell_id())


def generate_global_points(count):
    steps = np.arange(count) + 0.5
    return np.stack(
        [
            np.degrees(np.arcsin(2 * steps / count - 1)),
            steps * 137.50776405 % 360 - 180,
        ],
        1,
    ).tolist()


def unit_vectors(points):
    latitude, longitude = np.radians(points).T
    return np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ],
        -1,
    )


@pytest.mark.parametrize(("latitude", "longitude", "resolution", "cell"), KNOWN_CELLS)
def test_cell_ids_match_published_examples(
    spark, latitude, longitude, resolution, cell
):
    assert (
        assign_cells(spark, GlobalGrid(resolution), [(latitude, longitude)]).first().hex
        == cell
    )


def test_grid_has_expected_cell_and_pentagon_counts(spark):
    cells = (
        assign_cells(spark, GlobalGrid(2), generate_global_points(40_000))
        .select("h3")
        .distinct()
        .collect()
    )
    base_cells, child_counts = np.unique(
        [cell.h3 >> 45 & 127 for cell in cells], return_counts=True
    )
    assert base_cells.tolist() == list(range(122))
    assert child_counts.tolist() == [
        41 if base_cell in PENTAGON_BASE_CELLS else 49 for base_cell in range(122)
    ]


def test_every_point_lies_inside_its_cell_boundary(spark):
    grid = GlobalGrid()
    cells_df = assign_cells(spark, grid, generate_global_points(3_000)).select(
        "latitude", "longitude", grid.outline()
    )
    for *point, boundary in cells_df.collect():
        vertices = unit_vectors(boundary)
        inward_normals = np.cross(vertices, np.roll(vertices, -1, 0))
        edge_distances_km = (
            6371
            * inward_normals
            @ unit_vectors(point)
            / np.linalg.norm(inward_normals, axis=1)
        )
        assert len(boundary) == 6
        assert -0.001 < edge_distances_km.min() and edge_distances_km.max() < 1.1


def test_global_and_planar_grids_have_equal_incident_totals(spark, data_dir):
    totals_df = (
        export_global_grid_hotspots(spark, data_dir)
        .groupBy("window_days")
        .sum("incident_count")
    )
    expected = run_sql(
        f"SELECT window_days, sum(incident_count) FROM ({HEX_HOTSPOTS}) GROUP BY 1 ORDER BY 1",
        data_dir,
    )
    assert collect_sorted(totals_df) == [
        tuple(row.values()) for row in expected.to_pylist()
    ]
