"""A planar projection of the region in kilometers, and a hexagonal grid built on it.

Cells are pointy-top hexagons of 0.74 km², indexed by axial coordinates (q, r). They are coarse enough not to
imply more precision than a block-level location has. For cell IDs that external tools support, see
`spatial.global_grid`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import array, col, cos, floor, lit, sin, sqrt, transform

from blotter.functions.arithmetic import round_half_up

KM_PER_DEGREE_LONGITUDE = 86.6
KM_PER_DEGREE_LATITUDE = 111.2

# Bounding box of the five jurisdictions.
REGION_LATITUDES = (38, 40)
REGION_LONGITUDES = (-78, -76)

HEX_EDGE_KM = 0.534
HEX_WIDTH_KM = HEX_EDGE_KM * math.sqrt(3)
HEX_ROW_KM = HEX_EDGE_KM * 1.5
HEX_AREA_KM2 = round(HEX_WIDTH_KM * HEX_ROW_KM, 2)

# Axial (q, r) offsets to three of a cell's neighbors; negate them for the other three.
HEX_NEIGHBOR_OFFSETS = ((1, 0), (0, 1), (1, -1))

VERTEX_DECIMAL_PLACES = 5


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are in range. Null, NaN and infinite values are invalid."""
    return col("latitude").between(-90.0, 90.0) & col("longitude").between(
        -180.0, 180.0
    )


def outside_region(latitude: Column, longitude: Column) -> Column:
    """Check whether either coordinate is outside the region's bounding box."""
    return ~latitude.between(*REGION_LATITUDES) | ~longitude.between(*REGION_LONGITUDES)


def project_to_km(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> tuple[Column, Column]:
    """Project latitude and longitude columns to planar (x, y) coordinates, in kilometers east and north."""
    return col(lon_col) * KM_PER_DEGREE_LONGITUDE, col(lat_col) * KM_PER_DEGREE_LATITUDE


def distance_km(
    point_a: tuple[Column, Column], point_b: tuple[Column, Column]
) -> Column:
    """Return the Euclidean distance between two points from `project_to_km`."""
    dx = point_a[0] - point_b[0]
    dy = point_a[1] - point_b[1]
    return sqrt(dx * dx + dy * dy)


def nearest_hexagon(x: Column, y: Column) -> tuple[Column, Column]:
    """Return the axial (q, r) of the nearest center ``(q + r / 2, r * sqrt(3) / 2)`` on a unit-spaced lattice.

    Three families of parallel lines divide each hexagon into six triangles. The point's strip index in each
    family identifies its triangle, and therefore its hexagon.
    """
    scaled_y = y * math.sqrt(3)
    vertical_strip = floor(2 * x)
    falling_strip = floor(scaled_y + x)
    rising_strip = floor(scaled_y - x)
    r = floor((falling_strip + rising_strip + 2) / 3)
    return floor((vertical_strip + falling_strip + 2) / 3) - r, r


def hex_cell() -> tuple[Column, Column]:
    """Return the axial (q, r) of the cell whose center is nearest to a row's `latitude` and `longitude`."""
    x, y = project_to_km()
    return nearest_hexagon(x / HEX_WIDTH_KM, y / HEX_WIDTH_KM)


def hex_outline(q: Column, r: Column) -> Column:
    """Return a cell's six vertices as [latitude, longitude] pairs, counterclockwise from the northeast."""

    def compute_vertex(angle: Column) -> Column:
        x = HEX_WIDTH_KM * (q + r / 2) + HEX_EDGE_KM * cos(angle)
        y = HEX_ROW_KM * r + HEX_EDGE_KM * sin(angle)
        latitude = y / KM_PER_DEGREE_LATITUDE
        longitude = x / KM_PER_DEGREE_LONGITUDE
        return array(
            round_half_up(latitude, VERTEX_DECIMAL_PLACES),
            round_half_up(longitude, VERTEX_DECIMAL_PLACES),
        )

    return transform(
        lit([math.radians(degrees) for degrees in range(30, 360, 60)]), compute_vertex
    )
