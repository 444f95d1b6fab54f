"""H3 global grid implemented without a native library. Cell IDs serve as join keys for external map data.

Cells are assigned using only Spark expressions. NumPy is used for cell boundaries, which are computed once per cell.
"""

from __future__ import annotations

import cmath
import math
import sys
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    arrow_udf,
    call_function,
    col,
    concat,
    conv,
    cos,
    lit,
    lower,
    ltrim,
    pmod,
    radians,
    rpad,
    shiftleft,
    sin,
    substring,
)

from blotter.functions.geometry import (
    VERTEX_DECIMAL_PLACES,
    has_valid_coordinates,
    nearest_hexagon,
)
from blotter.operators.frames import computed_once
from blotter.spatial import icosahedron
from blotter.spatial.icosahedron import DIGITS, SIXTH_TURN, placements, to_sphere

# H3 index layout, from the high bits: mode (1), resolution, base cell, and 15 octal digits padded with 7s.
_CELL_MODE = 1 << 59
_RESOLUTION_SHIFT = 52
_BASE_CELL_SHIFT = 45
_DIGIT_SLOTS = 15

# Offset from a cell's center to each child, indexed by digit.
_DIGIT_OFFSETS = np.array(
    [0, *(SIXTH_TURN ** DIGITS.index(str(digit)) for digit in range(1, 7))]
)

# The lattice gets seven times finer every two resolutions. This is the scale and rotation of the intermediate one.
_COARSE_STEP = 2 + SIXTH_TURN

# Maximum distance, in lattice steps, from a face's center to any base cell that overlaps the face.
_REACH = 2

# Pickle this module by value so executors can run its UDF without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class GlobalGrid:
    """H3 grid at an even resolution. Cells average 0.74 square kilometers at resolution 8."""

    resolution: int = 8

    cell_columns = ("h3",)

    def __post_init__(self) -> None:
        if self.resolution not in range(2, _DIGIT_SLOTS, 2):
            raise ValueError("the resolution must be even, from 2 to 14")

    @property
    def description(self) -> dict[str, str | int]:
        """Grid metadata included in published files."""
        return {"grid": "h3", "resolution": self.resolution}

    def with_cells(self, incidents_df: DataFrame) -> DataFrame:
        """Filter to incidents with valid coordinates and add their cell index as `h3`."""
        lattice_df = self._on_lattice(
            incidents_df.filter(has_valid_coordinates())
        ).withColumn("digits", lit(""))
        grandparent_exprs = _to_grandparent()
        for _ in range(self.resolution // 2):
            lattice_df = lattice_df.withColumns(grandparent_exprs)
        return computed_once(lattice_df, {"h3": self._index()}).select(
            *incidents_df.columns, "h3"
        )

    def cell_id(self) -> Column:
        """Format the index as a standard H3 hexadecimal string."""
        return lower(F.hex("h3"))

    def outline(self) -> Column:
        """Return the cell's vertices in counterclockwise order."""
        origins = _compute_origins()
        resolution = self.resolution

        def compute_boundaries(indexes: pa.Array) -> pa.Array:
            return pa.array(
                _compute_vertices(indexes.to_numpy(), resolution, origins).tolist()
            )

        return array_distinct(
            arrow_udf(compute_boundaries, "array<array<double>>")("h3")
        )

    def _on_lattice(self, points_df: DataFrame) -> DataFrame:
        """Project each point onto the nearest icosahedron `face` (gnomonic projection) and find its hexagon."""
        latitude = radians("latitude")
        longitude = radians("longitude")
        unit_vector = {
            "unit_x": cos(latitude) * cos(longitude),
            "unit_y": cos(latitude) * sin(longitude),
            "unit_z": sin(latitude),
        }
        x, y, z, face, dot_products = map(col, [*unit_vector, "face", "closeness"])

        def project_onto(axes: np.ndarray) -> Column:
            dx, dy, dz = (lit(values)[face] for values in axes.T)
            return (
                (x * dx + y * dy + z * dz)
                * (7 ** (self.resolution // 2) / icosahedron.SPACING)
                / dot_products[face]
            )

        q, r = nearest_hexagon(col("face_x"), col("face_y"))
        return (
            points_df.withColumns(unit_vector)
            .withColumn(
                "closeness",
                array(
                    *(x * a + y * b + z * c for a, b, c in icosahedron.CENTERS.tolist())
                ),
            )
            .withColumn(
                "face", array_position(dot_products, array_max(dot_products)) - 1
            )
            .withColumns(
                {
                    "face_x": project_onto(icosahedron.REAL_AXES),
                    "face_y": project_onto(icosahedron.IMAGINARY_AXES),
                }
            )
            .transform(computed_once, {"cell_q": q, "cell_r": r})
        )

    def _index(self) -> Column:
        """Build the H3 index from the base cell's position on a face and the face-relative digits."""
        side = 2 * _REACH + 1
        base_cells = np.zeros((len(icosahedron.FACES), side, side), dtype=np.int64)
        rotations = np.zeros(base_cells.shape, dtype="U7")
        for placement in placements():
            q, r = _to_axial(placement.place)
            base_cells[placement.face, q + _REACH, r + _REACH] = placement.base_cell
            rotations[placement.face, q + _REACH, r + _REACH] = "".join(
                map(str, placement.turns)
            )

        lookup_index = (
            (col("face") * side + col("cell_q") + _REACH) * side
            + col("cell_r")
            + _REACH
        )
        leading_digit = rpad(ltrim("digits", lit("0")), 1, "0").cast("int")
        rotation_count = substring(
            lit(rotations.ravel())[lookup_index], leading_digit + 1, 1
        ).cast("int")
        rotated_digits = call_function(
            "translate",
            "digits",
            lit(DIGITS),
            substring(lit(DIGITS * 2), rotation_count + 1, 6),
        )
        return (
            (_CELL_MODE | self.resolution << _RESOLUTION_SHIFT)
            + shiftleft(lit(base_cells.ravel())[lookup_index], _BASE_CELL_SHIFT)
            + conv(rpad(rotated_digits, _DIGIT_SLOTS, "7"), 8, 10).cast("bigint")
        )


def _to_grandparent() -> dict[str, Column]:
    """Return column expressions that move a cell up two resolutions and prepend the two corresponding digits.

    A cell's coordinates modulo 7 identify which grandchild it is; subtracting that offset locates the grandparent.
    """
    offsets = np.zeros((2, 7, 7), dtype=np.int64)
    digits = np.zeros((7, 7), dtype="U2")
    for coarse_digit, fine_digit in product(range(7), repeat=2):
        q, r = _to_axial(
            _DIGIT_OFFSETS[coarse_digit] * _COARSE_STEP + _DIGIT_OFFSETS[fine_digit]
        )
        offsets[:, q % 7, r % 7], digits[q % 7, r % 7] = (
            q,
            r,
        ), f"{coarse_digit}{fine_digit}"
    grandchild_index = pmod("cell_q", 7) * 7 + pmod("cell_r", 7)
    grandparent_coords = {
        axis: ((col(axis) - lit(offset.ravel())[grandchild_index]) / 7).cast("bigint")
        for axis, offset in zip(("cell_q", "cell_r"), offsets, strict=True)
    }
    return {
        **grandparent_coords,
        "digits": concat(lit(digits.ravel())[grandchild_index], "digits"),
    }


def _to_axial(point: complex) -> tuple[int, int]:
    """Convert a lattice point to axial coordinates such that ``point = q + r * SIXTH_TURN``."""
    r = round(point.imag / SIXTH_TURN.imag)
    return round(point.real - r / 2), r


def _compute_origins() -> np.ndarray:
    """Build a lookup of each subtree's primary face, position and rotation, by base cell and leading non-zero digit."""
    fields = [
        ("face", int),
        ("place", complex),
        ("rotation", complex),
        ("off_center", float),
    ]
    origins = np.zeros((icosahedron.BASE_CELL_COUNT, 7), dtype=fields)
    origins["off_center"] = np.inf
    for placement in placements():
        for digit, rotation_count in enumerate(placement.turns):
            rotated_digit = (
                int(DIGITS[(DIGITS.index(str(digit)) + rotation_count) % 6])
                if digit
                else 0
            )
            center_distance = abs(placement.place + 0.1 * _DIGIT_OFFSETS[digit])
            if (
                center_distance
                < origins[placement.base_cell, rotated_digit]["off_center"]
            ):
                origins[placement.base_cell, rotated_digit] = (
                    placement.face,
                    placement.place,
                    SIXTH_TURN**-rotation_count,
                    center_distance,
                )
    return origins


def _compute_vertices(
    indexes: np.ndarray, resolution: int, origins: np.ndarray
) -> np.ndarray:
    """Return six [latitude, longitude] vertices per cell. For pentagons, two of the vertices coincide."""
    levels = np.arange(resolution)
    digits = indexes[:, None] >> 3 * (_DIGIT_SLOTS - 1 - levels) & 7
    leading_digits = digits[np.arange(len(digits)), (digits > 0).argmax(1)]
    origin = origins[indexes >> _BASE_CELL_SHIFT & 127, leading_digits]

    step_sizes = np.where(levels % 2, 1, _COARSE_STEP) / 7.0 ** (levels // 2 + 1)
    hexagon = np.array(
        [
            cmath.rect(1 / math.sqrt(3), math.radians(angle))
            for angle in range(30, 360, 60)
        ]
    )
    offsets = (_DIGIT_OFFSETS[digits] @ step_sizes)[:, None] + hexagon * step_sizes[-1]
    face_coords = origin["place"][:, None] + origin["rotation"][:, None] * offsets
    x, y, z = to_sphere(origin["face"].repeat(6), face_coords.ravel()).T
    return (
        np.degrees(np.stack([np.arcsin(z), np.arctan2(y, x)], 1))
        .round(VERTEX_DECIMAL_PLACES)
        .reshape(-1, 6, 2)
    )
