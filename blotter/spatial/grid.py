"""Hexagonal grids for hotspot aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws

from blotter.functions.geometry import (
    HEX_AREA_KM2,
    hex_cell,
    hex_outline,
    has_valid_coordinates,
)


class Grid(Protocol):
    """Interface for spatial grids. `description` holds the grid metadata included in published files."""

    cell_columns: Sequence[str]
    description: Mapping[str, str | int | float]

    def with_cells(self, incidents_df: DataFrame) -> DataFrame:
        """Filter to incidents with valid coordinates and add `cell_columns`."""

    def cell_id(self) -> Column:
        """Format `cell_columns` as a single string ID."""

    def outline(self) -> Column:
        """Return the cell's vertices as an array of [latitude, longitude] pairs."""


class FlatGrid:
    """Hexagonal grid on the regional planar projection, indexed by axial `q` and `r`. Cheap to compute per incident."""

    cell_columns = ("q", "r")
    description = {"grid": "flat", "cell_km2": HEX_AREA_KM2}

    def with_cells(self, incidents_df: DataFrame) -> DataFrame:
        """Filter to incidents with valid coordinates and add `q` and `r`."""
        q, r = hex_cell()
        return incidents_df.filter(has_valid_coordinates()).withColumns(
            {"q": q, "r": r}
        )

    def cell_id(self) -> Column:
        """Format the cell coordinates as a string ID, such as ``-9911:5402``."""
        return concat_ws(":", "q", "r")

    def outline(self) -> Column:
        """Return the cell's six vertices."""
        return hex_outline(col("q"), col("r"))


FLAT_GRID = FlatGrid()
CELL = list(FLAT_GRID.cell_columns)
