"""Spatiotemporal neighbor search without a pairwise join.

Rows are grouped by a key, such as a grid cell and time bucket. Skewed groups are split into blocks of bounded size,
and `range_tree` runs the probes in each block. Callers aggregate each probe's results across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from blotter.functions.arithmetic import floor_div
from blotter.functions.calendar import MICROSECOND, epoch_micros
from blotter.functions.geometry import has_valid_coordinates, project_to_km
from blotter.operators.joins import (
    join_group_attributes,
    broadcast_if_small,
    salted_join,
)
from blotter.operators.range_tree import search_blocks
from blotter.operators.screening import split_by_bloom_filter
from blotter.storage.scratch import checkpoint

POINT_COLUMNS = ["latitude", "longitude"]
GRID_CELL_COLUMNS = ["square_x", "square_y"]

# Approximate limit on the rows per side (sources and probes) that a task searches at once.
ROWS_PER_BLOCK = 100_000

# Grid cell width in search radii, and time bucket length in search windows. Larger values replicate fewer probes.
_CELL_WIDTH_IN_RADII = 4
_WINDOWS_PER_TIME_BUCKET = 4


def search(
    probes: DataFrame, sources: DataFrame, on: Sequence[str], radius_km: float
) -> DataFrame:
    """For each probe, find the sources with the same `on` key that are within `radius_km` and in its time range.

    Both sides have coordinates. Probes have an identifying `probe` struct and an inclusive `start` and `end`;
    sources have a `source` struct, an `instant` and a `count`. Returns `probe`, the summed `count`, and the `first`
    and `last` source by time, with ties going to the smaller struct. A probe gets one row per block with a match.
    """
    x, y = project_to_km()
    common_cols = [
        xxhash64(*on, *map(isnull, on)).alias("group"),
        x.alias("x"),
        y.alias("y"),
    ]
    rows = probes.select(*common_cols, "start", "end", "probe").unionByName(
        sources.select(*common_cols, col("instant").alias("start"), "count", "source"),
        allowMissingColumns=True,
    )
    skewed_groups = (
        rows.groupBy("group")
        .agg(
            *(
                ceil(count(side) / ROWS_PER_BLOCK).alias(f"{side}_blocks")
                for side in ("probe", "source")
            )
        )
        .filter("probe_blocks > 1 OR source_blocks > 1")
    )
    is_probe = isnotnull("probe")
    probe_blocks, source_blocks = (
        coalesce(f"{side}_blocks", lit(1)) for side in ("probe", "source")
    )
    salt = pmod(
        xxhash64("probe", "source"),
        when(is_probe, probe_blocks).otherwise(source_blocks),
    )
    num_replicas = when(is_probe, source_blocks).otherwise(probe_blocks)
    block_id = when(is_probe, xxhash64("group", salt, "other")).otherwise(
        xxhash64("group", "other", salt)
    )
    probe_type = rows.schema["probe"].dataType
    source_type = rows.schema["source"].dataType
    output_schema = StructType().add("probe", probe_type).add("count", "long")
    output_schema = output_schema.add("first", source_type).add("last", source_type)
    return (
        join_group_attributes(
            rows, skewed_groups, ["group"], spread_by=["probe", "source"]
        )
        .filter(num_replicas > 0)
        .withColumn("other", explode(sequence(lit(0), num_replicas - 1)))
        .select(
            block_id.alias("block"),
            "x",
            "y",
            "start",
            "end",
            "count",
            "probe",
            "source",
        )
        .repartition("block")
        .sortWithinPartitions("block", "start", "source")
        .mapInArrow(lambda batches: search_blocks(batches, radius_km), output_schema)
    )


def with_grid_cell(rows: DataFrame, radius_km: float) -> DataFrame:
    """Add `GRID_CELL_COLUMNS` for the grid cell containing each row's point."""
    x, y = _grid_coordinates(radius_km)
    return rows.withColumns({"square_x": floor(x), "square_y": floor(y)})


def explode_overlapping_cells(rows: DataFrame, radius_km: float) -> DataFrame:
    """Explode each row to the grid cells (at most four) its search circle may overlap, adding `GRID_CELL_COLUMNS`."""
    radius_in_cells = 1.000001 / _CELL_WIDTH_IN_RADII
    for name, coord in zip(
        GRID_CELL_COLUMNS, _grid_coordinates(radius_km), strict=True
    ):
        rows = rows.withColumn(
            name,
            explode(
                sequence(floor(coord - radius_in_cells), floor(coord + radius_in_cells))
            ),
        )
    return rows


def filter_border_candidates(
    rows: DataFrame, column: str, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Keep geolocated rows in grid cells overlapped by the search areas of rows with different `column` values.

    The result includes every row that has a neighbor within `radius_km` with the same `on` key and a different value.
    It needs no pairwise join, so it is a cheap prefilter for a neighbor search.
    """
    geolocated = rows.filter(has_valid_coordinates())
    join_keys = [*GRID_CELL_COLUMNS, *on]
    shared_cells = _shared(
        explode_overlapping_cells(geolocated, radius_km), join_keys, column
    )
    rows_with_cell = with_grid_cell(geolocated, radius_km)
    return rows_with_cell.join(
        broadcast_if_small(shared_cells), join_keys, "left_semi"
    ).select(*rows.columns)


def filter_spatiotemporal_candidates(
    rows: DataFrame,
    column: str,
    radius_km: float,
    window: timedelta,
    on: Sequence[str] = (),
) -> DataFrame:
    """Narrow the output of `filter_border_candidates` to rows whose grid cell is also shared in their time bucket.

    The result includes every row that also has such a neighbor within `window`, plus some false positives. Only hashes
    are shuffled. Shared cells and time buckets grow with history, so they are applied as a size-bounded Bloom filter.
    """
    timestamped = rows.filter(isnotnull("occurred_at")).withColumn(
        "instant", epoch_micros(col("occurred_at"))
    )
    cell_hash = xxhash64(*GRID_CELL_COLUMNS, "era", *on)
    exploded = explode_overlapping_cells(
        _explode_time_buckets(timestamped, -window, window, window), radius_km
    ).withColumn("cell", cell_hash)
    rows_with_cell = (
        with_grid_cell(timestamped, radius_km)
        .withColumn("era", _time_bucket("instant", window))
        .withColumn("cell", cell_hash)
    )
    candidates, _ = split_by_bloom_filter(
        rows_with_cell, _shared(exploded, ["cell"], column), ["cell"]
    )
    return candidates.select(*rows.columns)


@dataclass(frozen=True)
class SpatiotemporalIndex:
    """Incidents pre-aggregated for spatiotemporal search.

    An *instant* aggregates all incidents with the same `kind`, coordinates and timestamp (in epoch microseconds).
    """

    incidents: DataFrame
    instants: DataFrame
    kind: Sequence[str]

    @classmethod
    def of(
        cls, facts: DataFrame, kind: Sequence[str], *aggregates: Column
    ) -> SpatiotemporalIndex:
        """Index incidents with valid coordinates and a timestamp, computing `count` and `aggregates` per instant."""
        incidents = facts.filter(
            has_valid_coordinates() & col("occurred_at").isNotNull()
        ).select(
            "incident_key",
            *kind,
            *POINT_COLUMNS,
            epoch_micros(col("occurred_at")).alias("instant"),
        )
        grouped = incidents.dropna(subset=kind).groupBy(
            "instant", *POINT_COLUMNS, *kind
        )
        return cls(
            incidents,
            checkpoint(grouped.agg(count("*").alias("count"), *aggregates)),
            kind,
        )

    @property
    def identity(self) -> list[str]:
        """The key columns that uniquely identify an instant."""
        return ["instant", *POINT_COLUMNS, *self.kind]

    def probes(self, start: timedelta, end: timedelta, window: timedelta) -> DataFrame:
        """Return each instant as a probe over offsets `start` to `end`, once per overlapping time bucket (`era`)."""
        return _explode_time_buckets(
            self.instants.withColumn("probe", struct(*self.identity)),
            start,
            end,
            window,
        )

    def sources(self, window: timedelta, *extra_cols: str) -> DataFrame:
        """Return each instant with its time bucket (`era`) and a `source` struct of time, `extra_cols` and coordinates."""
        source = struct("instant", *extra_cols, *POINT_COLUMNS)
        return self.instants.withColumns(
            {"source": source, "era": _time_bucket("instant", window)}
        )

    def per_incident(self, results: DataFrame, how: str) -> DataFrame:
        """Join per-instant `results` back to the incidents. `how` must be 'inner' or 'left'."""
        key_counts = self.instants.select(*self.identity, "count")
        return salted_join(self.incidents, results, key_counts, ["incident_key"], how)


def _shared(rows: DataFrame, group: Sequence[str], column: str) -> DataFrame:
    """Return groups with multiple distinct non-null `column` values. Hashing avoids a sort-based string aggregate."""
    value_hash = when(isnotnull(column), xxhash64(column))
    return (
        rows.groupBy(*group)
        .agg((F.min(value_hash) != F.max(value_hash)).alias("is_shared"))
        .filter("is_shared")
    )


def _explode_time_buckets(
    rows: DataFrame, start: timedelta, end: timedelta, window: timedelta
) -> DataFrame:
    """Explode each row to every time bucket (`era`) overlapping the range `instant + start` to `instant + end`."""
    bounds = {
        "start": col("instant") + start // MICROSECOND,
        "end": col("instant") + end // MICROSECOND,
    }
    return rows.withColumns(bounds).withColumn(
        "era",
        explode(sequence(_time_bucket("start", window), _time_bucket("end", window))),
    )


def _time_bucket(instant: str, window: timedelta) -> Column:
    return floor_div(
        col(instant), max(_WINDOWS_PER_TIME_BUCKET * window // MICROSECOND, 1)
    )


def _grid_coordinates(radius_km: float) -> tuple[Column, Column]:
    x, y = project_to_km()
    return x / (_CELL_WIDTH_IN_RADII * radius_km), y / (
        _CELL_WIDTH_IN_RADII * radius_km
    )
