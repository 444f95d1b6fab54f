"""Streaming counts, updated incrementally as incidents arrive and are corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    struct,
    to_date,
)
from pyspark.sql.streaming import DataStreamWriter

from blotter.sources.feeds import MOCO
from blotter.spatial.grid import CELL, FLAT_GRID
from blotter.storage.files import Folder
from blotter.storage.scratch import checkpoint
from blotter.storage.table import Table
from blotter.streaming.job import (
    StreamJob,
    Streams,
    build_batch_metadata,
    is_batch_committed,
    build_incident_inputs,
)

WINDOW_DAYS = 7
MIN_WINDOW_COUNT = 3


class CorrectedDailyCounts(StreamJob):
    """Counts incidents per date and district in the raw "moco" stream, using only the latest version of each.

    A correction that supersedes the stored version decrements the old group and increments the new one.
    """

    inputs = {
        MOCO.name: {
            name: MOCO.raw_columns[name]
            for name in ("incident_id", "start_date", "district", "extracted_at")
        }
    }

    _GROUP = ("occurred_date", "district")

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        version_type = "struct<started_at: timestamp_ntz, extracted_at: timestamp_ntz, district: string>"
        self._incidents = Table(
            folder / "incidents",
            f"incident_id string, version {version_type}",
            ["incident_id"],
        )
        counts_schema = "occurred_date date, district string, incident_count bigint"
        self._counts = Table(folder / "counts", counts_schema, self._GROUP)

    def writer(self, streams: Streams) -> DataStreamWriter:
        version = struct(MOCO.cursor.alias("started_at"), "extracted_at", "district")
        versions = (
            streams[MOCO.name]
            .filter("incident_id IS NOT NULL")
            .select("incident_id", version.alias("new"))
        )
        return versions.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. The incidents table is committed last, so a retry computes the same changes."""
        if is_batch_committed(self._incidents, batch_id):
            return
        incoming = batch_df.groupBy("incident_id").agg(F.max("new").alias("new"))
        existing = self._incidents.rows_for(incoming)
        changes = checkpoint(
            incoming.join(existing, "incident_id", "left").filter(
                "version IS NULL OR new > version"
            )
        )
        if not is_batch_committed(self._counts, batch_id):
            self._counts.upsert(
                self._counts_after(changes), notes=build_batch_metadata(batch_id)
            )
        self._incidents.upsert(
            changes.selectExpr("incident_id", "new AS version"),
            notes=build_batch_metadata(batch_id),
        )

    def read(self) -> DataFrame:
        return self._counts.read().filter("incident_count > 0")

    def _counts_after(self, changes: DataFrame) -> DataFrame:
        total = F.sum("incident_count").alias("incident_count")
        deltas = (
            changes.selectExpr(
                "stack(2, new, 1L, version, -1L) AS (state, incident_count)"
            )
            .filter("state.started_at IS NOT NULL")
            .groupBy(
                to_date("state.started_at").alias("occurred_date"), "state.district"
            )
            .agg(total)
        )
        return (
            deltas.union(self._counts.rows_for(deltas)).groupBy(*self._GROUP).agg(total)
        )


class SlidingHotspots(StreamJob):
    """Aggregates the "incidents" stream per grid cell over a seven-day window that slides daily.

    Totals are kept in Spark's state store; each micro-batch writes only the windows it changed.
    """

    inputs = build_incident_inputs("latitude", "longitude", "severity_weight")

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        schema = "window_end date, q bigint, r bigint, incident_count bigint, severity_sum bigint"
        self._windows = Table(folder / "windows", schema, ["window_end", *CELL])

    def writer(self, streams: Streams) -> DataStreamWriter:
        window_totals = (
            FLAT_GRID.with_cells(streams["incidents"].filter("occurred_at IS NOT NULL"))
            .withColumn("ahead", explode(sequence(lit(0), lit(WINDOW_DAYS - 1))))
            .groupBy(
                date_add(to_date("occurred_at"), "ahead").alias("window_end"), *CELL
            )
            .agg(
                count("*").alias("incident_count"),
                F.sum("severity_weight").alias("severity_sum"),
            )
            .filter(col("incident_count") >= MIN_WINDOW_COUNT)
        )
        return window_totals.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the updated windows. The rows hold totals rather than deltas, so the write is idempotent."""
        self._windows.upsert(batch_df, notes=build_batch_metadata(batch_id))

    def read(self) -> DataFrame:
        return self._windows.read()
