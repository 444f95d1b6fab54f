"""Warehouse that manages the raw zone, watermarks, offense map and fact table in one state directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.frames import local_frame
from blotter.schema import (
    OFFENSE_MAP_COLUMNS,
    STORED_FACT_COLUMNS,
    WATERMARK_COLUMNS,
    to_ddl,
)
from blotter.session import run_concurrently
from blotter.snapshot import Snapshot
from blotter.sources.feeds import FEEDS, Feed
from blotter.sources.raw_zone import RawZone
from blotter.sources.watermarks import Watermarks, parse_watermarks
from blotter.storage.files import Folder, Journal
from blotter.storage.table import Table
from blotter.taxonomy.offense_map import seeded
from blotter.warehouse.constraints import (
    enforce_constraints,
    count_offense_map_violations,
)
from blotter.warehouse.fact_table import FactTable
from blotter.warehouse.normalize import normalize_feeds

log = logging.getLogger(__name__)

# Sentinel batch ID for a feed with nothing loaded. Batch 0 is reserved for the feed's initial raw table.
_NOTHING = -1


@dataclass(frozen=True)
class InitialState:
    """Pre-existing tables used to bootstrap the warehouse. They are read in place and never modified."""

    raw_tables: Mapping[Feed, DataFrame] = field(default_factory=dict)
    watermarks: Mapping[str, datetime] = field(default_factory=dict)
    offense_map: DataFrame | None = None
    facts: DataFrame | None = None

    @classmethod
    def of(cls, snapshot: Snapshot) -> InitialState:
        """Build the initial state from the tables available in a snapshot."""
        return cls(
            raw_tables={
                feed: snapshot.received(feed)
                for feed in FEEDS
                if snapshot.has(f"raw_{feed.name}")
            },
            watermarks=(
                parse_watermarks(snapshot.watermarks())
                if snapshot.has("source_watermarks")
                else {}
            ),
            offense_map=(
                snapshot.offense_map() if snapshot.has("dim_offense_map") else None
            ),
            facts=snapshot.facts() if snapshot.has("fct_incidents") else None,
        )


class Warehouse:
    """File-backed warehouse. All state is persisted, so a new instance resumes where the previous run stopped."""

    def __init__(self, folder: Folder, start: InitialState | None = None) -> None:
        self.spark = folder.spark
        self._start = start or InitialState()
        self.raw_zone = RawZone(folder / "raw")
        self.watermarks = Watermarks(folder / "watermarks", self._start.watermarks)
        self.facts = FactTable(folder / "facts", self._start.facts)
        self.runs = Journal(folder / "runs")
        self._offense_map = Table(folder / "offense_map", to_ddl(OFFENSE_MAP_COLUMNS))

    @classmethod
    def open(
        cls, spark: SparkSession, state_dir: str, snapshot_dir: str | None = None
    ) -> Warehouse:
        """Open the warehouse in `state_dir`, which may be empty, optionally bootstrapping it from a snapshot."""
        initial_state = (
            InitialState.of(Snapshot(spark, snapshot_dir)) if snapshot_dir else None
        )
        return cls(Folder(spark, state_dir), initial_state)

    def raw(self, feed: Feed, after: int = _NOTHING) -> DataFrame:
        """Read a feed's raw rows with `other_fields`: all (initial and ingested), or only batches past `after`."""
        ingested_df = self.raw_zone.read(feed, max(after, 0), feed.received_columns)
        initial_tables = self._start.raw_tables
        if after == _NOTHING and feed in initial_tables:
            return ingested_df.unionByName(
                initial_tables[feed], allowMissingColumns=True
            )
        return ingested_df

    def offense_map(self) -> DataFrame:
        """Return the stored offense map, falling back to the initial map until it is first seeded."""
        initial_df = self._start.offense_map
        return (
            self._offense_map.read()
            if initial_df is None or self._offense_map.exists()
            else initial_df
        )

    def seed_offense_map(self) -> DataFrame:
        """Upsert the built-in offense codes into the stored map, creating it if absent, and return the map."""
        self._offense_map.replace(seeded(self.offense_map()), audit=_audit_offense_map)
        return self._offense_map.read()

    def load(self, as_of: datetime, *, full: bool = False) -> dict[str, int]:
        """Load the raw zone into the fact table and return its row counts per jurisdiction and in total.

        Loads are incremental by default and read only new batches. A `full` load reprocesses the entire raw history,
        which applies updated rules and offense codes to existing incidents as well. Feeds without data are skipped.
        """
        offense_map = self.seed_offense_map()
        loaded_batch_ids = {} if full else self.facts.loaded_marks()
        new_batch_ids, raw_tables = {}, {}
        for feed in FEEDS:
            last_loaded = loaded_batch_ids.get(feed.name, _NOTHING)
            latest_batch = self._last_batch(feed)
            if latest_batch > last_loaded:
                new_batch_ids[feed.name], raw_tables[feed] = latest_batch, self.raw(
                    feed, after=last_loaded
                )
        if new_batch_ids:
            upsert = self.facts.reload if full else self.facts.merge
            upsert(normalize_feeds(raw_tables, offense_map), as_of, new_batch_ids)

        totals = self.facts.totals()
        counts = {
            feed.name: row_count
            for feed in FEEDS
            if (row_count := totals[f"{feed.name}_rows"])
        }
        counts["total"] = totals["rows"]
        log.info("loaded up to the landings %s; fact rows: %s", new_batch_ids, counts)
        return counts

    def write_snapshot(self, path: str) -> None:
        """Copy the current tables to a new snapshot."""
        watermark_rows = [
            (feed.name, self.watermarks.of(feed).isoformat()) for feed in FEEDS
        ]
        tables = {
            "fct_incidents": self.facts.read().select(*STORED_FACT_COLUMNS),
            "dim_offense_map": self.offense_map(),
            "source_watermarks": local_frame(
                self.spark, to_ddl(WATERMARK_COLUMNS), watermark_rows
            ),
            **{f"raw_{feed.name}": self.raw(feed) for feed in FEEDS},
        }
        snapshot = Snapshot(self.spark, path)
        run_concurrently(
            self.spark,
            {name: partial(snapshot.write, name, df) for name, df in tables.items()},
        )

    def _last_batch(self, feed: Feed) -> int:
        return self.raw_zone.last_landing(feed) or (
            0 if feed in self._start.raw_tables else _NOTHING
        )


def _audit_offense_map(rows: DataFrame) -> None:
    """Validate the offense map. It is small and manually maintained, so a single task is faster than a shuffle."""
    enforce_constraints(count_offense_map_violations(rows.coalesce(1)))
