"""Access to a snapshot: a directory of input tables, each stored as ``<name>.parquet``.

The `queries` module of each package runs that package's jobs on a snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from blotter import schema
from blotter.sources.feeds import FEEDS, Feed
from blotter.storage.files import Folder

# Default as-of timestamp for snapshot queries.
SNAPSHOT_TIME = datetime(2026, 6, 16, 18)

# When a snapshot is replayed as incremental loads or as a stream, a new load starts on each of these dates.
LOAD_DATES = (date(2026, 5, 15), date(2026, 6, 10))


@dataclass(frozen=True)
class Snapshot:
    """Reads snapshot tables with explicit schemas to avoid triggering schema inference jobs."""

    spark: SparkSession
    path: str

    def has(self, table: str) -> bool:
        """Return whether the table exists in the snapshot."""
        return self._folder(table).exists()

    def write(self, table: str, rows: DataFrame) -> None:
        """Write a new table to the snapshot. The table must not already exist."""
        rows.write.parquet(self._folder(table).path)

    def facts(self) -> DataFrame:
        """Read the fact table, which has one row per incident."""
        return self._read("fct_incidents", schema.STORED_FACT_COLUMNS)

    def raw(self, feed: Feed) -> DataFrame:
        """Read all raw batches ingested for a feed."""
        return self._read(f"raw_{feed.name}", feed.raw_columns)

    def received(self, feed: Feed) -> DataFrame:
        """Read the `raw` table including `other_fields`, which is null if the snapshot lacks that column."""
        return self._read(f"raw_{feed.name}", feed.received_columns)

    def raw_tables(self) -> dict[Feed, DataFrame]:
        """Read all raw tables, keyed by feed."""
        return {feed: self.raw(feed) for feed in FEEDS}

    def responses(self) -> DataFrame:
        """Read the recorded agency API responses."""
        return self._read("feed_responses", schema.RESPONSE_COLUMNS)

    def published_files(self) -> DataFrame:
        """Read the incident files published to the website."""
        return self._read("published_files", schema.PUBLISHED_FILE_COLUMNS)

    def news(self) -> DataFrame:
        """Read the local news feed items."""
        return self._read("news_items", schema.NEWS_COLUMNS)

    def offense_map(self) -> DataFrame:
        """Read the offense lookup table."""
        return self._read("dim_offense_map", schema.OFFENSE_MAP_COLUMNS)

    def watermarks(self) -> DataFrame:
        """Read the saved extraction watermarks."""
        return self._read("source_watermarks", schema.WATERMARK_COLUMNS)

    def _folder(self, table: str) -> Folder:
        return Folder(self.spark, str(self.path)) / f"{table}.parquet"

    def _read(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(schema.to_ddl(columns)).parquet(
            self._folder(table).path
        )
