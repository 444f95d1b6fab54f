"""High watermarks that track the maximum ingested cursor value for each feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from blotter.functions.calendar import timestamp_ntz_literal
from blotter.functions.parsing import iso_time
from blotter.operators.frames import union_all
from blotter.sources.feeds import BACKFILL_START, FEEDS, Feed
from blotter.storage.files import Document, Folder, Journal


@dataclass(frozen=True)
class Watermarks:
    """Persistent watermark store seeded from `initial`. Each feed has its own journal, so feeds can run concurrently."""

    folder: Folder
    initial: Mapping[str, datetime] = field(default_factory=dict)

    def of(self, feed: Feed) -> datetime:
        """Return the feed's current watermark."""
        return self._saved(feed) or self.initial.get(feed.name, BACKFILL_START)

    def since(self, feed: Feed) -> datetime:
        """Return the start of the feed's next extraction: its watermark minus the overlap."""
        return max(self.of(feed), datetime.min + feed.overlap) - feed.overlap

    def advance(self, feed: Feed, cursor: datetime) -> None:
        """Save the later of the current watermark and the ingested cursor, so the watermark never decreases."""
        self.reset(feed, max(self.of(feed), cursor))

    def rewind(self, feed: Feed, timestamp: datetime) -> None:
        """Rewind the watermark to `timestamp` unless it is already earlier. Used for repairs, never by daily runs."""
        self.reset(feed, min(self.of(feed), timestamp))

    def reset(self, feed: Feed, watermark: datetime) -> None:
        """Save the given watermark, even if it is earlier than the current one."""
        if watermark != self._saved(feed):
            rewind_count = self.rewinds(feed) + (watermark < self.of(feed))
            Journal(self.folder / feed.name).append(
                {"watermark_at": watermark.isoformat(), "rewinds": rewind_count}
            )

    def rewinds(self, feed: Feed) -> int:
        """Return the number of times the watermark has been rewound."""
        return self._entry(feed).get("rewinds", 0)

    def _saved(self, feed: Feed) -> datetime | None:
        entry = self._entry(feed)
        return datetime.fromisoformat(entry["watermark_at"]) if entry else None

    def _entry(self, feed: Feed) -> Document:
        return Journal(self.folder / feed.name).latest() or {}


def parse_watermarks(watermarks_df: DataFrame) -> dict[str, datetime]:
    """Parse a table with one `watermark_at` per `source`, skipping unknown feeds and invalid timestamps."""
    known_feeds_df = watermarks_df.filter(
        col("source").isin([feed.name for feed in FEEDS])
    )
    return dict(
        known_feeds_df.select("source", iso_time(col("watermark_at")).alias("mark"))
        .dropna()
        .collect()
    )


def compute_next_watermarks(
    raw_tables: Mapping[Feed, DataFrame], watermarks: Watermarks, as_of: datetime
) -> DataFrame:
    """Return one row per feed with its extracted and overlap row counts and its next watermark.

    `in_future` flags a future-dated cursor, such as a mistyped year, which would make the feed silently return no rows.
    """

    def compute_feed_watermark(feed: Feed, raw_df: DataFrame) -> DataFrame:
        cursor = col("cursor")
        old_watermark = timestamp_ntz_literal(watermarks.of(feed))
        is_extracted = cursor > old_watermark - feed.overlap
        new_watermark = greatest(old_watermark, F.max(cursor))
        return raw_df.select(feed.cursor.alias("cursor")).agg(
            lit(feed.name).alias("source"),
            old_watermark.alias("old_watermark"),
            count_if(is_extracted).alias("pulled_rows"),
            count_if(is_extracted & (cursor <= old_watermark)).alias("overlap_rows"),
            new_watermark.alias("new_watermark"),
            (new_watermark - feed.overlap).alias("next_since"),
            (new_watermark > timestamp_ntz_literal(as_of)).alias("in_future"),
        )

    return union_all(
        compute_feed_watermark(feed, raw_df) for feed, raw_df in raw_tables.items()
    )
