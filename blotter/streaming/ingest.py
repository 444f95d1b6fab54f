"""Streaming ingestion from API response pages to the raw zone, and from the raw zone to the fact table."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions.parsing import number
from blotter.operators.frames import union_all
from blotter.schema import RESPONSE_COLUMNS, to_ddl
from blotter.session import run_concurrently
from blotter.sources.feeds import DC, FAIRFAX, FEEDS, MOCO, PGC, PWC, Feed
from blotter.sources.raw_zone import RawZone, get_landing_schema
from blotter.sources.responses import (
    flatten_records,
    parse_pages,
    filter_responses_by_feed,
)
from blotter.storage.files import Folder
from blotter.storage.scratch import staged
from blotter.storage.table import Table
from blotter.streaming.job import (
    StreamJob,
    Streams,
    build_batch_metadata,
    is_batch_committed,
)
from blotter.warehouse.fact_table import FactTable
from blotter.warehouse.normalize import normalize_feeds

# Columns holding each agency's public record ID. The first non-null value is used.
_PUBLIC_IDS = {
    MOCO: ["incident_id"],
    DC: ["ccn"],
    PGC: ["incident_case_id", "id"],
    FAIRFAX: ["incidentnumber"],
    PWC: ["caseno"],
}

# Pickle this module's UDF by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LandPages(StreamJob):
    """Flattens pages from the "responses" stream into a raw zone and records malformed pages in a separate table."""

    inputs = {"responses": RESPONSE_COLUMNS}

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.raw_zone = RawZone(folder / "raw")
        self.broken_pages = Table(
            folder / "broken_pages", "response_id bigint, source string"
        )

    def writer(self, streams: Streams) -> DataStreamWriter:
        def extract_records(feed: Feed) -> DataFrame:
            pages = parse_pages(
                filter_responses_by_feed(streams["responses"], feed).filter(
                    "kind = 'page'"
                ),
                feed.protocol,
            )
            return flatten_records(pages, feed).select(
                "source", "broken", *get_landing_schema(feed)
            )

        return union_all(
            map(extract_records, FEEDS), pad=True
        ).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's records and malformed page IDs, skipping writes that are already committed."""
        with staged(batch_df) as staged_df:
            landing_tasks = {
                feed.name: partial(self._land, staged_df, feed, f"batch{batch_id}")
                for feed in FEEDS
            }
            run_concurrently(
                self.folder.spark,
                {
                    "broken": partial(self._set_aside, staged_df, batch_id),
                    **landing_tasks,
                },
            )

    def read(self) -> DataFrame:
        """Return an index of the landed records with their lineage, source ID and coordinates."""

        def build_index(feed: Feed) -> DataFrame:
            return self.raw_zone.read(feed, columns=get_landing_schema(feed)).select(
                "response_id",
                "position",
                lit(feed.name).alias("source"),
                "extract_date",
                coalesce(*_PUBLIC_IDS[feed]).alias("source_id"),
                number(col("latitude")).alias("latitude"),
                number(col("longitude")).alias("longitude"),
            )

        return union_all(
            run_concurrently(
                self.folder.spark,
                {feed.name: partial(build_index, feed) for feed in FEEDS},
            ).values()
        )

    def _land(self, records: DataFrame, feed: Feed, batch_label: str) -> None:
        if self.raw_zone.notes(feed, batch_label) is None:
            valid_records = records.filter(
                (col("source") == feed.name) & ~col("broken")
            )
            self.raw_zone.land(
                feed, valid_records.select(*get_landing_schema(feed)), batch_label
            )

    def _set_aside(self, records: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.broken_pages, batch_id):
            malformed_pages = records.filter("broken").select("response_id", "source")
            self.broken_pages.upsert(
                malformed_pages, notes=build_batch_metadata(batch_id)
            )


class UpsertFacts(StreamJob):
    """Upserts raw streams, keyed by feed name, into a fact table. The table is the job's only state."""

    inputs = {feed.name: feed.raw_columns for feed in FEEDS}

    def __init__(self, folder: Folder, offense_map: DataFrame | None = None) -> None:
        super().__init__(folder)
        self.facts = FactTable(folder / "facts")
        self._offense_map = offense_map

    def writer(self, streams: Streams) -> DataStreamWriter:
        raw_streams = {
            feed: streams[feed.name] for feed in FEEDS if feed.name in streams
        }
        return normalize_feeds(raw_streams, self._offense_map).writeStream.foreachBatch(
            self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of incident versions as a single load, unless it is already committed."""
        if batch_id >= self.facts.load_count():
            self.facts.merge(batch_df, loaded_at=datetime.now(UTC).replace(tzinfo=None))

    def read(self) -> DataFrame:
        return self.facts.read()


class DeduplicateRecords(StreamJob):
    """Deduplicates a feed's raw stream across overlapping extracts, appending each distinct record once."""

    def __init__(self, folder: Folder, feed: Feed) -> None:
        super().__init__(folder)
        self.inputs = {feed.name: dict.fromkeys(feed.columns, "string")}
        self._feed = feed
        self._output = folder / "records"

    def writer(self, streams: Streams) -> DataStreamWriter:
        # Streaming dropDuplicates has no map-side combine, so deduplicate each Arrow batch first to limit skew.
        records = streams[self._feed.name].select(*self._feed.columns)
        deduplicated = records.mapInArrow(
            _deduplicate_batches, records.schema
        ).dropDuplicates()
        return deduplicated.writeStream.format("parquet").option(
            "path", self._output.path
        )

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(
            to_ddl(self.inputs[self._feed.name])
        ).parquet(self._output.path)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
