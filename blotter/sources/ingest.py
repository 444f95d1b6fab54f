"""Ingest one feed: extract its new records, land them in the raw zone, then advance its watermark."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from blotter.session import run_concurrently
from blotter.sources.extract import Extraction, extracted
from blotter.sources.feeds import FAIRFAX, Feed
from blotter.sources.raw_zone import RawZone
from blotter.sources.responses import ResponseBatch
from blotter.sources.watermarks import Watermarks
from blotter.storage.files import Document

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Row and failure counts from ingesting a feed. A skipped fairfax service does not fail its run."""

    landed_rows: int = 0
    failed_runs: int = 0
    skipped_services: int = 0


def ingest(
    batch: ResponseBatch,
    feed: Feed,
    raw_zone: RawZone,
    watermarks: Watermarks,
    as_of: datetime,
    *,
    cautious: bool = False,
) -> IngestResult:
    """Land the feed's records past its watermark. Idempotent, so it is safe to rerun after any interruption.

    The watermark advances only after the records are written. Each write is labelled by its source responses,
    so a restart detects it, skips the duplicate write and only saves the watermark.

    The watermark advances to the maximum landed cursor. A `cautious` run never advances it past records that a later
    pull still needs: it ignores future cursors, and leaves it unchanged if a run failed or a service was skipped.

    After a rewind, the same responses are re-extracted if the pull now starts earlier. They advance the watermark
    only in cautious mode, so that the bad timestamp that required the rewind does not undo it.
    """
    label = batch.labels[feed.name]
    since = watermarks.since(feed)
    rewinds = watermarks.rewinds(feed)
    metadata = raw_zone.notes(feed, label)
    was_rewound = metadata is not None and metadata["rewinds"] != rewinds
    if metadata is None or since < datetime.fromisoformat(metadata["since"]):
        base_metadata = {
            "since": since.isoformat(),
            "rewinds": metadata["rewinds"] if metadata else rewinds,
        }
        with extracted(batch, feed, since, as_of) as extraction:
            metadata = land_extraction(extraction, feed, raw_zone, label, base_metadata)
    if cursor := metadata[
        "safe_cursor" if cautious or was_rewound else "greatest_cursor"
    ]:
        watermarks.advance(feed, datetime.fromisoformat(cursor))
    if watermarks.since(feed) > as_of:
        log.warning(
            "%s: a typo put the watermark at %s; rewind it to pull again",
            feed.name,
            watermarks.of(feed),
        )
    return IngestResult(**metadata["outcome"])


def land_extraction(
    extraction: Extraction,
    feed: Feed,
    raw_zone: RawZone,
    label: str,
    base_metadata: Document,
) -> Document:
    """Write any records, report any failures, and return `base_metadata` extended with the outcome and cursors."""
    failure_field = "skipped_services" if feed is FAIRFAX else "failed_runs"
    safe_cursor = None if extraction.failure_count else extraction.greatest_past_cursor
    metadata = base_metadata | {
        "outcome": asdict(
            IngestResult(
                extraction.record_count, **{failure_field: extraction.failure_count}
            )
        ),
        "greatest_cursor": extraction.greatest_cursor
        and extraction.greatest_cursor.isoformat(),
        "safe_cursor": safe_cursor and safe_cursor.isoformat(),
    }

    def land_records() -> None:
        if extraction.record_count:
            raw_zone.land(feed, extraction.records, label, metadata)
        log.info("%s: landed %d records", feed.name, extraction.record_count)

    def report_failures() -> None:
        if extraction.failure_count:
            failure_log = raw_zone.record_failures(feed, extraction.failures, label)
            log.warning(
                "%s: %s=%d, listed in %s",
                feed.name,
                failure_field,
                extraction.failure_count,
                failure_log.path,
            )

    run_concurrently(
        raw_zone.folder.spark, {"records": land_records, "failures": report_failures}
    )
    return metadata
