"""Extract new records from the responses of a feed's runs.

A run with a broken page is excluded entirely. Landing its other pages would advance the watermark past the
broken page's records, which would then never be pulled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, count_if, lit, when

from blotter.functions.calendar import timestamp_ntz_literal
from blotter.functions.conditions import lookup, sum_if
from blotter.operators.frames import computed_once
from blotter.operators.joins import broadcast_if_small
from blotter.sources.discovery import SERVICE_KEY, discover_usable_services, year_layers
from blotter.sources.feeds import (
    DC,
    FAIRFAX,
    PGC,
    PGC_HISTORY_END,
    PWC,
    PWC_LAYER,
    Feed,
)
from blotter.sources.raw_zone import get_landing_schema
from blotter.sources.responses import (
    ResponseBatch,
    flatten_records,
    parse_pages,
    filter_responses_by_feed,
)
from blotter.storage.scratch import checkpoint_measured, staged

MAX_BROADCAST_FAILURES = 500_000


@dataclass(frozen=True)
class Extraction:
    """One feed's new records and its failed runs (for fairfax, the failed services of each run).

    `greatest_past_cursor` excludes cursors later than the run time, which are data entry errors.
    """

    records: DataFrame
    record_count: int
    greatest_cursor: datetime | None
    greatest_past_cursor: datetime | None
    failures: DataFrame
    failure_count: int


@contextmanager
def extracted(
    delivery: ResponseBatch, feed: Feed, since: datetime, as_of: datetime
) -> Iterator[Extraction]:
    """Parse the feed's pages once and stage records with a cursor strictly after `since` until the context exits."""
    responses = filter_responses_by_feed(delivery.responses, feed)
    pages = filter_responses_by_feed(delivery.final_pages, feed)
    if feed is FAIRFAX:
        unit_key = SERVICE_KEY
        rows = _extract_service_rows(pages, responses, feed)
    else:
        unit_key = ["run_id"]
        rows = _rows(
            _filter_relevant_pages(pages, responses, feed, since, as_of),
            feed,
            feed.cursor,
        )
    is_new = col("cursor") > timestamp_ntz_literal(since)
    with staged(
        rows.filter(col("broken") | is_new).select(
            *get_landing_schema(feed), "cursor", "broken"
        )
    ) as staged_rows:
        yield _exclude_failed_units(staged_rows, unit_key, as_of)


def select_pgc_endpoints(since: datetime) -> list[str]:
    """Return the pgc endpoints that may contain records after `since`."""
    return ["historical", "current"] if since < PGC_HISTORY_END else ["current"]


def select_year_layers(
    responses: DataFrame, since: datetime, as_of: datetime
) -> DataFrame:
    """Return the `run_id` and `layer_no` of the dc layers that may contain records after `since`."""
    layers = year_layers(responses).filter(
        col("layer_year").between(since.year, as_of.year)
    )
    return layers.select("run_id", "layer_no").distinct()


def _exclude_failed_units(
    rows: DataFrame, unit_key: Sequence[str], as_of: datetime
) -> Extraction:
    """Build an `Extraction`, excluding all rows that share their `unit_key` values with a broken row."""
    succeeded = ~col("failed")
    cursor = col("cursor")
    unit_stats, metrics = checkpoint_measured(
        rows.groupBy(*unit_key).agg(
            bool_or("broken").alias("failed"),
            count("*").alias("records"),
            F.max(cursor).alias("cursor"),
            F.max(when(cursor <= timestamp_ntz_literal(as_of), cursor)).alias(
                "past_cursor"
            ),
        ),
        record_count=sum_if(succeeded, "records"),
        greatest_cursor=F.max(when(succeeded, cursor)),
        greatest_past_cursor=F.max(when(succeeded, col("past_cursor"))),
        failure_count=count_if("failed"),
    )
    failures = unit_stats.filter("failed").select(*unit_key)
    if metrics["failure_count"]:
        can_broadcast = metrics["failure_count"] <= MAX_BROADCAST_FAILURES
        rows = rows.join(
            broadcast(failures) if can_broadcast else failures,
            list(unit_key),
            "left_anti",
        )
    return Extraction(
        records=rows.drop("cursor", "broken"), failures=failures, **metrics
    )


def _filter_relevant_pages(
    pages: DataFrame, responses: DataFrame, feed: Feed, since: datetime, as_of: datetime
) -> DataFrame:
    if feed is PGC:
        return pages.filter(col("endpoint").isin(select_pgc_endpoints(since)))
    if feed is PWC:
        return pages.filter(col("layer_no") == PWC_LAYER)
    if feed is DC:
        layers = broadcast_if_small(select_year_layers(responses, since, as_of))
        return pages.join(layers, ["run_id", "layer_no"], "left_semi")
    return pages


def _extract_service_rows(
    pages: DataFrame, responses: DataFrame, feed: Feed
) -> DataFrame:
    """Extract rows for a feed whose services each have their own layer, fields and cursor."""
    services = broadcast_if_small(discover_usable_services(responses, feed))
    pages = pages.join(services, [*SERVICE_KEY, "layer_no"])
    cursor = lookup(
        col("cursor_field"), {field: col(field.lower()) for field in feed.cursor_fields}
    )
    unusable = (
        responses.select(*SERVICE_KEY, lit(True).alias("broken"))
        .distinct()
        .join(services, SERVICE_KEY, "left_anti")
    )
    return _rows(pages, feed, feed.time(cursor)).unionByName(
        unusable, allowMissingColumns=True
    )


def _rows(pages: DataFrame, feed: Feed, cursor: Column) -> DataFrame:
    return computed_once(
        flatten_records(parse_pages(pages, feed.protocol), feed), {"cursor": cursor}
    )
