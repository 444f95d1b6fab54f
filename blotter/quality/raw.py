"""Data quality audits and deduplication for raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    struct,
    when,
)

from blotter.functions.conditions import any_of, sum_if
from blotter.functions.geometry import outside_region
from blotter.functions.parsing import coordinate
from blotter.functions.text import unpadded
from blotter.operators.frames import computed_once, local_frame, union_all
from blotter.operators.joins import join_group_attributes
from blotter.sources.feeds import DC, FAIRFAX, MOCO, PGC, PWC, Feed
from blotter.storage.scratch import checkpoint
from blotter.warehouse.constraints import is_implausible_time
from blotter.warehouse.mappings import MAPPINGS

QUALITY_FLAGS = ("no_id", "no_time", "odd_time", "no_location", "outside_region")

# The raw column that holds the incident start time in each feed.
START_COLUMNS = {
    MOCO: "start_date",
    DC: "start_date",
    PGC: "date",
    FAIRFAX: "begindate",
    PWC: "occurredon",
}

CANDIDATE_OVERLAP_DAYS = (1, 3, 7, 14, 30)


def compacted(raw: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate to one row per record version, keeping the latest because batch recency breaks ties between versions.

    If present, `other_fields` is part of the deduplication key, since it holds the values of renamed fields.
    """
    dedup_columns = [*feed.columns, *({"other_fields"} & set(raw.columns))]
    return (
        raw.groupBy(*dedup_columns)
        .agg(F.max(struct("extracted_at", "extract_date")).alias("batch"))
        .select(*dedup_columns, "batch.extract_date", "batch.extracted_at")
    )


def find_invalid_rows(raw: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Return the full raw rows with an invalid ID, timestamp or location, adding `source_id` and `QUALITY_FLAGS`."""
    parsed_columns = {
        "source_id": coalesce(*MAPPINGS[feed].id_columns),
        "started_at": feed.time(col(START_COLUMNS[feed])),
        "north": coordinate(col("latitude")),
        "east": coordinate(col("longitude")),
    }
    source_id, started_at, latitude, longitude = map(col, parsed_columns)
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    flags = {
        "no_id": source_id.isNull() | (unpadded(source_id) == ""),
        "no_time": started_at.isNull(),
        "odd_time": is_implausible_time(started_at, as_of).eqNullSafe(True),
        "no_location": ~has_coordinates,
        "outside_region": has_coordinates & outside_region(latitude, longitude),
    }
    invalid_rows = (
        computed_once(raw, parsed_columns)
        .withColumns(flags)
        .filter(any_of(map(col, QUALITY_FLAGS)))
    )
    return invalid_rows.select(*raw.columns, "source_id", *QUALITY_FLAGS)


def detect_schema_drift(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return a row each time a column changes from all-null to populated, or back, between a feed's consecutive batches."""

    def count_non_nulls_per_batch(feed: Feed, raw: DataFrame) -> DataFrame:
        return (
            raw.groupBy(lit(feed.name).alias("source"), "extracted_at")
            .agg(
                count("*").alias("batch_rows"),
                *(count(column).alias(column) for column in feed.columns),
            )
            .unpivot(
                ["source", "extracted_at", "batch_rows"],
                feed.columns,
                "column_name",
                "filled_rows",
            )
        )

    batch_window = Window.partitionBy("source", "column_name").orderBy("extracted_at")
    is_present = col("filled_rows") > 0
    return (
        union_all(
            count_non_nulls_per_batch(feed, raw) for feed, raw in raw_tables.items()
        )
        .withColumn("previous_extracted_at", lag("extracted_at").over(batch_window))
        .withColumn("was_present", lag(is_present).over(batch_window))
        .filter(is_present != col("was_present"))
        .withColumn("drift", when(is_present, "appeared").otherwise("vanished"))
        .select(
            "source",
            "extracted_at",
            "column_name",
            "drift",
            "previous_extracted_at",
            "batch_rows",
            "filled_rows",
        )
    )


def count_late_arrivals(
    raw_tables: Mapping[Feed, DataFrame],
    overlap_days: Sequence[int] = CANDIDATE_OVERLAP_DAYS,
) -> DataFrame:
    """Count, per feed and overlap window, the late-arriving records that an incremental extract would miss.

    Each distinct version counts as one record, arriving in the first batch that contains it. Its watermark is the
    maximum cursor of all earlier batches. Cursors later than the arrival time are treated as typos and ignored.
    """

    def get_first_arrivals(feed: Feed, raw: DataFrame) -> DataFrame:
        return (
            raw.groupBy(*feed.columns)
            .agg(F.min("extracted_at").alias("arrival"))
            .select(
                lit(feed.name).alias("source"), "arrival", feed.cursor.alias("cursor")
            )
        )

    batch_keys = ["source", "arrival"]
    arrivals = (
        union_all(get_first_arrivals(feed, raw) for feed, raw in raw_tables.items())
        .groupBy(*batch_keys, "cursor")
        .count()
    )
    arrivals = checkpoint(arrivals).filter("cursor <= arrival")
    prior_batches_window = (
        Window.partitionBy("source")
        .orderBy("arrival")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        arrivals.groupBy(*batch_keys)
        .agg(F.max("cursor").alias("greatest"))
        .select(*batch_keys, F.max("greatest").over(prior_batches_window).alias("mark"))
    )

    all_sources = local_frame(
        arrivals.sparkSession, "source string", [[feed.name] for feed in raw_tables]
    )
    missed_counts = [
        sum_if(col("cursor") <= col("mark") - timedelta(days=days), "count")
        for days in overlap_days
    ]
    return (
        join_group_attributes(arrivals, watermarks, batch_keys, spread_by=["cursor"])
        .unionByName(all_sources, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            sum_if(isnotnull("mark"), "count").alias("records"),
            map_from_arrays(lit(list(overlap_days)), array(*missed_counts)).alias(
                "missed"
            ),
        )
        .selectExpr("source", "records", "explode(missed) AS (overlap_days, missed)")
        .selectExpr(
            "source",
            "overlap_days",
            "records",
            "missed",
            "try_divide(missed, records) AS missed_share",
        )
    )
