"""Maintenance jobs that write deduplicated or quarantined copies of raw rows without modifying the source data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from blotter.operators.frames import union_all
from blotter.quality.raw import QUALITY_FLAGS, compacted, find_invalid_rows
from blotter.session import run_concurrently
from blotter.sources.feeds import Feed
from blotter.sources.raw_zone import RawZone
from blotter.storage.files import Folder


def compact_into(raw_tables: Mapping[Feed, DataFrame], target: RawZone) -> DataFrame:
    """Write deduplicated raw tables to an empty zone; return row counts before and after, per feed and extract date."""

    def compact_feed(feed: Feed, raw: DataFrame) -> DataFrame:
        target.land(feed, compacted(raw, feed), "compacted")
        input_rows = raw.selectExpr("extract_date", "false AS kept")
        return input_rows.union(
            target.read(feed).selectExpr("extract_date", "true AS kept")
        )

    return (
        _run_per_feed(target.folder.spark, raw_tables, compact_feed)
        .groupBy("source", "extract_date")
        .agg(
            count_if(~col("kept")).alias("rows_before"),
            count_if("kept").alias("rows_after"),
        )
    )


def quarantine(
    raw_tables: Mapping[Feed, DataFrame], folder: Folder, as_of: datetime
) -> DataFrame:
    """Write the full invalid rows to a new subfolder per feed; return their IDs, batch timestamps and quality flags."""

    def quarantine_feed(feed: Feed, raw: DataFrame) -> DataFrame:
        invalid_rows = find_invalid_rows(raw, feed, as_of)
        path = (folder / feed.name).path
        invalid_rows.write.parquet(path)
        return (
            folder.spark.read.schema(invalid_rows.schema)
            .parquet(path)
            .select("source_id", "extracted_at", *QUALITY_FLAGS)
        )

    return _run_per_feed(folder.spark, raw_tables, quarantine_feed)


def _run_per_feed(
    spark: SparkSession,
    raw_tables: Mapping[Feed, DataFrame],
    job: Callable[[Feed, DataFrame], DataFrame],
) -> DataFrame:
    results = run_concurrently(
        spark, {feed.name: partial(job, feed, raw) for feed, raw in raw_tables.items()}
    )
    return union_all(
        df.select(lit(feed_name).alias("source"), "*")
        for feed_name, df in results.items()
    )
