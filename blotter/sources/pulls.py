"""Audit recorded pulls for complete pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    max_by,
    posexplode,
    when,
    zeroifnull,
)

from blotter.sources.feeds import Protocol
from blotter.sources.responses import parse_pages, uses_protocol

PULL_KEY = ("run_id", "source", "endpoint", "layer_no")


def audit_pulls(responses: DataFrame) -> DataFrame:
    """Return one row per pull with its `attempts`, `pages`, `records` and `status`.

    A pull is 'broken' if the last attempt for any page failed, 'complete' if contiguous full pages run from
    offset 0 to a single short page, and 'unfinished' otherwise.

    To avoid sorting a pull's pages in a single task, each full page emits the next expected offset. Pagination
    is complete when every offset except 0 is expected exactly once and every expected offset was fetched.
    """
    offset = col("offset")
    page_size = col("page_size")
    next_offset = when(
        (col("records") >= page_size) & (page_size > 0),
        col("page_offset").cast("bigint") + page_size,
    )
    is_fetched = col("announced") == 0
    offsets = (
        count_page_records(responses)
        .select(
            "*",
            posexplode(array("page_offset", next_offset)).alias("announced", "offset"),
        )
        .filter(is_fetched | offset.isNotNull())
        .groupBy(*PULL_KEY, "offset")
        .agg(
            F.sum("announced").alias("announcements"),
            *(
                F.sum(when(is_fetched, col(name))).alias(name)
                for name in ("attempts", "records", "page_size")
            ),
        )
    )
    is_contiguous = (
        (offset >= 0)
        & (page_size > 0)
        & (col("announcements") == when(offset == 0, 0).otherwise(1))
    )
    status = (
        when(count("records") < count("attempts"), "broken")
        .when(count_if(is_contiguous) == count("*"), "complete")
        .otherwise("unfinished")
    )
    return offsets.groupBy(*PULL_KEY).agg(
        F.sum("attempts").alias("attempts"),
        count("attempts").alias("pages"),
        zeroifnull(F.sum("records")).alias("records"),
        status.alias("status"),
    )


def count_page_records(responses: DataFrame) -> DataFrame:
    """Return each page request's attempt count, and its last attempt's page size and record count (null if failed).

    Records are counted before the aggregation to avoid shuffling response bodies.
    """
    pages = responses.filter("kind = 'page'")
    parsed = (
        parse_pages(
            pages.filter(uses_protocol(protocol)), protocol, exact_numbers=False
        )
        for protocol in Protocol
    )
    socrata_counts, arcgis_counts = (
        df.withColumn("records", array_size("records")) for df in parsed
    )
    return (
        socrata_counts.unionByName(arcgis_counts)
        .groupBy(*PULL_KEY, "page_offset")
        .agg(
            count("*").alias("attempts"),
            max_by("page_size", "response_id").alias("page_size"),
            max_by("records", "response_id").alias("records"),
        )
    )
