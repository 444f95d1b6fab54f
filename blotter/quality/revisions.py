"""Audits of how agency corrections change incidents and counts after initial publication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from blotter.sources.feeds import DC, MOCO


def build_revision_history(raw_dc: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of dc incidents. A batch creates a new version only if it changes the incident.

    Rows are first reduced to one per incident and batch, which bounds each window partition by the number of batches.
    """
    batch_window = Window.partitionBy("ccn").orderBy("valid_from")
    return (
        raw_dc.filter("ccn IS NOT NULL")
        .withColumns(
            {"reported_at": DC.cursor, "occurred_at": DC.time(col("start_date"))}
        )
        .groupBy("ccn", col("extracted_at").alias("valid_from"))
        .agg(
            F.max(
                struct("reported_at", "extracted_at", "occurred_at", "offense", "block")
            ).alias("best_in_batch")
        )
        .withColumn("best", F.max("best_in_batch").over(batch_window))
        .withColumn("state", col("best").dropFields("extracted_at"))
        .withColumn("state_before", lag("state").over(batch_window))
        .filter("NOT state <=> state_before")
        .select(
            "ccn",
            row_number().over(batch_window).alias("version_no"),
            "state.*",
            "valid_from",
            lead("valid_from").over(batch_window).alias("valid_to"),
        )
    )


def compare_daily_counts(raw_moco: DataFrame, published_on: date) -> DataFrame:
    """Compare moco's daily counts from batches up to `published_on` with current counts, and break down the change."""
    previous_date = col("date_then")
    latest_date = col("date_now")
    occurred_date = col("occurred_date")
    return (
        raw_moco.filter("incident_id IS NOT NULL")
        .withColumn("occurred_date", MOCO.cursor.cast("date"))
        .groupBy("incident_id")
        .agg(
            F.max(when(col("extract_date") <= published_on, occurred_date)).alias(
                "date_then"
            ),
            F.max(occurred_date).alias("date_now"),
        )
        .filter(latest_date.isNotNull())
        .withColumn(
            "occurred_date",
            explode(
                when(
                    previous_date != latest_date, array(previous_date, latest_date)
                ).otherwise(array(latest_date))
            ),
        )
        .groupBy(occurred_date)
        .agg(
            count_if(previous_date == occurred_date).alias("count_then"),
            count_if(latest_date == occurred_date).alias("count_now"),
            count_if(previous_date.isNull()).alias("added"),
            count_if(previous_date != occurred_date).alias("moved_in"),
            count_if(latest_date != occurred_date).alias("moved_out"),
        )
    )
