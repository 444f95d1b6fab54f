"""Data quality audits for the fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    equal_null,
    isnull,
    lead,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from blotter.reports.windows import filter_plausible_dates
from blotter.warehouse.fact_table import TRACKED_COLUMNS

GAP_LOOKBACK_DAYS = 28


def find_coverage_gaps(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Return each jurisdiction's date ranges with no incidents, from its first incident through `as_of`.

    `incidents_before` helps distinguish an outage in a high-volume feed from a normal gap in a low-volume one.
    """
    today = lit(as_of.date())
    date_window = Window.partitionBy("jurisdiction").orderBy(unix_date("day"))
    return (
        filter_plausible_dates(facts, as_of)
        .groupBy("jurisdiction", to_date("occurred_at").alias("day"))
        .count()
        .select(
            "jurisdiction",
            date_add("day", 1).alias("gap_start"),
            coalesce(date_sub(lead("day").over(date_window), 1), today).alias(
                "gap_end"
            ),
            F.sum("count")
            .over(date_window.rangeBetween(1 - GAP_LOOKBACK_DAYS, 0))
            .alias("incidents_before"),
        )
        .filter("gap_start <= gap_end")
        .select(
            "jurisdiction",
            "gap_start",
            "gap_end",
            (datediff("gap_end", "gap_start") + 1).alias("gap_days"),
            (col("gap_end") == today).alias("ongoing"),
            "incidents_before",
        )
    )


def reconcile_facts(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Reconcile two fact tables by jurisdiction and category, grouping each row by the values in its own table."""
    compared_fields = struct("jurisdiction", *TRACKED_COLUMNS)
    is_stored = col("is_stored")
    is_unmatched = isnull("other")
    occurred_at = col("fact.occurred_at")
    return (
        stored.select("incident_key", compared_fields.alias("stored"))
        .join(
            rebuilt.select("incident_key", compared_fields.alias("rebuilt")),
            "incident_key",
            "full",
        )
        .selectExpr(
            "stack(2, true, stored, rebuilt, false, rebuilt, stored) AS (is_stored, fact, other)"
        )
        .filter("fact IS NOT NULL")
        .groupBy("fact.jurisdiction", "fact.offense_category")
        .agg(
            count_if(is_stored).alias("stored_rows"),
            count_if(~is_stored).alias("rebuilt_rows"),
            F.min(when(is_stored, occurred_at)).alias("stored_first"),
            F.max(when(is_stored, occurred_at)).alias("stored_last"),
            F.min(when(~is_stored, occurred_at)).alias("rebuilt_first"),
            F.max(when(~is_stored, occurred_at)).alias("rebuilt_last"),
            count_if(is_stored & is_unmatched).alias("only_stored"),
            count_if(~is_stored & is_unmatched).alias("only_rebuilt"),
            count_if(is_stored & ~is_unmatched & ~equal_null("fact", "other")).alias(
                "differing"
            ),
        )
    )
