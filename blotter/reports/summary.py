"""Headline metrics for the home page."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    transform,
    when,
    zeroifnull,
)

from blotter.functions.arithmetic import WEEK_OVER_WEEK, divide_half_even
from blotter.functions.calendar import in_date_range
from blotter.functions.conditions import lookup, sum_if
from blotter.functions.labels import category_label, jurisdiction_label
from blotter.functions.text import counted, format_template, signed_percent
from blotter.operators.frames import collect_sorted_list
from blotter.operators.ranking import weighted_mode
from blotter.reports.windows import occurred_since

NO_DATA_MESSAGE = "No incidents are on record yet."

_GROUP = ("occurred_date", "jurisdiction", "offense_category")


def summary(facts_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row of totals, recent counts and the week-over-week change, computed in a single scan."""
    return summarize_counts(compute_headline_counts(facts_df, as_of))


def compute_headline_counts(facts_df: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate the summary counts and `earliest` timestamp per `occurred_date`, jurisdiction and category.

    The trailing windows have no upper bound, so future-dated incidents count as new.
    """
    count_conditions = {
        "total_records": lit(True),
        "new_incidents_24h": occurred_since(as_of, 1),
        "new_incidents_48h": occurred_since(as_of, 2),
        "today_count": in_date_range(col("occurred_at"), as_of.date(), as_of.date()),
        "last_7d_count": occurred_since(as_of, 7),
        "prev_7d_count": occurred_since(as_of, 14) & ~occurred_since(as_of, 7),
        "unlocated": isnull("latitude"),
    }
    return (
        facts_df.withColumn("occurred_date", to_date("occurred_at"))
        .groupBy(*_GROUP)
        .agg(
            F.min("occurred_at").alias("earliest"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )


def summarize_counts(daily_df: DataFrame) -> DataFrame:
    """Roll up the output of `compute_headline_counts` into the one-row `summary`."""
    count_cols = [
        name for name in daily_df.columns if name not in (*_GROUP, "earliest")
    ]
    subtotals_df = (
        daily_df.unpivot(
            ["earliest", *count_cols],
            ["jurisdiction", "offense_category"],
            "dimension",
            "code",
        )
        .groupBy("dimension", "code")
        .agg(
            F.min("earliest").alias("earliest"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )
    is_jurisdiction = col("dimension") == "jurisdiction"
    last_7d_count = col("last_7d_count")
    prev_7d_count = col("prev_7d_count")
    totals_df = subtotals_df.agg(
        *(sum_if(is_jurisdiction, name).alias(name) for name in count_cols),
        collect_sorted_list(
            struct("code", "total_records"), ["code"], is_jurisdiction
        ).alias("sources"),
        F.min("earliest").cast("date").alias("data_start_date"),
        weighted_mode(col("code"), when(~is_jurisdiction, last_7d_count)).alias(
            "top_category_7d"
        ),
    )
    pct_change = divide_half_even(
        100 * (last_7d_count - prev_7d_count), prev_7d_count, 1
    )
    pct_missing_coords = divide_half_even(
        100 * col("unlocated"), col("total_records"), 1
    )
    return totals_df.select(
        "total_records",
        col("sources.code").alias("sources_active"),
        col("sources.total_records").alias("source_records"),
        "data_start_date",
        "new_incidents_24h",
        "new_incidents_48h",
        "today_count",
        "last_7d_count",
        "prev_7d_count",
        pct_change.alias("pct_change_7d"),
        WEEK_OVER_WEEK.of(100 + pct_change, lit(100)).alias("direction"),
        "top_category_7d",
        zeroifnull(pct_missing_coords).alias("pct_missing_coords"),
    )


def build_weekly_headline(summary_df: DataFrame) -> DataFrame:
    """Select the weekly metrics from `summary` and add a `sentence` column describing them."""
    volume_text = format_template(
        "The last seven days brought {incidents} in {places}.",
        incidents=counted(col("last_7d_count"), "incident"),
        places=array_join(transform("sources_active", jurisdiction_label), ", "),
    )
    trend_text = format_template(
        "That is {direction} the week before ({change}).",
        direction=lookup(
            col("direction"), {"up": "up on", "down": "down on"}, "level with"
        ),
        change=signed_percent(col("pct_change_7d")),
    )
    top_category_text = format_template(
        "{category} led.", category=category_label(col("top_category_7d"))
    )
    headline_text = concat_ws(
        " ",
        volume_text,
        when(isnotnull("pct_change_7d"), trend_text),
        when(isnotnull("top_category_7d"), top_category_text),
    )
    sentence = when(col("total_records") == 0, NO_DATA_MESSAGE).otherwise(headline_text)
    return summary_df.select(
        "last_7d_count",
        "pct_change_7d",
        "direction",
        "top_category_7d",
        sentence.alias("sentence"),
    )
