"""Recent and full-history time filters used by most reports. Both are pushed down to the Parquet scan."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from blotter.functions.calendar import in_date_range, timestamp_ntz_literal
from blotter.schema import HISTORY_START

RECENT_DAYS = 90

# Some feeds report local time and others UTC, so timestamps slightly in the future are still valid.
CLOCK_SKEW_TOLERANCE = timedelta(days=1)


def occurred_since(as_of: datetime, days: int) -> Column:
    """Return a predicate for incidents at or after `as_of` minus `days`, with no upper bound."""
    return col("occurred_at") >= timestamp_ntz_literal(as_of - timedelta(days=days))


def is_recent(as_of: datetime, days: int = RECENT_DAYS) -> Column:
    """Return a predicate for incidents in the last `days` days, allowing for clock skew."""
    return occurred_since(as_of, days) & (
        col("occurred_at") <= timestamp_ntz_literal(as_of + CLOCK_SKEW_TOLERANCE)
    )


def filter_recent(
    facts_df: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Filter to incidents in the last `days` days."""
    return facts_df.filter(is_recent(as_of, days))


def filter_plausible_dates(facts_df: DataFrame, as_of: datetime) -> DataFrame:
    """Filter to incidents from `HISTORY_START` through the `as_of` date to exclude mistyped years."""
    return facts_df.filter(
        in_date_range(col("occurred_at"), HISTORY_START, as_of.date())
    )
