"""Date arithmetic, bucketing and formatting for timezone-naive (`timestamp_ntz`) timestamps.

`lit`, `date_format`, `date_trunc` and `timestamp_diff` convert naive timestamps through a time zone, which shifts
values that fall in a daylight-saving gap. The functions here return the same result in every time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    datediff,
    dayofweek,
    expr,
    lit,
    lpad,
    minute,
    pmod,
    replace,
    sequence,
    substring_index,
    trunc,
    when,
)

from blotter.functions.conditions import all_of, first_match, lookup

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)

# Hours in each daypart, in display order. Hours after midnight belong to their own calendar day.
DAYPARTS = {
    "Morning": (6, 7, 8, 9, 10, 11),
    "Afternoon": (12, 13, 14, 15, 16),
    "Evening": (17, 18, 19, 20, 21),
    "Night": (22, 23, 0, 1, 2, 3, 4, 5),
}


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Create a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_date_range(timestamp: Column, start: date, end: date) -> Column:
    """Build a filter for the dates `start` through `end`, inclusive, that supports Parquet predicate pushdown."""
    return (timestamp >= timestamp_ntz_literal(start)) & (
        timestamp < timestamp_ntz_literal(end + timedelta(days=1))
    )


def date_ranges(day: Column, boundaries: Sequence[date]) -> dict[str, Column]:
    """Split all dates into half-open ranges at the boundaries, and return each range's predicate keyed by name."""
    ranges = {}
    for start, end in pairwise([None, *sorted(boundaries), None]):
        conditions = ([day >= start] if start else []) + ([day < end] if end else [])
        ranges[f"{start or 'start'}..{end or 'end'}"] = all_of(conditions)
    return ranges


def days_before(reference_date: date | None, timestamp: Column) -> Column:
    """Return the number of calendar days from `timestamp` to `reference_date`."""
    return datediff(lit(reference_date), timestamp.cast("date"))


def interval_to_units(interval: Column, unit: timedelta) -> Column:
    """Convert an interval to whole units, truncating the remainder."""
    return call_function("div", interval, lit(unit))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a naive timestamp to microseconds since the Unix epoch."""
    return interval_to_units(timestamp - timestamp_ntz_literal(EPOCH), MICROSECOND)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a naive timestamp."""
    return timestamp_ntz_literal(EPOCH) + lit(MICROSECOND) * micros


def weekday(timestamp: Column) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(timestamp) - 1


def daypart(hour: Column) -> Column:
    """Map an hour to its daypart name."""
    return first_match((hour.isin(*hours), name) for name, hours in DAYPARTS.items())


def bucket_start(day: Column, granularity: Column) -> Column:
    """Truncate a date to the start of its 'day', 'week' (Monday) or 'month' bucket."""
    return lookup(
        granularity, {"day": day, "week": trunc(day, "week")}, trunc(day, "month")
    )


def bucket_starts(first_day: Column, last_day: Column, granularity: Column) -> Column:
    """Return the start dates of all buckets that overlap a non-empty date range."""
    start = bucket_start(first_day, granularity)
    return lookup(
        granularity,
        {
            "day": sequence(start, last_day),
            "week": sequence(start, last_day, expr("INTERVAL 7 DAYS")),
        },
        sequence(start, last_day, expr("INTERVAL 1 MONTH")),
    )


def bucket_label(start: Column, granularity: Column) -> Column:
    """Format a bucket's axis label: ``Mar 2, 2026``, ``wk of Mar 2, 2026`` or ``Mar 2026``."""
    day = format_short_date(start)
    return lookup(
        granularity,
        {"day": day, "week": concat(lit("wk of "), day)},
        date_format(start, "MMM yyyy"),
    )


def format_short_date(day: Column) -> Column:
    """Format a date like ``Jun 7, 2026``."""
    return date_format(day, "MMM d, yyyy")


def format_long_date(day: Column) -> Column:
    """Format a date like ``Sunday, June 7``."""
    return date_format(day, "EEEE, MMMM d")


def weekday_name(day: Column) -> Column:
    """Return a date's weekday name, like ``Sunday``."""
    return date_format(day, "EEEE")


def display_time(timestamp: Column) -> Column:
    """Format a timestamp like ``Jun 7, 2026, 9:05 PM``."""
    hour = F.hour(timestamp)
    return concat(
        format_short_date(timestamp.cast("date")),
        lit(", "),
        (pmod(hour - 1, 12) + 1).cast("string"),
        lit(":"),
        lpad(minute(timestamp).cast("string"), 2, "0"),
        when(hour < 12, " AM").otherwise(" PM"),
    )


def iso_seconds(timestamp: Column) -> Column:
    """Format a timestamp like ``2026-06-07T21:05:00``, truncating fractional seconds."""
    return replace(
        substring_index(timestamp.cast("string"), ".", 1), lit(" "), lit("T")
    )
