"""Strict parsing of timestamps and numbers that agencies deliver as strings. Invalid values become null.

A plain `try_cast` is too permissive: it accepts ``2024`` as a timestamp and ``1d`` as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, nullifzero, rint, substring_index, when

from blotter.functions.calendar import from_epoch_micros

ISO_TIME_PATTERN = (
    r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|\+00:00)?)? *\z"
)
EPOCH_TIME_PATTERN = r"^ *-?\d+(?:\.0)? *\z"
NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"

# From the first millisecond of year 1 to the last millisecond of year 9999.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def iso_time(text: Column) -> Column:
    """Parse an ISO date with an optional time and UTC suffix as a `timestamp_ntz`."""
    return when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_time(text: Column) -> Column:
    """Parse integer epoch milliseconds, with an optional ``.0`` suffix, as a `timestamp_ntz` in UTC."""
    millis = substring_index(text, ".", 1).try_cast("bigint")
    return when(
        text.rlike(EPOCH_TIME_PATTERN) & millis.between(*EPOCH_MILLIS_RANGE),
        from_epoch_micros(millis * 1000),
    )


def number(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    value = when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    # Infinity times zero is NaN, which becomes null. Unlike a conditional, this form parses the text only once.
    return nanvl(value + value * 0, lit(None))


def coordinate(text: Column) -> Column:
    """Parse a latitude or longitude. Agencies report failed geocoding as zero, so zero becomes null."""
    return nullifzero(number(text))


def rounded_count(text: Column) -> Column:
    """Parse a number and round half to even, returning null if it overflows a 32-bit integer."""
    return rint(number(text)).try_cast("int")


def whole_number(text: Column, sql_type: str) -> Column:
    """Parse a number as the given integer type, returning null if it is fractional or out of range."""
    value = number(text)
    return when(value == rint(value), value.try_cast(sql_type))
