"""Rate, percent change and threshold calculations on counts.

Counts often fall exactly on thresholds and rounding ties, so both are evaluated with exact arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    lit,
    pmod,
    try_divide,
    when,
)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full bigint range."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def round_half_up(value: Column, scale: int) -> Column:
    """Round a double to `scale` decimal places, ties away from zero. Values too large for a fraction are unchanged."""
    return when(
        F.abs(value) < 2.0**52, F.round(value * 10.0**scale) / 10.0**scale
    ).otherwise(value)


def divide_half_even(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient of two integers rounded half to even, or null if the denominator is zero."""
    quotient = try_divide(numerator.cast("decimal(19, 0)"), denominator.cast("bigint"))
    return bround(quotient, scale).cast("double")


def percent_change(count: Column, baseline: Column) -> Column:
    """Return the percent change from `baseline` to `count`, or null if the baseline is zero."""
    return try_divide(100 * (count - baseline), baseline)


def per_100k(count: Column, population: Column) -> Column:
    """Return the rate per 100,000 residents, or 0 if the population is null or zero."""
    return coalesce(try_divide(count, population) * 1e5, lit(0.0))


def compare_to_ratio(count: Column, baseline: Column, ratio: Fraction) -> Column:
    """Return a positive, zero or negative value when `count` is above, equal to or below `ratio * baseline`."""
    return count * ratio.denominator - baseline * ratio.numerator


@dataclass(frozen=True)
class ToleranceBand:
    """Labels for a count that is above, below or within a relative tolerance of its baseline."""

    tolerance: Fraction
    above: str
    below: str
    within: str

    def of(self, count: Column, baseline: Column) -> Column:
        """Classify a count against its baseline. Boundary values and non-positive baselines map to `within`."""
        return (
            when(baseline <= 0, self.within)
            .when(compare_to_ratio(count, baseline, 1 + self.tolerance) > 0, self.above)
            .when(compare_to_ratio(count, baseline, 1 - self.tolerance) < 0, self.below)
            .otherwise(self.within)
        )


WEEK_OVER_WEEK = ToleranceBand(Fraction("0.03"), "up", "down", "same")
DAY_AGAINST_FORTNIGHT = ToleranceBand(Fraction("0.10"), "above", "below", "near")
DAY_AGAINST_WEEKDAY = ToleranceBand(Fraction("0.15"), "higher", "quieter", "typical")
