"""Anomaly detection: flag slices whose daily count deviates from their day-of-week baseline.

A slice is a (jurisdiction, offense category) pair. Its baseline for a date is the mean count on the same weekday
over the preceding weeks, with missing days counted as zero. Slices below the minimum baseline are never flagged.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from blotter.functions.arithmetic import compare_to_ratio, floor_div
from blotter.functions.conditions import sum_if
from blotter.reports.trends import TrendHistory

SLICE_COLUMNS = ("jurisdiction", "offense_category")


@dataclass(frozen=True)
class SignalRule:
    """Anomaly thresholds. The expressions require a `baseline_total` column, the sum over the lookback weeks."""

    weeks: int = 8
    min_baseline: int = 3
    spike_ratio: Fraction = Fraction("1.5")
    lull_ratio: Fraction = Fraction("0.5")

    @property
    def lookback_days(self) -> int:
        """Length of the baseline lookback window in days."""
        return 7 * self.weeks

    @property
    def baseline(self) -> Column:
        """Mean same-weekday count over the lookback window."""
        return col("baseline_total") / self.weeks

    @property
    def is_thin(self) -> Column:
        """Whether the baseline is below the minimum needed for a meaningful comparison."""
        return col("baseline_total") < self.min_baseline * self.weeks

    @property
    def spike_count(self) -> Column:
        """Minimum count that reaches the spike ratio."""
        ratio = self.spike_ratio
        return -floor_div(
            -col("baseline_total") * ratio.numerator, ratio.denominator * self.weeks
        )

    def direction(self, count: Column) -> Column:
        """Classify a count as 'spike' or 'lull', or return null if it is not flagged."""
        scaled_count = count * self.weeks
        baseline_total = col("baseline_total")
        return (
            when(self.is_thin, None)
            .when(
                compare_to_ratio(scaled_count, baseline_total, self.spike_ratio) >= 0,
                "spike",
            )
            .when(
                compare_to_ratio(scaled_count, baseline_total, self.lull_ratio) <= 0,
                "lull",
            )
        )


DEFAULT_RULE = SignalRule()


def with_baselines(daily_df: DataFrame, rule: SignalRule = DEFAULT_RULE) -> DataFrame:
    """Return `incident_count` and `baseline_total` per slice for every `occurred_date` that has either.

    Each daily count is exploded onto the later dates whose baseline includes it, so dates without incidents appear.
    """
    is_original_date = col("ahead") == 0
    return (
        daily_df.withColumn(
            "ahead", explode(sequence(lit(0), lit(rule.lookback_days), lit(7)))
        )
        .groupBy(
            *SLICE_COLUMNS, date_add("occurred_date", "ahead").alias("occurred_date")
        )
        .agg(
            sum_if(is_original_date, "incident_count").alias("incident_count"),
            sum_if(~is_original_date, "incident_count").alias("baseline_total"),
        )
    )


def build_signal_history(
    history: TrendHistory, rule: SignalRule = DEFAULT_RULE
) -> DataFrame:
    """Return the signals for all dates with a full lookback window, each with its running streak length in days."""
    first_date = history.extent.first + timedelta(days=rule.lookback_days)
    count = col("incident_count")
    signals_df = (
        with_baselines(history.daily, rule)
        .filter(col("occurred_date").between(first_date, history.extent.last))
        .select(
            *SLICE_COLUMNS,
            col("occurred_date").alias("signal_date"),
            "incident_count",
            rule.baseline.alias("baseline"),
            try_divide(count, rule.baseline).alias("ratio"),
            rule.direction(count).alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )
    signal_window = Window.partitionBy(*SLICE_COLUMNS, "direction").orderBy(
        "signal_date"
    )
    streak_window = Window.partitionBy(*SLICE_COLUMNS, "direction", "streak").orderBy(
        "signal_date"
    )
    return (
        # Gaps and islands: the date minus its row number is constant across consecutive dates.
        signals_df.withColumn(
            "streak", date_sub("signal_date", row_number().over(signal_window))
        )
        .withColumn("streak_days", row_number().over(streak_window))
        .drop("streak")
    )
