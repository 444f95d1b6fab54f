"""Forecast each slice's daily counts from the incidents up to a cutoff date.

The model is a Poisson rate: the slice's weekly level times its day-of-week share. Both are estimated from the
full history, with weights that decay exponentially by week. Each slice's share is shrunk towards the pooled share
of all slices, which stabilizes the estimate for sparse slices.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, floor, lit, sequence

from blotter.functions.calendar import in_date_range, days_before
from blotter.functions.conditions import sum_if
from blotter.reports.signals import DEFAULT_RULE, SLICE_COLUMNS
from blotter.schema import HISTORY_START

# A slice's level tracks recent weeks. Its weekly seasonality changes slowly, so it uses a much longer half-life.
LEVEL_HALF_LIFE_DAYS = 21
SEASONALITY_HALF_LIFE_DAYS = 182

# Prior strength: a slice's own seasonality outweighs the pooled estimate once it has more incidents than this.
SEASONALITY_PRIOR_INCIDENTS = 1_000

_WEEKLY_DECAY = 0.5 ** (7 / LEVEL_HALF_LIFE_DAYS)
_WEEKLY_SEASONALITY_DECAY = 0.5 ** (7 / SEASONALITY_HALF_LIFE_DAYS)


def forecast_slices(facts: DataFrame, cutoff: date, days: int = 14) -> DataFrame:
    """Return each slice's `predicted_count` for the dates after `cutoff`, with the actual count and naive baseline."""
    horizon_window = Window.partitionBy("ahead")
    weeks_of_history = (F.max("oldest").over(horizon_window) + 1) / 7
    level = (
        col("discounted")
        * (1 - _WEEKLY_DECAY)
        / (1 - F.pow(_WEEKLY_DECAY, weeks_of_history))
    )
    pooled_share = (F.sum("on_weekday").over(horizon_window) + 1) / (
        F.sum("on_all_days").over(horizon_window) + 7
    )
    prior_weight = SEASONALITY_PRIOR_INCIDENTS
    weekday_share = (col("on_weekday") + prior_weight * pooled_share) / (
        col("on_all_days") + prior_weight
    )
    return _slice_statistics(facts, cutoff, days).select(
        *SLICE_COLUMNS,
        date_add(lit(cutoff), "ahead").alias("forecast_date"),
        "actual_count",
        DEFAULT_RULE.baseline.alias("baseline"),
        F.round(level * weekday_share, 6).alias("predicted_count"),
    )


def _slice_statistics(facts: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Aggregate model inputs and actual counts by slice and forecast horizon (`ahead`), for slices with history."""
    age, horizon = col("age"), col("ahead")
    is_same_weekday = (age + horizon) % 7 == 0
    in_baseline_window = age.between(0, DEFAULT_RULE.lookback_days - 1)
    return (
        facts.filter(
            in_date_range(
                col("occurred_at"), HISTORY_START, cutoff + timedelta(days=days)
            )
        )
        .groupBy(*SLICE_COLUMNS, days_before(cutoff, col("occurred_at")).alias("age"))
        .count()
        .withColumn("discounted", col("count") * F.pow(_WEEKLY_DECAY, floor(age / 7)))
        .withColumn(
            "for_rhythm",
            col("count") * F.pow(_WEEKLY_SEASONALITY_DECAY, floor(age / 7)),
        )
        .withColumn("ahead", explode(sequence(lit(1), lit(days))))
        .groupBy(*SLICE_COLUMNS, horizon)
        .agg(
            F.max(age).alias("oldest"),
            sum_if(age >= 0, "discounted").alias("discounted"),
            sum_if(age >= 0, "for_rhythm").alias("on_all_days"),
            sum_if((age >= 0) & is_same_weekday, "for_rhythm").alias("on_weekday"),
            sum_if(in_baseline_window & is_same_weekday, "count").alias(
                "baseline_total"
            ),
            sum_if(age == -horizon, "count").alias("actual_count"),
        )
        .filter("oldest >= 0")
    )
