"""Forecast each hexagonal cell's count for the week after a cutoff date.

The model is a linear regression on the cell's lagged weekly means. It is fitted on every week of the history,
with recent weeks weighted most heavily.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
)

from blotter.functions.calendar import in_date_range, days_before
from blotter.functions.conditions import sum_if
from blotter.schema import HISTORY_START
from blotter.spatial.grid import CELL, FLAT_GRID
from blotter.storage.scratch import checkpoint

# Lag features: a cell's mean count over each of these ranges of weeks before the target week.
LAG_WEEK_RANGES = ((1, 1), (2, 4), (5, 12))
FEATURE_COLUMNS = [f"weeks_{first}_to_{last}" for first, last in LAG_WEEK_RANGES]

# Half-life of the exponential decay applied to each week's sample weight.
HALF_LIFE_WEEKS = 13


def forecast_cells(facts: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the week after `cutoff` for cells with history, returning predicted, actual and previous-week counts."""
    features = checkpoint(_build_weekly_features(facts, cutoff + timedelta(days=7)))
    prediction = sum(
        weight * col(name)
        for name, weight in zip(
            FEATURE_COLUMNS, _fit_lag_weights(features.filter("age > 0")), strict=True
        )
    )
    return features.filter("age = 0 AND has_past").select(
        *CELL,
        col(FEATURE_COLUMNS[0]).cast("bigint").alias("last_week_count"),
        "actual_count",
        greatest(prediction, lit(0.0)).alias("predicted_count"),
    )


def _build_weekly_features(facts: DataFrame, end_date: date) -> DataFrame:
    """Compute `actual_count` and `FEATURE_COLUMNS` per cell and `age` (weeks before the week ending on `end_date`).

    Each count is exploded to the weeks that use it and to the final week, which every cell needs a row for. Weeks
    with no contributing counts are omitted: they would be all zeros and would not affect the fit.
    """
    target_ages = sequence(
        greatest(col("own_age") - LAG_WEEK_RANGES[-1][1], lit(0)), "own_age"
    )
    lag = col("own_age") - col("age")
    means = (
        sum_if(lag.between(first, last), "count") / (last - first + 1)
        for first, last in LAG_WEEK_RANGES
    )
    return (
        FLAT_GRID.with_cells(
            facts.filter(in_date_range(col("occurred_at"), HISTORY_START, end_date))
        )
        .groupBy(
            *CELL,
            floor(days_before(end_date, col("occurred_at")) / 7)
            .cast("int")
            .alias("own_age"),
        )
        .count()
        .withColumn("age", explode(array_union(target_ages, lit([0]))))
        .groupBy(*CELL, "age")
        .agg(
            sum_if(lag == 0, "count").alias("actual_count"),
            bool_or(lag > 0).alias("has_past"),
            *(
                mean.alias(name)
                for name, mean in zip(FEATURE_COLUMNS, means, strict=True)
            ),
        )
    )


def _fit_lag_weights(features: DataFrame) -> list[float]:
    """Fit weighted least squares by aggregating the normal equations in Spark and solving the 3x3 system locally.

    The variance of a count grows with its mean, so high-count cells are downweighted to avoid dominating the fit.
    A small ridge penalty towards equal weights keeps the system solvable when there is little history.
    """
    examples = features.withColumn(
        "weight",
        F.pow(0.5, col("age") / HALF_LIFE_WEEKS) / (1 + greatest(*FEATURE_COLUMNS)),
    )
    columns = [*FEATURE_COLUMNS, "actual_count"]
    sums = (
        F.sum(col("weight") * col(row) * col(column))
        for row in FEATURE_COLUMNS
        for column in columns
    )
    equations = np.array(
        [total or 0.0 for total in examples.agg(*sums).first()]
    ).reshape(len(FEATURE_COLUMNS), -1)
    gram = equations[:, :-1]
    moments = equations[:, -1]
    return (
        np.linalg.solve(
            gram + np.eye(len(FEATURE_COLUMNS)), moments + 1 / len(FEATURE_COLUMNS)
        )
        .round(6)
        .tolist()
    )
