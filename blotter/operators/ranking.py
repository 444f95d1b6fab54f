"""Rank rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from blotter.operators.joins import broadcast_if_small
from blotter.storage.scratch import checkpoint


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their 1-based `position`.

    Spark limits each group to `n` rows per task before the shuffle, so skewed groups stay small.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def weighted_mode(value: Column, count: Column) -> Column:
    """Aggregate to the value with the highest count, or null if all counts are 0. Ties go to the lowest value."""
    return F.min(when(count > 0, struct(-count, value.alias("value"))))["value"]


def rank_within_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str | None = None,
) -> DataFrame:
    """Rank the rows of each group by `order_by`, which must not produce ties.

    Adds a 1-based `position` and `group_rows`, plus `running_weight` and `group_weight` if a `weight` column is
    given. A window function would sort each group in a single task. Instead, the rows are range-partitioned across
    the cluster, and each partition is offset by its group's totals in the preceding partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*group_by, *order_by).withColumns(
            {"range_no": spark_partition_id(), "row_no": monotonically_increasing_id()}
        )
    )
    partition_keys = [*group_by, "range_no"]
    group_window = Window.partitionBy(*group_by)
    cumulative_window = group_window.orderBy("range_no")
    offsets = (
        sorted_df.groupBy(*partition_keys)
        .agg(
            F.min("row_no").alias("first_row"),
            F.count("*").alias("size"),
            F.sum(weight or lit(0)).alias("load"),
        )
        .select(
            *partition_keys,
            (
                F.sum("size").over(cumulative_window)
                - col("size")
                - col("first_row")
                + 1
            ).alias("row_shift"),
            F.sum("size").over(group_window).alias("group_rows"),
            (F.sum("load").over(cumulative_window) - col("load")).alias(
                "weight_before"
            ),
            F.sum("load").over(group_window).alias("group_weight"),
        )
    )
    rank_cols = [(col("row_no") + col("row_shift")).alias("position"), "group_rows"]
    if weight:
        running_window = (
            Window.partitionBy(*partition_keys)
            .orderBy("row_no")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        rank_cols += [
            (col("weight_before") + F.sum(weight).over(running_window)).alias(
                "running_weight"
            ),
            "group_weight",
        ]
    return sorted_df.join(broadcast_if_small(offsets), partition_keys).select(
        *df.columns, *rank_cols
    )
