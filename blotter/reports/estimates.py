"""Approximate aggregations over the full history, using mergeable sketches so that only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    substr,
    substring_index,
    unhex,
    xxhash64,
    year,
    zeroifnull,
)

from blotter.functions.calendar import interval_to_units
from blotter.storage.scratch import checkpoint_measured

# 2^14 registers give HyperLogLog a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Number of groups for merging the per-task frequent-items sketches, so that no single task merges them all.
TASK_GROUPS = 256


def distinct_blocks(incidents: DataFrame) -> DataFrame:
    """Estimate the number of distinct blocks with incidents per jurisdiction and year. Null keys mark rollup rows."""
    sketch = hll_sketch_agg(
        xxhash64("jurisdiction", "block_address"), HLL_REGISTER_BITS
    )
    return (
        incidents.filter("block_address <> ''")
        .groupBy("jurisdiction", year("occurred_at").alias("occurred_year"))
        .agg(count("*").alias("incidents"), sketch.alias("blocks"))
        .cube("jurisdiction", "occurred_year")
        .agg(
            F.sum("incidents").alias("incident_count"),
            hll_sketch_estimate(hll_union_agg("blocks")).alias("distinct_blocks"),
        )
    )


def estimate_report_lags(
    incidents: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the offense-to-report lag in seconds, per jurisdiction and category (null for all)."""
    lag_seconds = interval_to_units(
        col("reported_at") - col("occurred_at"), timedelta(seconds=1)
    )
    quantiles = percentile_approx(
        lag_seconds, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        incidents.filter("reported_at >= occurred_at")
        .withColumn("offense_category", explode(array("offense_category", lit(None))))
        .groupBy("jurisdiction", "offense_category")
        .agg(
            count("*").alias("incident_count"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_frequent_addresses(
    facts: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every address with at least `min_share` of the incidents, and none with less than half that share.

    Each task group builds a top-k sketch, and the estimated counts are summed. The sketches are sized to keep the
    error below 0.25 * `min_share`, and the threshold is 0.75 * `min_share`. A sketch takes a single string key,
    so each address is prefixed with its hex-encoded jurisdiction.
    """
    top_k = lit(math.ceil(8 / min_share))
    max_tracked = lit(math.ceil(24 / min_share))
    address_key = concat_ws(":", F.hex("jurisdiction"), "block_address")
    sketches, metrics = checkpoint_measured(
        facts.filter("block_address <> ''")
        .withColumn("task_group", spark_partition_id() % TASK_GROUPS)
        .groupBy("task_group")
        .agg(
            count("*").alias("seen"),
            call_function("approx_top_k", address_key, top_k, max_tracked).alias(
                "leaders"
            ),
        ),
        incidents=zeroifnull(F.sum("seen")),
    )
    jurisdiction_hex = substring_index("item", ":", 1)
    return (
        sketches.select(inline("leaders"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimated_count"))
        .filter(col("estimated_count") >= 0.75 * min_share * metrics["incidents"])
        .select(
            unhex(jurisdiction_hex).cast("string").alias("jurisdiction"),
            substr("item", length(jurisdiction_hex) + 2).alias("block_address"),
            "estimated_count",
            lit(metrics["incidents"]).cast("bigint").alias("total_incidents"),
        )
    )
