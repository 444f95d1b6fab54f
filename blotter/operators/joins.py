"""Join helpers that broadcast based on measured size and otherwise salt skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from blotter.functions.conditions import all_of
from blotter.storage.scratch import checkpoint_measured

# Maximum size this library broadcasts, in uncompressed bytes. The session setting overrides the default.
BROADCAST_LIMIT_SETTING = "spark.blotter.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Target number of rows per salt value for each key in a salted join.
ROWS_PER_SALT = 1_000

_BYTES_PER_FIELD = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if it fits the limit. Otherwise joins with it shuffle."""
    return broadcast_with_stats(df)[0]


def broadcast_with_stats(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `broadcast_if_small`, but also return the estimated `bytes` and `aggregates`, computed in the same job."""
    checkpointed, metrics = checkpoint_measured(
        df, bytes=_estimate_bytes(df), **aggregates
    )
    return (
        broadcast(checkpointed)
        if can_broadcast(checkpointed, metrics["bytes"] or 0)
        else checkpointed
    ), metrics


def can_broadcast(df: DataFrame, size_bytes: int) -> bool:
    """Check whether `size_bytes` is within the broadcast limit of the DataFrame's session."""
    return size_bytes <= get_broadcast_limit(df)


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast limit of the DataFrame's session, in bytes."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in `keys`, using null-safe equality."""
    return _null_safe_filter_join(df, keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in `keys`, using null-safe equality."""
    return _null_safe_filter_join(df, keys, on, "left_anti")


def join_group_attributes(
    members: DataFrame, groups: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join `members` to `groups`, which has one row per key, handling skewed group sizes.

    `groups` is broadcast if it is small enough. Otherwise `members` is salted by the `spread_by` columns, and each
    group row is replicated only to the salts its members use, which avoids needless copies for small groups.
    """
    on = list(on)
    groups, size_bytes = _checkpoint_with_size(groups)
    if can_broadcast(groups, size_bytes):
        return members.join(broadcast(groups), on, "left")
    salted_members = members.withColumn(
        "salt", pmod(xxhash64(*spread_by), _max_salts(members))
    )
    replicated_groups = salted_members.select(*on, "salt").distinct().join(groups, on)
    return salted_members.join(replicated_groups, [*on, "salt"], "left").drop("salt")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner-join two DataFrames, spreading skewed keys across tasks.

    Adaptive query execution splits skewed partitions by byte size, but here the cost grows with the product of the
    two sides. Skewed keys are therefore detected from the row counts of `right` and salted.
    """
    return salted_join(
        left, right, right.groupBy(*on).count(), spread_by, rows_per_salt=rows_per_salt
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted inner or left join on the key columns of `key_counts`, which has one row with a `count` per key.

    For skewed keys, left rows are salted by a hash of the `spread_by` columns and right rows are replicated to
    every salt. Other keys join as usual.
    """
    on = [name for name in key_counts.columns if name != "count"]
    salts_needed = least(
        ceil(col("count") / rows_per_salt), lit(_max_salts(left))
    ).alias("salts")
    skewed_keys, size_bytes = _checkpoint_with_size(
        key_counts.filter(col("count") > rows_per_salt).select(*on, salts_needed)
    )
    if size_bytes == 0:
        return left.join(right, on, how)
    if can_broadcast(skewed_keys, size_bytes):
        skewed_keys = broadcast(skewed_keys)
    num_salts = coalesce("salts", lit(1))
    salted_left = left.join(skewed_keys, on, "left").withColumn(
        "salt", pmod(xxhash64(*spread_by), num_salts)
    )
    replicated_right = right.join(skewed_keys, on, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_left.drop("salts")
        .join(replicated_right.drop("salts"), [*on, "salt"], how)
        .drop("salt")
    )


def _max_salts(df: DataFrame) -> int:
    """Return the shuffle partition count, since more salts than partitions would add no parallelism."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its estimated size in bytes."""
    checkpointed, metrics = checkpoint_measured(df, bytes=_estimate_bytes(df))
    return checkpointed, metrics["bytes"] or 0


def _estimate_bytes(df: DataFrame) -> Column:
    dtypes = df.dtypes
    variable_width_cols = [
        name
        for name, sql_type in dtypes
        if sql_type in ("string", "binary") or "<" in sql_type
    ]
    lengths = (
        zeroifnull(octet_length(col(name).cast("string")))
        for name in variable_width_cols
    )
    return F.sum(sum(lengths, lit(_BYTES_PER_FIELD * len(dtypes)).cast("bigint")))


def _null_safe_filter_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    renamed_keys = keys.select(*on).toDF(*(f"wanted_{name}" for name in on))
    return df.join(
        renamed_keys, all_of(equal_null(name, f"wanted_{name}") for name in on), how
    )
