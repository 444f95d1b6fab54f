"""Helpers for creating, combining and nesting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, collect_list, inline, sort_array, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def local_frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame from a DDL schema and literal rows.

    Passing the rows as an Arrow table embeds them in the query plan, so the optimizer knows their size.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. If `pad` is set, fill missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), dfs
    )


def input_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's input size from plan statistics, without running it. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def computed_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a generator, which acts as an optimization barrier so they are evaluated once.

    With `withColumns`, the optimizer inlines an expression into every filter that references it and collapses
    adjacent projections. The generated code then repeats the work and can grow too large for the JVM to compile.
    """
    return rows.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def collect_sorted_list(
    element: Column, order_by: Sequence[Column | str], where: Column | None = None
) -> Column:
    """Aggregate `element` into an array in ascending `order_by` order. Use only for groups of bounded size."""
    entry = struct(*order_by, element.alias("element"))
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        "element"
    ]


def numbered(report: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based `position` column to a small report. For large tables, see `ranking.rank_within_groups`."""
    return (
        report.agg(collect_sorted_list(struct("*"), order_by).alias("rows"))
        .selectExpr("posexplode(rows) AS (place, row)")
        .selectExpr("row.*", "place + 1 AS position")
    )


def combine_single_row_frames(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine single-row DataFrames column-wise. The `others` run concurrently as scalar subqueries."""
    subqueries = {
        f"part_{i}": df.select(struct("*")).scalar() for i, df in enumerate(others)
    }
    return first.withColumns(subqueries).select(
        *first.columns, *(f"{name}.*" for name in subqueries)
    )
