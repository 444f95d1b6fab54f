"""Serialize and parse the compact table format of published files: ``{"columns": [names], "rows": [[values]]}``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    col,
    collect_list,
    from_json,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullifzero,
    posexplode,
    reverse,
    size,
    struct,
    when,
)

from blotter.functions.arithmetic import floor_div
from blotter.functions.conditions import Value
from blotter.functions.parsing import iso_time, number, whole_number
from blotter.operators.documents import (
    as_written,
    protect_number_literals,
    with_parsed_json,
)
from blotter.operators.frames import local_frame

ROWS_PER_FILE = 2**15

_PARSERS_BY_TYPE = {
    "string": lambda text: text,
    "timestamp_ntz": iso_time,
    "double": number,
    "tinyint": lambda text: whole_number(text, "tinyint"),
}


def assign_shards(
    df: DataFrame, order_by: Sequence[str | Column], rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Sort globally and add an increasing `row_no` and a `shard` of at most `rows_per_file` consecutive rows.

    A placeholder row with a null `row_no` is appended so that empty input still produces one shard.
    """
    return (
        df.orderBy(*order_by)
        .withColumn("row_no", monotonically_increasing_id())
        .withColumn("shard", floor_div(col("row_no"), rows_per_file))
        .unionByName(
            local_frame(df.sparkSession, "shard bigint", [[0]]),
            allowMissingColumns=True,
        )
    )


def collect_row_arrays(columns: Sequence[str], condition: Column) -> Column:
    """Aggregate a shard's rows matching `condition`, in `row_no` order. Values are variants to allow mixed types."""
    values = array(*(col(name).cast("variant") for name in columns))
    collected_rows = collect_list(
        when(condition, struct("row_no", values.alias("values")))
    )
    return array_sort(
        collected_rows,
        lambda left, right: (left["row_no"] - right["row_no"]).cast("int"),
    )["values"]


def build_shard_documents(
    sharded_df: DataFrame, fields: Mapping[str, Value]
) -> DataFrame:
    """Group `assign_shards` output into one row per `shard`, with a constant or aggregate column per field."""
    return sharded_df.groupBy("shard").agg(
        *(lit(value).alias(name) for name, value in fields.items())
    )


def pack(
    df: DataFrame,
    order_by: Sequence[str | Column],
    metadata: Mapping[str, Value],
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Build one document per `shard`, containing the constant `metadata` fields, `columns` and `rows`."""
    fields = {
        **metadata,
        "columns": lit(df.columns),
        "rows": collect_row_arrays(df.columns, isnotnull("row_no")),
    }
    return build_shard_documents(assign_shards(df, order_by, rows_per_file), fields)


def unpack(files: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse each file's `body` into typed rows with their `position`, preserving the file's other columns.

    Columns are resolved by name from each file's own header to support schema evolution. Malformed files are
    skipped, and unparseable values become null.
    """
    passthrough_columns = [name for name in files.columns if name != "body"]
    header = col("content.columns")
    last_indices = (
        size(header) - nullifzero(array_position(reverse(header), name))
        for name in columns
    )
    raw_values = {
        name: as_written(get("row", col("places")[index]))
        for index, name in enumerate(columns)
    }
    return (
        with_parsed_json(
            files,
            protect_number_literals(col("body")),
            "struct<columns: array<string>, rows: array<string>>",
        )
        .filter(header.isNotNull())
        .select(
            *passthrough_columns,
            array(*last_indices).cast("array<int>").alias("places"),
            "content.rows",
        )
        .select(
            *passthrough_columns, "places", posexplode("rows").alias("position", "row")
        )
        .withColumn("row", from_json("row", "array<string>"))
        .withColumns(raw_values)
        .select(
            *passthrough_columns,
            "position",
            *(
                _PARSERS_BY_TYPE[sql_type](col(name)).alias(name)
                for name, sql_type in columns.items()
            ),
        )
    )
