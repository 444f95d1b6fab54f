"""Helpers for adding result columns to document DataFrames with arbitrary extra columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.texts import CHUNK_BYTES, chunks

# Maps a chunk of texts to one array per result column.
Analysis = Callable[[pa.Array], dict[str, Any]]


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def with_analysis(
    docs: DataFrame, schema: str, analyze: Analysis, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add the columns of a DDL `schema`, computed from `text` by an Arrow UDF. No other column leaves the JVM."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def analyze_batch(batch: pa.Array) -> pa.Array:
        texts = batch.cast(pa.string())
        tables = [
            pa.table(analyze(texts[chunk]), schema=arrow_schema)
            for chunk in chunks(texts, chunk_bytes)
        ]
        return (
            pa.concat_tables([arrow_schema.empty_table(), *tables])
            .to_struct_array()
            .combine_chunks()
        )

    results = arrow_udf(analyze_batch, result_type)(sanitize_text())
    # The inline generator stops the optimizer from re-evaluating the UDF for a filter on its results.
    return docs.select(*other_columns(docs, result_type.names), inline(array(results)))


def other_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the quoted names of all columns not in `exclude` (case-insensitive)."""
    excluded_names = {name.lower() for name in exclude}
    return [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in excluded_names
    ]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a `row` struct to avoid name collisions, and add a `row_key` shared only by identical rows.

    The key allows narrow results to be joined back even when `doc_id` is null or duplicated.
    """
    values = [col(name).cast("string") for name in other_columns(docs)]
    content_hash = xxhash64(*values, *(value.isNull() for value in values))
    return docs.select(
        concat_ws(":", "doc_id", content_hash).alias("row_key"),
        struct("*").alias("row"),
    )


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a fixed-size object. Each Python worker deserializes it once and reuses it across tasks."""
    return df.sparkSession.sparkContext.broadcast(_SelfContainedPickle(model))


@dataclass(frozen=True)
class _SelfContainedPickle:
    """Wrapper that unpickles as `value`, even where this package is not installed."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ValueError if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
