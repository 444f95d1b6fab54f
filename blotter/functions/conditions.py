"""Helpers for combining predicates and inlining small lookup tables as column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, create_map, lit, struct, when

Value = Column | str | bool | int | float | date | None


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(or_, list(conditions) or [lit(False)])


def first_match(
    branches: Iterable[tuple[Column, Value]], default: Value = None
) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition."""
    first, *rest = branches
    return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first)).otherwise(
        default
    )


def lookup(key: Column, mapping: Mapping[str, Value], default: Value = None) -> Column:
    """Look up a key in a small mapping, falling back to `default`."""
    return first_match(
        ((key == code, value) for code, value in mapping.items()), default
    )


def constant_map(mapping: Mapping[str, Value]) -> Column:
    """Build a literal map column from a small mapping."""
    return create_map(*(lit(part) for entry in mapping.items() for part in entry))


def constant_structs(records: Iterable[Mapping[str, Value]]) -> Column:
    """Build a literal array of structs. Use with `inline` to expand each row into one row per record."""
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in record.items()))
            for record in records
        )
    )


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))
