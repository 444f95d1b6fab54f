"""Data quality constraints for warehouse tables. Parquet enforces none, so they are checked before publishing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
)

from blotter.functions.calendar import in_date_range
from blotter.functions.conditions import all_of, any_of
from blotter.functions.geometry import outside_region
from blotter.functions.labels import CATEGORIES, JURISDICTIONS
from blotter.operators.frames import union_all
from blotter.schema import HISTORY_START, OFFENSE_MAP_COLUMNS

REQUIRED_FACT_COLUMNS = (
    "incident_key",
    "jurisdiction",
    "source_incident_id",
    "offense_category",
    "severity_weight",
    "loaded_at",
)


class ConstraintViolation(RuntimeError):
    """Raised when a table violates a blocking constraint and cannot be published."""


def count_fact_violations(facts: DataFrame) -> DataFrame:
    """Count a fact table's blocking constraint violations, returning `rule`, `blocking` and `violations` columns."""
    return _count_integrity_violations(
        facts, "fact", ["incident_key"], REQUIRED_FACT_COLUMNS
    )


def count_offense_map_violations(offense_map: DataFrame) -> DataFrame:
    """Count an offense map's blocking constraint violations."""
    return _count_integrity_violations(
        offense_map,
        "map",
        ["jurisdiction", "source_offense"],
        list(OFFENSE_MAP_COLUMNS),
    )


def count_plausibility_violations(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Count non-blocking violations. Agencies publish such rows, so the warehouse retains them."""
    occurred_at = col("occurred_at")
    latitude = col("latitude")
    longitude = col("longitude")
    rules = {
        "jurisdiction": ~col("jurisdiction").isin(*JURISDICTIONS),
        "category": ~col("offense_category").isin(*CATEGORIES),
        "severity": ~col("severity_weight").between(1, 10),
        "no_time": occurred_at.isNull(),
        "odd_time": is_implausible_time(occurred_at, as_of),
        "time_order": least("occurred_end_at", "reported_at") < occurred_at,
        "half_location": latitude.isNull() != longitude.isNull(),
        "outside_region": outside_region(latitude, longitude),
    }
    return _build_violation_report(
        facts,
        {rule: count_if(condition) for rule, condition in rules.items()},
        blocking=False,
    )


def is_implausible_time(timestamp: Column, as_of: datetime) -> Column:
    """Return whether a timestamp's date is before `HISTORY_START` or later than the day after `as_of`."""
    return ~in_date_range(timestamp, HISTORY_START, as_of.date() + timedelta(days=1))


def check_constraints(
    facts: DataFrame, offense_map: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per constraint with its violation count."""
    return union_all(
        [
            count_fact_violations(facts),
            count_offense_map_violations(offense_map),
            count_plausibility_violations(facts, as_of),
        ]
    )


def enforce_constraints(violations: DataFrame) -> None:
    """Raise `ConstraintViolation` if the report contains any blocking violations."""
    failed_rules = violations.filter("blocking AND violations > 0").collect()
    if failed_rules:
        raise ConstraintViolation(
            "; ".join(f"{row.violations} rows break {row.rule}" for row in failed_rules)
        )


def _count_integrity_violations(
    df: DataFrame,
    rule_prefix: str,
    key_columns: Sequence[str],
    required_columns: Sequence[str],
) -> DataFrame:
    count_exprs = {
        f"{rule_prefix}_key": count_if(all_of(map(isnotnull, key_columns)))
        - count_distinct(*key_columns),
        f"{rule_prefix}_required": count_if(any_of(map(isnull, required_columns))),
    }
    return _build_violation_report(df, count_exprs, blocking=True)


def _build_violation_report(
    df: DataFrame, count_exprs: Mapping[str, Column], *, blocking: bool
) -> DataFrame:
    totals = df.agg(
        lit(blocking).alias("blocking"),
        *(expr.alias(rule) for rule, expr in count_exprs.items()),
    )
    return totals.unpivot("blocking", list(count_exprs), "rule", "violations").select(
        "rule", "blocking", "violations"
    )
