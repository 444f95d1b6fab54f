"""Keyword-based classification of offense labels.

The rules compile to a single expression that needs no join or shuffle. It has on the order of a hundred terms, so
it is built once per process and cached, referencing a temporary column that holds the upper-cased label.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, upper, when

from blotter.functions.conditions import Value, any_of, first_match
from blotter.functions.text import format_template, default_if_empty, sentence_case
from blotter.taxonomy.rules import (
    DEFAULT_CATEGORY,
    DEFAULT_SEVERITY,
    TITLE_RULES,
    Rules,
    Taxonomy,
)

_RULE_TEXT_COLUMN = "rule_text"


def rule_text(label: Column) -> Column:
    """Normalize a label for rule matching: upper-case it and replace null with an empty string."""
    return coalesce(upper(label), lit(""))


def classify_by_keywords(
    df: DataFrame, taxonomy: Taxonomy, label_col: str = "offense_raw"
) -> DataFrame:
    """Add `offense_category` and `severity_weight` by matching `label_col` against the taxonomy's rules."""
    return (
        df.withColumn(_RULE_TEXT_COLUMN, rule_text(col(label_col)))
        .withColumns(_classification_columns(taxonomy))
        .drop(_RULE_TEXT_COLUMN)
    )


def with_titles(df: DataFrame) -> DataFrame:
    """Add a plain-language `title` for `offense_raw`, falling back to the sentence-cased label if no rule matches."""
    return (
        df.withColumn(_RULE_TEXT_COLUMN, rule_text(col("offense_raw")))
        .withColumn("title", _title_column())
        .drop(_RULE_TEXT_COLUMN)
    )


def with_method(title: Column, method: Column) -> Column:
    """A title followed by the weapon, as in ``Robbery (gun)``, unless the method says nothing."""
    weapon = lower(method)
    has_specific_weapon = (weapon != "") & ~weapon.contains("other")
    return when(
        has_specific_weapon,
        format_template("{title} ({weapon})", title=title, weapon=weapon),
    ).otherwise(title)


@cache
def _classification_columns(taxonomy: Taxonomy) -> dict[str, Column]:
    return {
        "offense_category": _match_first_rule(taxonomy.categories, DEFAULT_CATEGORY),
        "severity_weight": _match_first_rule(
            taxonomy.severities, DEFAULT_SEVERITY
        ).cast("tinyint"),
    }


@cache
def _title_column() -> Column:
    return _match_first_rule(
        TITLE_RULES,
        sentence_case(default_if_empty(col("offense_raw"), "Unknown offense")),
    )


def _match_first_rule(rules: Rules, default: Value) -> Column:
    text = col(_RULE_TEXT_COLUMN)
    return first_match(
        ((any_of(map(text.contains, keywords)), value) for value, keywords in rules),
        default,
    )
