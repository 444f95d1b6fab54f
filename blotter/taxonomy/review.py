"""Audit label classification and reclassify stored facts after rule changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    struct,
    trim,
    when,
)

from blotter.operators.frames import union_all
from blotter.operators.joins import join_group_attributes
from blotter.operators.ranking import rank_within_groups
from blotter.sources.feeds import DC
from blotter.storage.scratch import checkpoint
from blotter.taxonomy.classify import classify_by_keywords, rule_text
from blotter.taxonomy.offense_map import classify_by_lookup
from blotter.taxonomy.rules import DEFAULT_CATEGORY, TAXONOMIES, Taxonomy


def classify_distinct_labels(
    df: DataFrame, taxonomy: Taxonomy, label_col: str
) -> DataFrame:
    """Return each distinct value of `label_col` with its category, severity and `row_count`."""
    label_counts = df.groupBy(label_col).agg(count("*").alias("row_count"))
    return classify_by_keywords(label_counts, taxonomy, label_col).select(
        label_col, "offense_category", "severity_weight", "row_count"
    )


def reclassify(facts: DataFrame, offense_map: DataFrame) -> DataFrame:
    """Reclassify facts with the current rules, keeping previous values in `old_category` and `old_severity`.

    Jurisdictions without rules keep their values. Each distinct label is classified once, not once per incident.
    """
    labels = checkpoint(facts.select("jurisdiction", "offense_raw").distinct())
    jurisdiction = col("jurisdiction")
    keyword_results = (
        classify_by_keywords(labels.filter(jurisdiction == name), taxonomy)
        for name, taxonomy in TAXONOMIES.items()
    )
    lookup_result = classify_by_lookup(
        labels.filter(jurisdiction == DC.name), offense_map, DC.name
    )

    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("jurisdiction", "offense_raw").alias("label")
    classified = union_all([*keyword_results, lookup_result]).select(
        join_key, "offense_category", "severity_weight"
    )
    renames = {"offense_category": "old_category", "severity_weight": "old_severity"}
    return (
        join_group_attributes(
            facts.withColumnsRenamed(renames).select("*", join_key),
            classified,
            ["label"],
            spread_by=["incident_key"],
        )
        .withColumns(
            {name: coalesce(name, old_col) for name, old_col in renames.items()}
        )
        .select(*facts.columns, *renames.values())
    )


def filter_changed_incidents(reclassified: DataFrame) -> DataFrame:
    """Return the incidents whose category or severity was changed by `reclassify`."""
    return reclassified.filter(
        "old_category <> offense_category OR old_severity <> severity_weight"
    ).selectExpr(
        "incident_key",
        "jurisdiction",
        "offense_raw",
        "old_category",
        "offense_category AS new_category",
        "old_severity",
        "severity_weight AS new_severity",
    )


def rank_unmapped_labels(facts: DataFrame) -> DataFrame:
    """Rank each jurisdiction's labels by how often they were assigned the default category."""
    is_other = col("offense_category") == DEFAULT_CATEGORY
    label_counts = (
        facts.groupBy(
            "jurisdiction", trim(rule_text(col("offense_raw"))).alias("label")
        )
        .agg(
            count_if(is_other).alias("other_count"),
            count_if(~is_other).alias("mapped_count"),
            F.min(when(is_other, col("loaded_at"))).alias("first_loaded_at"),
        )
        .filter("other_count > 0")
    )
    return rank_within_groups(
        label_counts,
        ["jurisdiction"],
        [desc("other_count"), "label"],
        weight="other_count",
    ).select(
        "jurisdiction",
        "label",
        "other_count",
        "mapped_count",
        (col("other_count") / col("group_weight")).alias("share_of_other"),
        "first_loaded_at",
        "position",
    )
