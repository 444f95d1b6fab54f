"""Normalize each agency's raw records to the fact schema.

Every raw row becomes a *version* of its incident: a typed, classified fact row plus the `extracted_at` of its
batch. `deduplicate_versions` then keeps one complete version per incident.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, when

from blotter.operators.frames import union_all
from blotter.schema import FACT_COLUMNS
from blotter.sources.feeds import Feed
from blotter.taxonomy.classify import classify_by_keywords
from blotter.taxonomy.offense_map import built_in_offenses, classify_by_lookup
from blotter.taxonomy.rules import TAXONOMIES
from blotter.warehouse.mappings import MAPPINGS

VERSION_COLUMNS = {**FACT_COLUMNS, "extracted_at": "timestamp_ntz"}


def normalize_feed(
    raw: DataFrame, feed: Feed, offense_map: DataFrame | None = None
) -> DataFrame:
    """Return one version per raw row that has an ID. Requires no shuffle and supports streaming DataFrames."""
    mapping = MAPPINGS[feed]
    mapped_columns = {
        "incident_key": concat(lit(f"{feed.name}-"), mapping.incident_id),
        "jurisdiction": lit(feed.name),
        **mapping.columns,
    }
    missing_columns = FACT_COLUMNS.keys() - {
        *mapped_columns,
        "offense_category",
        "severity_weight",
    }
    null_columns = {
        name: lit(None).cast(FACT_COLUMNS[name]) for name in sorted(missing_columns)
    }
    typed = raw.filter(mapping.has_id).withColumns(mapped_columns | null_columns)
    if feed.name in TAXONOMIES:
        classified = classify_by_keywords(
            typed, TAXONOMIES[feed.name], mapping.classified_on
        )
    else:
        offense_lookup = (
            built_in_offenses(raw.sparkSession) if offense_map is None else offense_map
        )
        classified = classify_by_lookup(typed, offense_lookup, feed.name)
    return classified.select(*VERSION_COLUMNS)


def normalize_feeds(
    raw_tables: Mapping[Feed, DataFrame], offense_map: DataFrame | None = None
) -> DataFrame:
    """Normalize and union multiple feeds. Keys are prefixed with the feed name, so IDs cannot collide across feeds."""
    return union_all(
        normalize_feed(raw, feed, offense_map) for feed, raw in raw_tables.items()
    )


@cache
def precedence(prefix: str = "") -> Column:
    """Build a struct sort key for an incident's versions. Greater values take precedence and nulls rank lowest.

    Ties in the feed-specific ordering are broken by the newer batch, then by row content. This gives a total
    order, so the result does not depend on row order or on how rows were split into loads. A `prefix` such as
    ``old.`` reads the version from a struct column.
    """
    jurisdiction = col(f"{prefix}jurisdiction")
    per_offense_feeds = [
        feed.name for feed, mapping in MAPPINGS.items() if mapping.row_per_offense
    ]
    report_time_feeds = [
        feed.name
        for feed, mapping in MAPPINGS.items()
        if mapping.newest_by == "reported_at"
    ]
    severity = when(
        jurisdiction.isin(per_offense_feeds), col(f"{prefix}severity_weight")
    )
    timestamp = when(
        jurisdiction.isin(report_time_feeds), col(f"{prefix}reported_at")
    ).otherwise(col(f"{prefix}occurred_at"))
    tiebreakers = [prefix + name for name in FACT_COLUMNS if name != "incident_key"]
    return struct(
        severity.alias("first_by"),
        timestamp.alias("then_by"),
        f"{prefix}extracted_at",
        *tiebreakers,
    )


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Return the highest-precedence version of each incident.

    Partial aggregation means each task shuffles only one row per incident, even for heavily skewed keys.
    """
    top_versions = versions.groupBy("incident_key").agg(
        F.max(precedence()).alias("best")
    )
    return top_versions.select("incident_key", "best.*").select(*VERSION_COLUMNS)


def build_facts(
    raw_tables: Mapping[Feed, DataFrame], offense_map: DataFrame | None = None
) -> DataFrame:
    """Build one fact row per incident from the raw tables, using a single shuffle."""
    return deduplicate_versions(normalize_feeds(raw_tables, offense_map)).drop(
        "extracted_at"
    )
