"""The offense map: a lookup table from an agency's exact label to its category and severity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.operators.frames import local_frame
from blotter.schema import OFFENSE_MAP_COLUMNS, to_ddl
from blotter.sources.feeds import DC
from blotter.taxonomy.rules import DEFAULT_CATEGORY, DEFAULT_SEVERITY

# The nine offense codes that DC publishes, with their category and severity.
DC_OFFENSES = {
    "HOMICIDE": ("homicide", 10),
    "SEX ABUSE": ("sexual", 9),
    "ASSAULT W/DANGEROUS WEAPON": ("violent", 8),
    "ROBBERY": ("violent", 7),
    "ARSON": ("property", 6),
    "BURGLARY": ("property", 5),
    "MOTOR VEHICLE THEFT": ("vehicle", 4),
    "THEFT F/AUTO": ("vehicle", 3),
    "THEFT/OTHER": ("property", 3),
}


def built_in_offenses(spark: SparkSession) -> DataFrame:
    """Return the default offense map, containing only the built-in codes."""
    entries = [
        (DC.name, code, category, severity)
        for code, (category, severity) in DC_OFFENSES.items()
    ]
    return local_frame(spark, to_ddl(OFFENSE_MAP_COLUMNS), entries).coalesce(1)


def seeded(offense_map: DataFrame) -> DataFrame:
    """Return the offense map with the built-in codes upserted and custom entries preserved."""
    is_built_in = (col("jurisdiction") == DC.name) & col("source_offense").isin(
        *DC_OFFENSES
    )
    return built_in_offenses(offense_map.sparkSession).unionByName(
        offense_map.filter(~is_built_in.eqNullSafe(True))
    )


def classify_by_lookup(
    df: DataFrame, offense_map: DataFrame, jurisdiction: str
) -> DataFrame:
    """Add `offense_category` and `severity_weight` by exact match on `offense_raw`, with defaults for unmatched rows.

    There is no broadcast hint: the planner broadcasts the map as long as its files are small.
    """
    lookup_df = offense_map.filter(col("jurisdiction") == jurisdiction).selectExpr(
        "source_offense AS offense_raw",
        "unified_category AS offense_category",
        "severity_weight",
    )
    defaults = {
        "offense_category": DEFAULT_CATEGORY,
        "severity_weight": DEFAULT_SEVERITY,
    }
    return df.join(lookup_df, "offense_raw", "left").fillna(defaults)
