"""Link incidents by shared case numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    nullif,
    substr,
    when,
)

from blotter.functions.text import case_key
from blotter.operators.components import connected_components
from blotter.operators.joins import join_group_attributes

# Node ID prefixes that identify the node type.
_INCIDENT, _CASE = "i", "c"


def group_linked_cases(df: DataFrame) -> DataFrame:
    """Group `incident_id`s that are transitively linked by a shared `case_number`. Return one row per incident.

    Incidents and case numbers form a bipartite graph, so a placeholder case number shared by a million incidents
    produces a million edges rather than one per pair of incidents.
    """
    incident = concat(lit(_INCIDENT), "incident_id")
    case = concat(lit(_CASE), case_key(col("case_number")))
    edges = (
        df.filter("trim(incident_id) <> ''")
        .select(
            incident.alias("node"),
            coalesce(nullif(case, lit(_CASE)), incident).alias("neighbor"),
        )
        .distinct()
    )
    incident_id = when(col("node").startswith(_INCIDENT), substr("node", lit(2)))
    nodes = connected_components(edges).select(
        "component", incident_id.alias("incident_id")
    )
    groups = nodes.groupBy("component").agg(
        F.min("incident_id").alias("group_id"),
        count("incident_id").alias("group_incidents"),
        count_if(isnull("incident_id")).alias("group_cases"),
    )
    incidents = nodes.filter("incident_id IS NOT NULL")
    return join_group_attributes(
        incidents, groups, ["component"], spread_by=["incident_id"]
    ).drop("component")
