"""Rollup aggregations over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from blotter.operators.frames import local_frame

FACT_VIEW = "incidents"
DAILY_COUNTS_VIEW = "daily_counts"

_DAILY_COUNTS_SQL = """
    SELECT jurisdiction, area_name, offense_category, date(occurred_at) AS occurred_date,
           count(*) AS incident_count, sum(severity_weight) AS severity_sum
    FROM {facts}
    WHERE occurred_at IS NOT NULL
    GROUP BY ALL
"""


def daily_counts(facts: DataFrame) -> DataFrame:
    """Count incidents and sum severity by jurisdiction, area, category and date. Null areas form their own group."""
    return facts.sparkSession.sql(_DAILY_COUNTS_SQL, facts=facts)


def register_views(facts: DataFrame) -> None:
    """Register the facts and their daily rollup as temporary views.

    The rollup references the fact view by name, so it stays current when that view is replaced.
    """
    facts.createOrReplaceTempView(FACT_VIEW)
    rollup_sql = _DAILY_COUNTS_SQL.format(facts=FACT_VIEW)
    facts.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {DAILY_COUNTS_VIEW} AS {rollup_sql}"
    )


def count_facts_by_source(facts: DataFrame) -> DataFrame:
    """Return `fact_rows` per jurisdiction, plus a grand total (null jurisdiction) even if the table is empty."""
    counts = facts.groupBy("jurisdiction").count()
    exploded_counts = counts.select(
        explode(array("jurisdiction", lit(None))).alias("jurisdiction"), "count"
    )
    zero_total = local_frame(
        facts.sparkSession, "jurisdiction string, count bigint", [(None, 0)]
    )
    return (
        exploded_counts.union(zero_total)
        .groupBy("jurisdiction")
        .agg(F.sum("count").alias("fact_rows"))
    )
