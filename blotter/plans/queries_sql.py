"""DuckDB reference queries for the expected results of the end-to-end pipeline runs."""

from __future__ import annotations

from blotter.functions.duckdb_sql import NOW
from blotter.sources.feeds import FAIRFAX, FEEDS, MOCO, Feed
from blotter.sources.queries_sql import (
    CURSOR_EXPRESSIONS,
    extracted_rows_sql,
    extracted_pages_sql,
    watermark_sql,
)
from blotter.warehouse.queries_sql import BUILT_IN_OFFENSES, normalization_sql

_EMPTY_WATERMARKS = "(SELECT * FROM source_watermarks WHERE false)"

BACKFILLED_FACTS = " UNION ALL ".join(
    normalization_sql(
        feed.name, extracted_rows_sql(feed, _EMPTY_WATERMARKS), BUILT_IN_OFFENSES
    )
    for feed in FEEDS
)


def _refresh_report_sql(feed: Feed) -> str:
    failed_runs_sql = (
        "0"
        if feed is FAIRFAX
        else f"(SELECT count(DISTINCT run_id) FROM {extracted_pages_sql(feed)} WHERE items IS NULL)"
    )
    return f"""(
        WITH landed AS {extracted_rows_sql(feed)},
        raw_zone AS (SELECT * FROM raw_{feed.name} UNION ALL BY NAME SELECT * FROM landed),
        fact AS (
            SELECT coalesce(fresh.severity_weight, stored.severity_weight) AS severity
            FROM ({normalization_sql(feed.name, 'raw_zone')}) fresh
            FULL JOIN fct_incidents stored USING (incident_key)
            WHERE coalesce(fresh.jurisdiction, stored.jurisdiction) = '{feed.name}')
        SELECT '{feed.name}' AS source, (SELECT count(*) FROM landed) AS landed_rows,
               (SELECT count(*) FROM raw_zone) AS raw_rows,
               greatest({watermark_sql(feed)}, (SELECT max({CURSOR_EXPRESSIONS[feed.name]}) FROM landed)) AS watermark_at,
               count(*) AS fact_rows, coalesce(sum(severity), 0)::BIGINT AS severity_sum,
               {failed_runs_sql}::BIGINT AS failed_runs
        FROM fact)"""


REFRESH_REPORT = f"""
    SELECT *, (max(failed_runs) OVER () > 0)::INT AS exit_code
    FROM ({' UNION ALL '.join(map(_refresh_report_sql, FEEDS))})"""

MOCO_AFTER_REFRESH = f"""
    WITH landed AS {extracted_rows_sql(MOCO)}, fresh AS ({normalization_sql('moco', 'landed')})
    SELECT incident_key, occurred_at, offense_raw, offense_category, severity_weight,
           greatest({watermark_sql(MOCO)}, (SELECT max({CURSOR_EXPRESSIONS['moco']}) FROM landed)) AS watermark_at
    FROM (SELECT * FROM fresh UNION ALL BY NAME SELECT * FROM fct_incidents ANTI JOIN fresh USING (incident_key))
    WHERE jurisdiction = 'moco'
"""


def _recovery_report_sql(feed: Feed) -> str:
    cursor = CURSOR_EXPRESSIONS[feed.name]
    raw_table = f"raw_{feed.name}"
    join_condition = " AND ".join(
        f"pulled.{name} IS NOT DISTINCT FROM known.{name}" for name in feed.columns
    )
    return f"""(
        WITH pulled AS {extracted_rows_sql(feed, _EMPTY_WATERMARKS)},
        missed AS (SELECT * FROM pulled ANTI JOIN {raw_table} known ON {join_condition}),
        raw_zone AS (SELECT * FROM {raw_table} UNION ALL BY NAME SELECT * FROM missed),
        fresh AS ({normalization_sql(feed.name, 'raw_zone')})
        SELECT '{feed.name}' AS source, (SELECT count(*) FROM pulled) AS pulled_rows,
               (SELECT count(*) FROM missed) AS missed_rows,
               count(fresh.incident_key) - (SELECT count(*) FROM ({normalization_sql(feed.name, raw_table)})) AS recovered_incidents,
               count(*) AS fact_rows,
               coalesce(sum(coalesce(fresh.severity_weight, stored.severity_weight)), 0)::BIGINT AS severity_sum,
               greatest({watermark_sql(feed)}, (SELECT max({cursor}) FROM {raw_table})) AS old_watermark,
               (SELECT coalesce(max({cursor}), '2016-07-01') FROM raw_zone WHERE {cursor} <= {NOW}) AS watermark_at
        FROM fresh FULL JOIN fct_incidents stored ON fresh.incident_key = stored.incident_key
        WHERE coalesce(fresh.jurisdiction, stored.jurisdiction) = '{feed.name}')"""


RECOVERY_REPORT = " UNION ALL ".join(map(_recovery_report_sql, FEEDS))
