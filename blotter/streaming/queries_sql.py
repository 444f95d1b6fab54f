"""DuckDB reference queries for the final output of each streaming job."""

from __future__ import annotations

from blotter.functions.duckdb_sql import (
    HISTORICAL_INCIDENTS,
    INCIDENTS_WITH_CELLS,
    parse_iso_timestamp,
    parse_number,
)
from blotter.reports.queries_sql import DAILY_BASELINES
from blotter.sources.feeds import DC, FAIRFAX, MOCO, PGC, PWC
from blotter.sources.queries_sql import PARSED_RESPONSES, records

_SOURCE_ID_EXPRS = {
    MOCO: "incident_id",
    DC: "ccn",
    PGC: "coalesce(incident_case_id, id)",
    FAIRFAX: "incidentnumber",
    PWC: "caseno",
}

LANDED_RECORDS = " UNION ALL ".join(
    f"""SELECT response_id, position, source, extract_date, {source_id} AS source_id,
               {parse_number('record.latitude')} AS latitude, {parse_number('record.longitude')} AS longitude
        FROM {records(f"{PARSED_RESPONSES} WHERE kind = 'page' AND source = '{feed.name}'", feed)} record"""
    for feed, source_id in _SOURCE_ID_EXPRS.items()
)

CORRECTED_DAILY_COUNTS = f"""
    WITH current AS (
        SELECT {parse_iso_timestamp('start_date')} AS started_at, district FROM raw_moco WHERE incident_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY incident_id
            ORDER BY started_at DESC NULLS LAST, extracted_at DESC, district DESC NULLS LAST) = 1)
    SELECT started_at::DATE AS occurred_date, district, count(*) AS incident_count
    FROM current WHERE started_at IS NOT NULL GROUP BY ALL"""

DISTINCT_PWC_RECORDS = (
    "SELECT DISTINCT * EXCLUDE (extract_date, extracted_at) FROM raw_pwc"
)

SLIDING_HOTSPOTS = f"""
    SELECT occurred_at::DATE + ahead::INT AS window_end, q, r, count(*) AS incident_count,
           sum(severity_weight)::BIGINT AS severity_sum
    FROM {INCIDENTS_WITH_CELLS}, range(7) AS days(ahead)
    WHERE occurred_at::DATE BETWEEN DATE '2016-01-01' AND DATE '2026-06-16'
    GROUP BY ALL HAVING incident_count >= 3"""

SPIKE_ALERTS = f"""
    SELECT jurisdiction, offense_category, day AS alert_date, incident_count, baseline, min(occurred_at) AS crossed_at
    FROM {DAILY_BASELINES}
    JOIN (SELECT *, count(*) OVER (PARTITION BY jurisdiction, offense_category, day ORDER BY occurred_at) AS so_far
          FROM {HISTORICAL_INCIDENTS}) USING (jurisdiction, offense_category, day)
    WHERE baseline >= 3 AND so_far >= 1.5 * baseline GROUP BY ALL"""

ADDRESS_BURSTS = f"""
    WITH stepped AS (
        SELECT *, occurred_at > lag(occurred_at) OVER address + INTERVAL 72 HOUR AS starts FROM {HISTORICAL_INCIDENTS}
        WHERE block_address <> '' WINDOW address AS (PARTITION BY jurisdiction, block_address ORDER BY occurred_at)),
    numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY jurisdiction, block_address ORDER BY occurred_at) AS burst
        FROM stepped)
    SELECT jurisdiction, block_address, min(occurred_at) AS first_at, max(occurred_at) AS last_at,
           count(*) AS incident_count, max(severity_weight) AS max_severity
    FROM numbered GROUP BY jurisdiction, block_address, burst HAVING incident_count >= 3"""
