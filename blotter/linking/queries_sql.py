"""DuckDB reference queries for the record linkage jobs."""

from __future__ import annotations

from blotter.functions.duckdb_sql import LOCATED_INCIDENTS, normalize_case_number

PROBABLE_DUPLICATES_SQL = f"""
    WITH pair AS (
        SELECT a.incident_key, b.incident_key AS other, abs(epoch_us(a.occurred_at) - epoch_us(b.occurred_at)) AS gap,
               sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance_km
        FROM {LOCATED_INCIDENTS} a JOIN (SELECT *, occurred_at::DATE + unnest([-1, 0, 1]) AS day FROM {LOCATED_INCIDENTS}) b
        ON a.offense_category = b.offense_category AND a.occurred_at::DATE = day
        WHERE a.jurisdiction <> b.jurisdiction AND gap <= 3600000000 AND distance_km <= 0.15)
    SELECT incident_key, count(*) OVER (PARTITION BY incident_key) AS match_count, other AS best_match_key,
           gap // 1000000 AS gap_seconds, distance_km
    FROM pair QUALIFY row_number() OVER (PARTITION BY incident_key ORDER BY gap, other) = 1"""

CASE_GROUPS_SQL = f"""
    WITH RECURSIVE numbered AS (
        SELECT DISTINCT incident_id, nullif({normalize_case_number('case_number')}, '') AS number
        FROM raw_moco WHERE trim(incident_id, ' ') <> ''),
    link AS (SELECT DISTINCT a.incident_id, b.incident_id AS other FROM numbered a JOIN numbered b USING (number)),
    reach AS (
        SELECT incident_id, incident_id AS origin FROM numbered
        WHERE incident_id NOT IN (SELECT incident_id FROM link WHERE other < incident_id)
        UNION SELECT other, origin FROM reach JOIN link USING (incident_id)),
    member AS (SELECT incident_id, min(origin) AS group_id FROM reach GROUP BY 1),
    sizes AS (
        SELECT group_id, count(DISTINCT incident_id) AS group_incidents, count(DISTINCT number) AS group_cases
        FROM member JOIN numbered USING (incident_id) GROUP BY 1)
    SELECT * FROM member JOIN sizes USING (group_id)"""
