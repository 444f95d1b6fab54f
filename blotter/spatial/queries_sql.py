"""DuckDB reference queries for the spatial analyses."""

from __future__ import annotations

from blotter.functions.duckdb_sql import INCIDENTS_WITH_CELLS, LOCATED_INCIDENTS, NOW

LAST_MONTH_FILTER = (
    f"occurred_at BETWEEN {NOW} - INTERVAL 30 DAY AND {NOW} + INTERVAL 1 DAY"
)

HOTSPOT_VERTICES = f"""
    SELECT q, r, vertex_no::INT AS vertex_no,
           round((0.801 * r + 0.534 * sin(radians(30 + 60 * vertex_no))) / 111.2, 5) AS latitude,
           round((0.534 * sqrt(3) * (q + r / 2) + 0.534 * cos(radians(30 + 60 * vertex_no))) / 86.6, 5) AS longitude
    FROM (SELECT DISTINCT q, r FROM {INCIDENTS_WITH_CELLS} WHERE {LAST_MONTH_FILTER}), range(6) AS corners(vertex_no)"""

EMERGING_HOTSPOTS = f"""
    SELECT q, r, count(*) FILTER (occurred_at >= DATE '2026-06-10') AS week_count,
           (count(*) - week_count) / 8 AS baseline, week_count / nullif(baseline, 0) AS ratio,
           CASE WHEN baseline < 3 THEN CASE WHEN week_count >= 5 THEN 'new' ELSE 'thin' END
                WHEN ratio >= 1.5 THEN 'rising' WHEN ratio <= 0.5 THEN 'fading' ELSE 'steady' END AS status
    FROM {INCIDENTS_WITH_CELLS} WHERE occurred_at::DATE BETWEEN DATE '2026-04-15' AND DATE '2026-06-16' GROUP BY q, r"""

HOTSPOT_REGIONS = f"""
    WITH RECURSIVE cell AS (
        SELECT q, r, count(*) AS incident_count FROM {INCIDENTS_WITH_CELLS}
        WHERE occurred_at BETWEEN {NOW} - INTERVAL 90 DAY AND {NOW} + INTERVAL 1 DAY GROUP BY q, r),
    hot AS (
        SELECT *, row_number() OVER (ORDER BY q, r) AS id FROM cell
        WHERE incident_count >= 2 AND incident_count >= (SELECT median(incident_count) FROM cell)),
    touch AS (
        SELECT a.id, b.id AS other FROM hot a JOIN hot b
        ON abs(a.q - b.q) + abs(a.r - b.r) + abs(a.q + a.r - b.q - b.r) = 2),
    reach AS (
        SELECT id, id AS origin FROM hot
        UNION SELECT other, origin FROM reach JOIN touch USING (id) WHERE origin < other)
    SELECT q, r, incident_count, arg_min(q, id) OVER region AS region_q, arg_min(r, id) OVER region AS region_r,
           count(*) OVER region AS region_cells, (sum(incident_count) OVER region)::BIGINT AS region_incidents
    FROM hot JOIN (SELECT id, min(origin) AS origin FROM reach GROUP BY id) USING (id)
    WINDOW region AS (PARTITION BY origin)"""

DENSITY_CLUSTERS = f"""
    WITH RECURSIVE incident AS (SELECT incident_key, x, y FROM {LOCATED_INCIDENTS} WHERE {LAST_MONTH_FILTER}),
    pair AS (
        SELECT a.incident_key, b.incident_key AS other FROM incident a JOIN incident b
        ON b.x BETWEEN a.x - 0.26 AND a.x + 0.26 AND sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 0.25),
    counted AS (SELECT incident_key, count(*) AS neighbor_count FROM pair GROUP BY 1),
    from_core AS (SELECT pair.* FROM pair JOIN counted USING (incident_key) WHERE neighbor_count >= 5),
    seed AS (
        SELECT incident_key FROM from_core WHERE other IN (SELECT incident_key FROM from_core)
        GROUP BY 1 HAVING min(other) = incident_key),
    reach AS (
        SELECT incident_key, incident_key AS origin FROM seed
        UNION SELECT other, origin FROM reach JOIN from_core USING (incident_key))
    SELECT incident_key, neighbor_count,
           CASE WHEN neighbor_count >= 5 THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS role,
           min(origin) AS cluster_key
    FROM counted LEFT JOIN reach USING (incident_key) GROUP BY incident_key, neighbor_count"""

REPEATED_ADDRESSES = r"""
    WITH by_category AS (
        SELECT jurisdiction, trim(regexp_replace(upper(block_address), '[ \t\r\n]+', ' ', 'g'), ' ') AS address,
               offense_category, count(*) AS n, sum(severity_weight) AS severity
        FROM fct_incidents
        WHERE address <> '' AND occurred_at::DATE BETWEEN DATE '2025-06-17' AND DATE '2026-06-16' GROUP BY ALL)
    SELECT jurisdiction, address, sum(n)::BIGINT AS incident_count, sum(severity)::BIGINT AS severity_sum,
           first(offense_category ORDER BY n DESC, offense_category) AS top_category,
           row_number() OVER ranking AS position,
           sum(sum(n)) OVER ranking / sum(sum(n)) OVER (PARTITION BY jurisdiction) AS cumulative_share
    FROM by_category GROUP BY jurisdiction, address
    WINDOW ranking AS (PARTITION BY jurisdiction ORDER BY sum(n) DESC, address) QUALIFY incident_count >= 2"""

NEAR_REPEATS = f"""
    WITH incident AS (SELECT * FROM {LOCATED_INCIDENTS} WHERE occurred_at IS NOT NULL),
    pair AS (
        SELECT a.incident_key, b.occurred_at AS prior, a.latitude = b.latitude AND a.longitude = b.longitude AS same
        FROM incident a JOIN (SELECT *, floor(x) + unnest([-1, 0, 1]) AS strip FROM incident) b
        ON a.offense_category = b.offense_category AND floor(a.x) = strip
        WHERE b.occurred_at < a.occurred_at AND b.occurred_at >= a.occurred_at - INTERVAL 14 DAY
          AND sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 0.25)
    SELECT incident_key, count(prior) AS prior_count, count(*) FILTER (same) AS same_point_count,
           max(prior) AS latest_prior_at
    FROM incident LEFT JOIN pair USING (incident_key) GROUP BY incident_key"""
