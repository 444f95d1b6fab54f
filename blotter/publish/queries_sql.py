"""DuckDB reference queries for the expected results of the export jobs."""

from __future__ import annotations

from blotter.functions.duckdb_sql import (
    HISTORICAL_INCIDENTS,
    INCIDENTS_WITH_CELLS,
    NOW,
    RECENT_INCIDENTS,
    divide_half_even,
    parse_iso_timestamp,
    parse_number,
)
from blotter.publish.datasets import INCIDENT_COLUMNS
from blotter.reports.queries_sql import (
    FACTS_WITH_AGE,
    ANOMALY_SIGNALS,
    DAY_BREAKDOWN,
    FORTNIGHT,
    LATEST_DAY,
    NOTABLE_INCIDENTS,
)
from blotter.spatial.queries_sql import LAST_MONTH_FILTER

HEADLINE_FIGURES = f"""
    WITH source AS (SELECT jurisdiction, count(*) AS n FROM fct_incidents GROUP BY 1),
    incident AS (SELECT *, epoch({NOW} - occurred_at) / 86400 AS days_ago FROM fct_incidents)
    SELECT count(*) AS total_records,
           (SELECT coalesce(list(jurisdiction ORDER BY jurisdiction), []) FROM source) AS sources_active,
           (SELECT coalesce(list(n ORDER BY jurisdiction), []) FROM source) AS source_records,
           min(occurred_at)::DATE AS data_start_date,
           count(*) FILTER (days_ago <= 1) AS new_incidents_24h, count(*) FILTER (days_ago <= 2) AS new_incidents_48h,
           count(*) FILTER (occurred_at::DATE = DATE '2026-06-16') AS today_count,
           count(*) FILTER (days_ago <= 7) AS last_7d_count,
           count(*) FILTER (days_ago <= 14) - last_7d_count AS prev_7d_count,
           {divide_half_even('100 * (last_7d_count - prev_7d_count)', 'prev_7d_count', 1)} AS pct_change_7d,
           CASE WHEN pct_change_7d > 3 THEN 'up' WHEN pct_change_7d < -3 THEN 'down' ELSE 'same' END AS direction,
           (SELECT offense_category FROM incident WHERE days_ago <= 7
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_category_7d,
           coalesce({divide_half_even('100 * (count(*) - count(latitude))', 'count(*)', 1)}, 0) AS pct_missing_coords
    FROM incident"""

SERVED_INCIDENTS = f"""
    SELECT * REPLACE (strftime(occurred_at, '%xT%X') AS occurred_at, round(latitude, 6) AS latitude,
                      round(longitude, 6) AS longitude)
    FROM (SELECT {', '.join(INCIDENT_COLUMNS)} FROM {RECENT_INCIDENTS})"""

TREND_COUNTS = f"""
    SELECT day AS occurred_date, jurisdiction, offense_category, count(*) AS incident_count
    FROM {HISTORICAL_INCIDENTS} GROUP BY ALL"""

WEEKDAY_HOUR_COUNTS = """
    SELECT (isodow(occurred_at) % 7)::INT AS weekday, hour(occurred_at)::INT AS hour, jurisdiction, offense_category,
           count(*) AS incident_count
    FROM fct_incidents WHERE occurred_at >= TIMESTAMP '2026-03-18 18:00:00' GROUP BY ALL"""

HEX_HOTSPOTS = f"""
    WITH by_category AS (
        SELECT window_days, q, r, offense_category, count(*) AS n
        FROM {INCIDENTS_WITH_CELLS}, (SELECT unnest([7, 30]) AS window_days)
        WHERE {LAST_MONTH_FILTER} AND (window_days = 30 OR occurred_at >= DATE '2026-06-09') GROUP BY ALL)
    SELECT window_days, q, r, sum(n)::BIGINT AS incident_count,
           first(offense_category ORDER BY n DESC, offense_category) AS top_category,
           (sum(n) / max(sum(n)) OVER (PARTITION BY window_days)) ** 0.6 AS intensity
    FROM by_category GROUP BY window_days, q, r"""


def _sorted_list_sql(element: str, from_clause: str, order_by: str = "position") -> str:
    return (
        f"(SELECT coalesce(list({element} ORDER BY {order_by}), []) FROM {from_clause})"
    )


_CODE_COUNT_STRUCT = "struct_pack(code, incident_count)"
DAILY_DIGEST = f"""
    WITH breakdown AS ({DAY_BREAKDOWN})
    SELECT {LATEST_DAY} AS latest_day, count(*) FILTER (age = 0) AS total, count(*) FILTER (age = 1) AS prev_day_total,
           (SELECT {divide_half_even('count(*)', 'count(DISTINCT age)', 1)} FROM {FACTS_WITH_AGE}
            WHERE age IN (7, 14, 21, 28, 35, 42, 49, 56)) AS trailing_avg_same_weekday,
           {_sorted_list_sql(_CODE_COUNT_STRUCT, "breakdown WHERE dimension = 'jurisdiction'")} AS by_jurisdiction,
           {_sorted_list_sql(_CODE_COUNT_STRUCT, "breakdown WHERE dimension = 'category'")} AS by_category,
           {_sorted_list_sql('incident_key', f'({NOTABLE_INCIDENTS})')} AS notable,
           {_sorted_list_sql('struct_pack(occurred_date, incident_count)', f'({FORTNIGHT})', 'occurred_date')} AS last14,
           {_sorted_list_sql('struct_pack(jurisdiction, offense_category, incident_count, direction)', f'({ANOMALY_SIGNALS})')}
               AS signals
    FROM {FACTS_WITH_AGE}"""

_COLUMNS_BY_NAME = ", ".join(
    f"item ->> (len(names) - list_position(list_reverse(names), '{name}')) AS {name}"
    for name in INCIDENT_COLUMNS
)
UNPACKED_INCIDENTS = f"""
    WITH served AS (
        SELECT file_id, json_extract_string(doc, '$.columns[*]') AS names, json_extract(doc, '$.rows[*]') AS items
        FROM (SELECT *, try_cast(body AS JSON) AS doc FROM published_files)
        WHERE json_type(doc, '$.columns') = 'ARRAY' AND json_type(doc, '$.rows') = 'ARRAY'),
    as_text AS (
        SELECT file_id, position, {_COLUMNS_BY_NAME}
        FROM (SELECT file_id, names, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS position
              FROM served))
    SELECT * REPLACE (
        CASE WHEN {parse_number('severity_weight')} % 1 = 0 THEN try_cast({parse_number('severity_weight')} AS TINYINT) END
            AS severity_weight,
        {parse_iso_timestamp('occurred_at')} AS occurred_at, {parse_number('latitude')} AS latitude, {parse_number('longitude')} AS longitude)
    FROM as_text"""
