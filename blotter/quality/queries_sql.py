"""DuckDB SQL equivalents of the data quality audits."""

from __future__ import annotations

from blotter.functions.duckdb_sql import (
    HISTORICAL_INCIDENTS,
    epoch,
    parse_iso_timestamp,
    parse_number,
    trim_padding,
)
from blotter.sources.feeds import FEEDS
from blotter.sources.queries_sql import CURSOR_EXPRESSIONS
from blotter.warehouse.queries_sql import REBUILT_FACTS

_ID_AND_TIME_EXPRESSIONS = {
    "moco": ("incident_id", parse_iso_timestamp("start_date")),
    "dc": ("ccn", epoch("start_date")),
    "pgc": ("coalesce(incident_case_id, id)", parse_iso_timestamp("date")),
    "fairfax": ("incidentnumber", epoch("begindate")),
    "pwc": ("coalesce(caseno, instanceid)", epoch("occurredon")),
}

COMPACTION_COUNTS = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS source, extract_date, count(*) AS rows_before,
               count(*) FILTER (copy_no = 1) AS rows_after
        FROM (SELECT extract_date, row_number() OVER (
                  PARTITION BY {', '.join(feed.columns)} ORDER BY extracted_at DESC, extract_date DESC) AS copy_no
              FROM raw_{feed.name})
        GROUP BY extract_date""" for feed in FEEDS
)

FLAGGED_RAW_ROWS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, source_id, extracted_at,
               coalesce({trim_padding('source_id')} = '', true) AS no_id,
               day IS NULL AS no_time,
               coalesce(day NOT BETWEEN DATE '2016-01-01' AND DATE '2026-06-17', false) AS odd_time,
               coalesce(y = 0 OR x = 0, true) AS no_location,
               NOT no_location AND NOT (y BETWEEN 38 AND 40 AND x BETWEEN -78 AND -76) AS outside_region
        FROM (SELECT {id_expr} AS source_id, extracted_at, {time_expr}::DATE AS day,
                     {parse_number('latitude')} AS y, {parse_number('longitude')} AS x FROM raw_{source})
        WHERE no_id OR no_time OR odd_time OR no_location OR outside_region"""
    for source, (id_expr, time_expr) in _ID_AND_TIME_EXPRESSIONS.items()
)

SCHEMA_DRIFT = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS source, extracted_at, '{column}' AS column_name,
               CASE WHEN count({column}) > 0 THEN 'appeared' ELSE 'vanished' END AS drift,
               lag(extracted_at) OVER batch AS previous_extracted_at, count(*) AS batch_rows,
               count({column}) AS filled_rows
        FROM raw_{feed.name} GROUP BY extracted_at WINDOW batch AS (ORDER BY extracted_at)
        QUALIFY (filled_rows > 0) <> (lag(filled_rows) OVER batch > 0)"""
    for feed in FEEDS
    for column in feed.columns
)

LATE_ARRIVALS = " UNION ALL ".join(
    f"""(WITH record AS (
            SELECT {CURSOR_EXPRESSIONS[feed.name]} AS cursor, min(extracted_at) AS arrival FROM raw_{feed.name}
            GROUP BY {', '.join(feed.columns)} HAVING cursor <= arrival),
        marked AS (
            SELECT cursor, (SELECT max(cursor) FROM record earlier WHERE earlier.arrival < record.arrival) AS mark
            FROM record)
        SELECT '{feed.name}' AS source, overlap_days, count(mark) AS records,
               count(*) FILTER (cursor <= mark - to_days(overlap_days)) AS missed,
               missed / nullif(records, 0) AS missed_share
        FROM (SELECT unnest([1, 3, 7, 14, 30]) AS overlap_days) LEFT JOIN marked ON true GROUP BY overlap_days)"""
    for feed in FEEDS
)

COVERAGE_GAPS = f"""
    WITH incident AS {HISTORICAL_INCIDENTS},
    silent AS (
        SELECT jurisdiction, unnest(generate_series(min(day), DATE '2026-06-16', INTERVAL 1 DAY))::DATE AS day
        FROM incident GROUP BY jurisdiction
        EXCEPT SELECT jurisdiction, day FROM incident),
    gap AS (
        SELECT jurisdiction, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
        FROM (SELECT *, day - (row_number() OVER (PARTITION BY jurisdiction ORDER BY day))::INT AS run FROM silent)
        GROUP BY jurisdiction, run)
    SELECT *, gap_end = DATE '2026-06-16' AS ongoing,
           (SELECT count(*) FROM incident WHERE incident.jurisdiction = gap.jurisdiction
            AND day BETWEEN gap_start - 28 AND gap_start - 1) AS incidents_before
    FROM gap"""

WAREHOUSE_PARITY = f"""
    WITH rebuilt AS ({REBUILT_FACTS}),
    stored_side AS (
        SELECT s.jurisdiction, s.offense_category, count(*) AS n, min(s.occurred_at) AS stored_first,
               max(s.occurred_at) AS stored_last, count(*) - count(r.incident_key) AS alone,
               count(r.incident_key) FILTER ((s.occurred_at, s.offense_raw, s.offense_category, s.severity_weight)
                   IS DISTINCT FROM (r.occurred_at, r.offense_raw, r.offense_category, r.severity_weight)) AS differing
        FROM fct_incidents s LEFT JOIN rebuilt r ON s.incident_key = r.incident_key GROUP BY 1, 2),
    rebuilt_side AS (
        SELECT jurisdiction, offense_category, count(*) AS n, min(occurred_at) AS rebuilt_first,
               max(occurred_at) AS rebuilt_last,
               count(*) FILTER (incident_key NOT IN (SELECT incident_key FROM fct_incidents)) AS alone
        FROM rebuilt GROUP BY 1, 2)
    SELECT jurisdiction, offense_category, coalesce(s.n, 0) AS stored_rows, coalesce(r.n, 0) AS rebuilt_rows,
           stored_first, stored_last, rebuilt_first, rebuilt_last, coalesce(s.alone, 0) AS only_stored,
           coalesce(r.alone, 0) AS only_rebuilt, coalesce(s.differing, 0) AS differing
    FROM stored_side s FULL JOIN rebuilt_side r USING (jurisdiction, offense_category)"""

REVISION_HISTORY = f"""
    WITH report AS (
        SELECT ccn, {epoch('report_dat')} AS reported_at, {epoch('start_date')} AS occurred_at, offense, block,
               extracted_at
        FROM raw_dc),
    state AS (
        SELECT ccn, reported_at, occurred_at, offense, block, valid_from
        FROM (SELECT DISTINCT ccn, extracted_at AS valid_from FROM report) JOIN report USING (ccn)
        WHERE extracted_at <= valid_from
        QUALIFY row_number() OVER (PARTITION BY ccn, valid_from ORDER BY reported_at DESC NULLS LAST, extracted_at DESC,
            occurred_at DESC NULLS LAST, offense DESC NULLS LAST, block DESC NULLS LAST) = 1),
    change AS (
        SELECT * FROM state
        QUALIFY (reported_at, occurred_at, offense, block) IS DISTINCT FROM
            lag((reported_at, occurred_at, offense, block)) OVER (PARTITION BY ccn ORDER BY valid_from))
    SELECT ccn, (row_number() OVER version)::INT AS version_no, reported_at, occurred_at, offense, block, valid_from,
           lead(valid_from) OVER version AS valid_to
    FROM change WINDOW version AS (PARTITION BY ccn ORDER BY valid_from)"""

COUNT_REVISIONS = f"""
    WITH incident AS (
        SELECT max(day) AS current, max(day) FILTER (extract_date <= DATE '2026-05-31') AS earlier
        FROM (SELECT *, {parse_iso_timestamp('start_date')}::DATE AS day FROM raw_moco)
        WHERE incident_id IS NOT NULL AND day IS NOT NULL GROUP BY incident_id)
    SELECT occurred_date, count(*) FILTER (earlier = occurred_date) AS count_then,
           count(*) FILTER (current = occurred_date) AS count_now,
           count(*) FILTER (current = occurred_date AND earlier IS NULL) AS added,
           count(*) FILTER (current = occurred_date AND earlier <> current) AS moved_in,
           count(*) FILTER (earlier = occurred_date AND earlier <> current) AS moved_out
    FROM (SELECT *, unnest(list_distinct([current, earlier])) AS occurred_date FROM incident)
    GROUP BY occurred_date"""
