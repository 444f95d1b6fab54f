"""DuckDB reference SQL for the extraction queries."""

from __future__ import annotations

from blotter.functions.duckdb_sql import NOW, epoch, parse_iso_timestamp
from blotter.sources.feeds import DC, FAIRFAX, FEEDS, MOCO, PGC, PWC, Feed, Protocol

CURSOR_EXPRESSIONS = {
    "moco": parse_iso_timestamp("start_date"),
    "dc": epoch("report_dat"),
    "pgc": parse_iso_timestamp("date"),
    "fairfax": epoch("coalesce(datereported, reportdate)"),
    "pwc": epoch("occurredon"),
}

# All responses with their payload array parsed into `items`, which is null for invalid responses.
PARSED_RESPONSES = """(
    SELECT * EXCLUDE (doc, listed),
           CASE WHEN json_type(listed) = 'ARRAY'
                     AND len([1 FOR type IN json_type(listed, '$[*]') IF type <> 'OBJECT']) = 0
                THEN json_extract(listed, '$[*]') END AS items
    FROM (
        SELECT *,
               CASE WHEN kind = 'page' AND source IN ('moco', 'pgc') THEN doc
                    WHEN json_type(doc) = 'OBJECT' AND NOT json_exists(doc, '$.error')
                    THEN coalesce(nullif(json_extract(doc, if(kind = 'page', 'features', kind)), 'null'), '[]')
               END AS listed
        FROM (SELECT *, try_cast(body AS JSON) AS doc FROM feed_responses)))"""

FINAL_RESPONSES = f"""(
    SELECT *, count(*) OVER request AS attempts FROM {PARSED_RESPONSES}
    WINDOW request AS (PARTITION BY run_id, source, endpoint, kind, layer_no, page_offset)
    QUALIFY response_id = max(response_id) OVER request)"""

YEAR_LAYERS = rf"""
    WITH listing AS (
        SELECT run_id, items FROM {PARSED_RESPONSES} WHERE source = 'dc' AND kind = 'layers'
        QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id)),
    layer AS (SELECT run_id, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM listing),
    named AS (
        SELECT run_id,
               try_cast(regexp_extract(item ->> 'name', '(?i)crime incidents\s*(-|in)?\s*(\d\d\d\d)', 2) AS INT)
                   AS layer_year,
               (item ->> 'id')::INT AS layer_no
        FROM layer WHERE layer_year IS NOT NULL
        QUALIFY place = max(place) OVER (PARTITION BY run_id, layer_year))
    SELECT *, 'listing' AS origin FROM named
    UNION ALL
    SELECT run_id, unnest(range(2020, 2027))::INT, unnest([2, 3, 4, 5, 6, 7, 41]), 'pinned'
    FROM (SELECT run_id FROM feed_responses WHERE source = 'dc' EXCEPT SELECT run_id FROM named)"""


def watermark_sql(feed: Feed, table: str = "source_watermarks") -> str:
    """Return a subquery that reads the feed's watermark from the watermark table."""
    return f"""(SELECT coalesce(max({parse_iso_timestamp('watermark_at')}), TIMESTAMP '2016-07-01')
                FROM {table} WHERE source = '{feed.name}')"""


def overlap(feed: Feed) -> str:
    """Return the lookback interval subtracted from the feed's watermark during extraction."""
    return "INTERVAL 7 DAY" if feed is PWC else "INTERVAL 24 HOUR"


def records(pages_sql: str, feed: Feed) -> str:
    """Return a subquery that flattens parsed pages into one row per record, with the feed's raw columns."""
    json_path = "$" if feed.protocol is Protocol.SOCRATA else "$.attributes"
    field_exprs = {field: f"item ->> '{json_path}.{field}'" for field in feed.fields}
    if feed.has_geometry:
        field_exprs |= {
            "latitude": "item ->> '$.geometry.y'",
            "longitude": "item ->> '$.geometry.x'",
        }
    return f"""(
        SELECT *, fetched_at::DATE AS extract_date, fetched_at AS extracted_at,
               {', '.join(f'{expr} AS {field.lower()}' for field, expr in field_exprs.items())}
        FROM (SELECT * EXCLUDE (body, items), unnest(items) AS item,
                     (generate_subscripts(items, 1) - 1)::INT AS position
              FROM {pages_sql}))"""


def extracted_pages_sql(feed: Feed, watermark_table: str = "source_watermarks") -> str:
    """Return a subquery for the latest attempt at each page read by the feed's extraction."""
    since = f"({watermark_sql(feed, watermark_table)} - {overlap(feed)})"
    pages_sql = f"SELECT * FROM {FINAL_RESPONSES} page WHERE source = '{feed.name}' AND kind = 'page'"
    if feed is FAIRFAX:
        return f"""(
            WITH answer AS (SELECT * FROM {FINAL_RESPONSES} WHERE source = 'fairfax')
            SELECT page.*, [field ->> 'name' FOR field IN fields.items] AS listed
            FROM answer page
            JOIN answer layers USING (run_id, endpoint)
            JOIN answer fields USING (run_id, endpoint)
            WHERE page.kind = 'page' AND layers.kind = 'layers' AND fields.kind = 'fields'
              AND page.layer_no = (layers.items[1] ->> 'id')::INT AND fields.layer_no = page.layer_no)"""
    page_filters = {
        MOCO: "true",
        PGC: f"endpoint = 'current' OR endpoint = 'historical' AND {since} < TIMESTAMP '2023-07-06'",
        PWC: "layer_no = 0",
        DC: f"""EXISTS (SELECT 1 FROM ({YEAR_LAYERS}) y WHERE y.run_id = page.run_id AND y.layer_no = page.layer_no
                        AND layer_year BETWEEN year({since}) AND 2026)""",
    }
    return f"({pages_sql} AND ({page_filters[feed]}))"


def extracted_rows_sql(feed: Feed, watermark_table: str = "source_watermarks") -> str:
    """Return a subquery for the rows that the feed's extraction writes to the raw zone."""
    partition_keys = "run_id"
    cursor = CURSOR_EXPRESSIONS[feed.name]
    columns = feed.columns
    if feed is FAIRFAX:
        partition_keys = "run_id, endpoint"
        cursor = epoch(
            """CASE WHEN 'DateReported' IN listed THEN record.datereported
                               WHEN 'ReportDate' IN listed THEN record.reportdate END"""
        )
        field_exprs = [
            f"CASE WHEN '{name}' IN listed THEN {name.lower()} END AS {name.lower()}"
            for name in feed.fields
        ]
        columns = [*field_exprs, "latitude", "longitude"]
    valid_pages_sql = f"""(
        SELECT * FROM {extracted_pages_sql(feed, watermark_table)} QUALIFY bool_and(items IS NOT NULL) OVER (PARTITION BY {partition_keys}))"""
    return f"""(
        SELECT response_id, position, extract_date, endpoint, {', '.join(columns)}, extracted_at
        FROM {records(valid_pages_sql, feed)} record WHERE {cursor} > {watermark_sql(feed, watermark_table)} - {overlap(feed)})"""


NEW_MOCO_RECORDS = f"SELECT * EXCLUDE (endpoint, extracted_at, crimename1, offence_code) FROM {extracted_rows_sql(MOCO)}"
NEW_PGC_RECORDS = f"SELECT * EXCLUDE (extracted_at) FROM {extracted_rows_sql(PGC)}"
NEW_DC_RECORDS = (
    f"SELECT * EXCLUDE (endpoint, extracted_at, shift) FROM {extracted_rows_sql(DC)}"
)
NEW_FAIRFAX_RECORDS = (
    f"SELECT * EXCLUDE (extracted_at) FROM {extracted_rows_sql(FAIRFAX)}"
)
NEW_PWC_RECORDS = (
    f"SELECT * EXCLUDE (endpoint, extracted_at) FROM {extracted_rows_sql(PWC)}"
)

PULL_AUDIT = f"""
    WITH page AS (
        SELECT *,
               page_offset = lag(page_offset::BIGINT + page_size, 1, 0) OVER pull AS follows,
               (len(items) < page_size) = (lead(1) OVER pull IS NULL) AS short_iff_last
        FROM {FINAL_RESPONSES} WHERE kind = 'page'
        WINDOW pull AS (PARTITION BY run_id, source, endpoint, layer_no ORDER BY page_offset))
    SELECT run_id, source, endpoint, layer_no, sum(attempts)::BIGINT AS attempts, count(*) AS pages,
           coalesce(sum(len(items)), 0)::BIGINT AS records,
           CASE WHEN bool_or(items IS NULL) THEN 'broken'
                WHEN bool_and(coalesce(follows AND short_iff_last, false)) THEN 'complete'
                ELSE 'unfinished' END AS status
    FROM page GROUP BY run_id, source, endpoint, layer_no"""

FAILED_REQUESTS = f"""
    WITH attempt AS (
        SELECT *, try_cast(body AS JSON) AS doc,
               CASE WHEN items IS NOT NULL THEN NULL WHEN body IS NULL THEN 'no_answer' WHEN doc IS NULL THEN 'not_json'
                    WHEN json_exists(doc, '$.error') THEN 'service_error' ELSE 'wrong_shape' END AS cause
        FROM {PARSED_RESPONSES}),
    request AS (
        SELECT max(response_id) AS response_id, run_id, source, endpoint, kind, layer_no, page_offset,
               count(*) AS attempts, list(cause ORDER BY response_id) FILTER (cause IS NOT NULL) AS causes,
               arg_max(cause IS NULL, response_id) AS recovered,
               arg_max(doc -> 'error', response_id) FILTER (cause = 'service_error') AS error
        FROM attempt GROUP BY ALL HAVING count(cause) > 0)
    SELECT * EXCLUDE (error),
           if(json_type(error, 'code') IN ('OBJECT', 'ARRAY'), NULL, error ->> 'code') AS error_code,
           if(json_type(error, 'message') IN ('OBJECT', 'ARRAY'), NULL, error ->> 'message') AS error_message
    FROM request"""

RAW_PGC_ROWS = "SELECT * FROM raw_pgc"

NEXT_WATERMARKS = " UNION ALL ".join(f"""SELECT '{feed.name}' AS source, old_watermark,
               count(*) FILTER (cursor > old_watermark - {overlap(feed)}) AS pulled_rows,
               pulled_rows - count(*) FILTER (cursor > old_watermark) AS overlap_rows,
               greatest(old_watermark, max(cursor)) AS new_watermark,
               new_watermark - {overlap(feed)} AS next_since,
               new_watermark > {NOW} AS in_future
        FROM (SELECT {watermark_sql(feed)} AS old_watermark)
        LEFT JOIN (SELECT {CURSOR_EXPRESSIONS[feed.name]} AS cursor FROM raw_{feed.name}) ON true
        GROUP BY old_watermark""" for feed in FEEDS)
