"""DuckDB reference queries that define the expected output of each report."""

from __future__ import annotations

from blotter.functions.duckdb_sql import (
    CATEGORY_LABEL,
    CATEGORY_ORDER,
    HISTORICAL_INCIDENTS,
    JURISDICTION_LABEL,
    NOW,
    POPULATION,
    RECENT_INCIDENTS,
    TITLE,
    normalize_case_number,
    map_by_code,
    divide_half_even,
)
from blotter.functions.labels import CATEGORIES, CATEGORY_DESCRIPTIONS, POPULATIONS

_TREND_CTES = f"""
    incident AS {HISTORICAL_INCIDENTS},
    extent AS (SELECT min(day) AS f, max(day) AS l FROM incident HAVING count(*) > 0),
    active AS (SELECT DISTINCT jurisdiction, {POPULATION} AS residents FROM incident),
    scope AS (SELECT jurisdiction AS scope, residents FROM active UNION ALL SELECT NULL, sum(residents) FROM active),
    period AS (
        SELECT unnest(['90d', '1y', 'ytd', 'all']) AS preset, unnest(['day', 'week', 'week', 'month']) AS unit,
               greatest(f, unnest([l - 90, (l - INTERVAL 1 YEAR)::DATE + (strftime(l, '%m%d') = '0229')::INT,
                                   make_date(year(l), 1, 1), f])) AS period_start, l AS period_end, f
        FROM extent),
    period_day AS (
        SELECT *, date_trunc(unit, day)::DATE AS bucket_start
        FROM (SELECT *, unnest(generate_series(period_start, period_end, INTERVAL 1 DAY))::DATE AS day FROM period))"""

_IN_SCOPE = "(scope IS NULL OR scope = jurisdiction)"


def _rate_per_100k_sql(count_expr: str, population_expr: str = "residents") -> str:
    return f"coalesce({count_expr} * 100000 / nullif({population_expr}, 0), 0)::DOUBLE"


DATA_EXTENT = f"""
    SELECT min(day) AS first_date, max(day) AS last_date,
           coalesce(list(DISTINCT jurisdiction ORDER BY jurisdiction), []) AS active_jurisdictions
    FROM {HISTORICAL_INCIDENTS}"""

PRESET_VOLUMES = f"""
    WITH {_TREND_CTES}
    SELECT preset, bucket_start, jurisdiction, count(incident_key) AS incident_count,
           {_rate_per_100k_sql('incident_count')} AS per_100k
    FROM (SELECT * FROM period_day, active) LEFT JOIN incident USING (day, jurisdiction)
    GROUP BY preset, bucket_start, jurisdiction, residents"""

CUSTOM_RANGE_VOLUMES = f"""
    WITH {_TREND_CTES},
    request AS (
        SELECT request_no, greatest(first::DATE, f) AS start, least(last::DATE, l) AS stop, place, category,
               CASE WHEN stop - start <= 120 THEN 'day' WHEN stop - start <= 550 THEN 'week' ELSE 'month' END
                   AS granularity
        FROM extent, (VALUES (1, '2017-01-01', '2020-12-31', NULL, NULL),
                             (2, '2026-03-01', '2026-09-30', NULL, 'violent'),
                             (3, '2023-06-01', '2023-09-30', 'pgc', NULL), (4, '2015-06-01', '2016-12-31', NULL, NULL)
                     ) AS asked(request_no, first, last, place, category)),
    cell AS (
        SELECT DISTINCT request_no, granularity, category, coalesce(place, jurisdiction) AS jurisdiction,
               unnest(generate_series(start, stop, INTERVAL 1 DAY))::DATE AS day
        FROM request, active)
    SELECT request_no, granularity, date_trunc(granularity, day)::DATE AS bucket_start,
           CASE granularity WHEN 'day' THEN strftime(bucket_start, '%b %-d, %Y')
                WHEN 'week' THEN strftime(bucket_start, 'wk of %b %-d, %Y') ELSE strftime(bucket_start, '%b %Y') END
               AS bucket_label,
           jurisdiction, count(incident_key) FILTER (category IS NULL OR category = offense_category) AS incident_count
    FROM cell LEFT JOIN incident USING (day, jurisdiction) GROUP BY ALL"""

MONTHLY_VOLUME_TABLE = f"""
    WITH {_TREND_CTES},
    counts AS (
        SELECT bucket_start AS month_start,
               {', '.join(f"count(*) FILTER (jurisdiction = '{code}') AS {code}" for code in POPULATIONS)},
               count(incident_key) AS total
        FROM period_day LEFT JOIN incident USING (day) WHERE preset = 'all' GROUP BY 1)
    SELECT month_start, 'count' AS measure, * EXCLUDE (month_start) FROM counts
    UNION ALL
    SELECT month_start, 'per_100k', {', '.join(_rate_per_100k_sql(code, str(population)) for code, population in POPULATIONS.items())},
           {_rate_per_100k_sql('total', '(SELECT sum(residents) FROM active)')}
    FROM counts"""

PERIOD_TOTALS = f"""
    WITH {_TREND_CTES},
    counts AS (
        SELECT preset, scope, residents, period_start, period_end,
               count(*) FILTER ({_IN_SCOPE}) AS n, count(*) AS of_all
        FROM period_day JOIN incident USING (day), scope GROUP BY ALL)
    SELECT preset, scope AS jurisdiction, period_start, period_end, n AS incident_count, n / of_all AS share,
           n / (period_end - period_start + 1) AS daily_mean, {_rate_per_100k_sql('n')} AS per_100k,
           {_rate_per_100k_sql('daily_mean')} AS daily_per_100k
    FROM counts"""

CATEGORY_DELTAS = f"""
    WITH {_TREND_CTES},
    counts AS (
        SELECT preset, scope, offense_category, count(*) FILTER (day >= period_start) AS incident_count,
               CASE WHEN prior_start >= f THEN count(*) FILTER (day >= prior_start AND day < period_start) END
                   AS prior_count
        FROM (SELECT *, period_start - (period_end - period_start + 1)::INT AS prior_start FROM period), scope, incident
        WHERE {_IN_SCOPE} GROUP BY preset, scope, offense_category, prior_start, f)
    SELECT preset, scope AS jurisdiction, offense_category, incident_count, prior_count,
           100 * (incident_count - prior_count) / nullif(prior_count, 0) AS pct_change,
           (row_number() OVER (PARTITION BY preset, scope ORDER BY incident_count DESC, {CATEGORY_ORDER}))::INT
               AS position
    FROM counts WHERE incident_count > 0"""

CATEGORY_CROSSTAB = f"""
    WITH {_TREND_CTES}
    SELECT preset, offense_category,
           {', '.join(f"count(*) FILTER (jurisdiction = '{code}') AS {code}" for code in POPULATIONS)},
           count(*) AS total,
           (row_number() OVER (PARTITION BY preset ORDER BY total DESC, {CATEGORY_ORDER}))::INT AS position
    FROM period_day JOIN incident USING (day) GROUP BY preset, offense_category"""

PEAK_BUCKETS = f"""
    WITH {_TREND_CTES}
    SELECT preset, scope AS jurisdiction, bucket_start, incident_count, {_rate_per_100k_sql('incident_count')} AS per_100k
    FROM (SELECT preset, scope, residents, bucket_start, count(*) AS incident_count
          FROM period_day JOIN incident USING (day) JOIN scope ON {_IN_SCOPE} GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY preset, scope ORDER BY incident_count DESC, bucket_start) = 1"""

WEEKLY_CHANGES = f"""
    WITH {_TREND_CTES},
    counts AS (
        SELECT jurisdiction, end_date, count(*) FILTER (age < 7) AS last_7d_count,
               count(*) FILTER (age >= 7) AS prev_7d_count
        FROM (SELECT jurisdiction, day AS end_date FROM period_day, active WHERE preset = 'all' AND day >= f + 13)
        LEFT JOIN (SELECT jurisdiction, age, day + age::INT AS end_date FROM incident, range(14) AS ages(age))
            USING (jurisdiction, end_date)
        GROUP BY ALL)
    SELECT *, 100 * (last_7d_count - prev_7d_count) / nullif(prev_7d_count, 0) AS pct_change,
           CASE WHEN pct_change > 3 THEN 'up' WHEN pct_change < -3 THEN 'down' ELSE 'same' END AS direction
    FROM counts"""

# Baseline and actual count per slice, for every date that has a baseline.
DAILY_BASELINES = f"""(
    SELECT jurisdiction, offense_category, day, coalesce(n, 0) AS incident_count, baseline
    FROM (SELECT jurisdiction, offense_category, day + 7 * week::INT AS day, count(*) / 8 AS baseline
          FROM {HISTORICAL_INCIDENTS}, range(1, 9) AS weeks(week) GROUP BY 1, 2, 3)
    LEFT JOIN (SELECT jurisdiction, offense_category, day, count(*) AS n FROM {HISTORICAL_INCIDENTS} GROUP BY ALL)
        USING (jurisdiction, offense_category, day))"""

SIGNAL_HISTORY = f"""
    WITH RECURSIVE {_TREND_CTES},
    signal AS (
        SELECT jurisdiction, offense_category, day AS signal_date, incident_count, baseline,
               incident_count / baseline AS ratio, CASE WHEN ratio >= 1.5 THEN 'spike' ELSE 'lull' END AS direction
        FROM {DAILY_BASELINES}, extent
        WHERE day BETWEEN f + 56 AND l AND baseline >= 3 AND (ratio >= 1.5 OR ratio <= 0.5)),
    streak AS (
        SELECT *, 1 AS days FROM signal
        UNION ALL
        SELECT signal.*, days + 1 FROM signal JOIN streak USING (jurisdiction, offense_category, direction)
        WHERE signal.signal_date = streak.signal_date + 1)
    SELECT * EXCLUDE (days), max(days) AS streak_days FROM streak GROUP BY ALL"""

DAYPART_GRIDS = f"""
    WITH counts AS (
        SELECT jurisdiction, offense_category, dayofweek(occurred_at) AS weekday,
               CASE WHEN hour(occurred_at) NOT BETWEEN 6 AND 21 THEN 4 WHEN hour(occurred_at) < 12 THEN 1
                    WHEN hour(occurred_at) < 17 THEN 2 ELSE 3 END AS part, count(*) AS n
        FROM fct_incidents WHERE occurred_at >= {NOW} - INTERVAL 90 DAY GROUP BY ALL),
    cell AS (
        SELECT jurisdiction, offense_category, w, p, coalesce(sum(n) FILTER (weekday = w AND part = p), 0)::BIGINT AS n
        FROM counts, range(7) AS weekdays(w), range(1, 5) AS parts(p)
        GROUP BY w, p, CUBE (jurisdiction, offense_category))
    SELECT jurisdiction, offense_category, w::INT AS weekday,
           ['Morning', 'Afternoon', 'Evening', 'Night'][p] AS daypart, n AS incident_count,
           n / max(n) OVER grid AS intensity,
           row_number() OVER (grid ORDER BY n DESC, (w + 6) % 7, p) = 1 AS is_busiest,
           row_number() OVER (grid ORDER BY n, (w + 6) % 7, p) = 1 AS is_quietest
    FROM cell WINDOW grid AS (PARTITION BY jurisdiction, offense_category)"""

LATEST_DAY = (
    f"(SELECT max(occurred_at)::DATE FROM fct_incidents WHERE occurred_at <= {NOW})"
)

# All incidents, with their age in days relative to the latest day with data.
FACTS_WITH_AGE = f"(SELECT *, occurred_at::DATE AS day, {LATEST_DAY} - occurred_at::DATE AS age FROM fct_incidents)"

DAY_BREAKDOWN = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {column} AS code, day AS latest_day, count(*) AS incident_count,
               (row_number() OVER (ORDER BY incident_count DESC, code))::INT AS position,
               incident_count / max(incident_count) OVER () AS bar_length, position <= {top_n} AS on_card
        FROM {FACTS_WITH_AGE} WHERE age = 0 GROUP BY code, day"""
    for dimension, column, top_n in [
        ("jurisdiction", "jurisdiction", 4),
        ("category", "offense_category", 5),
    ]
)

FORTNIGHT = f"""
    WITH days AS (SELECT day, age, count(*) AS n FROM {FACTS_WITH_AGE} WHERE age BETWEEN 0 AND 13 GROUP BY ALL),
    whole AS (
        SELECT count(*) AS dates, sum(n) AS total, arg_min(n, age) AS latest, arg_max(age, (n, age)) AS peak FROM days)
    SELECT day AS occurred_date, n AS incident_count, total / dates AS mean_count,
           CASE WHEN latest * dates > 1.1 * total THEN 'above' WHEN latest * dates < 0.9 * total THEN 'below'
                ELSE 'near' END AS latest_band,
           age = peak AND age > 0 AND dates >= 7 AS is_reported_peak
    FROM days, whole"""

SLICE_BASELINES = f"""
    SELECT jurisdiction, offense_category, count(*) FILTER (age = 0) AS incident_count,
           count(*) FILTER (age IN (7, 14, 21, 28, 35, 42, 49, 56)) / 8 AS baseline
    FROM {FACTS_WITH_AGE} GROUP BY ALL HAVING baseline > 0"""

ANOMALY_SIGNALS = f"""
    SELECT *, (row_number() OVER (ORDER BY abs(ratio::DECIMAL(18, 2) - 1) DESC, jurisdiction, offense_category))::INT
                  AS position
    FROM (SELECT jurisdiction, offense_category, incident_count, {divide_half_even('slice.baseline', '1', 1)} AS baseline,
                 {divide_half_even('incident_count', 'slice.baseline', 2)} AS ratio,
                 CASE WHEN incident_count >= 1.5 * slice.baseline THEN 'spike'
                      WHEN incident_count <= 0.5 * slice.baseline THEN 'lull' END AS direction
          FROM ({SLICE_BASELINES}) slice WHERE slice.baseline >= 3)
    WHERE direction IS NOT NULL"""

NOTABLE_INCIDENTS = f"""
    SELECT (row_number() OVER (ORDER BY severity_weight DESC, occurred_at DESC, incident_key))::INT AS position,
           incident_key, jurisdiction, offense_category, severity_weight, occurred_at, offense_raw, method,
           block_address, area_name,
           concat({TITLE}, CASE WHEN method <> '' AND method NOT ILIKE '%other%' THEN ' (' || lower(method) || ')' END)
               AS title
    FROM {FACTS_WITH_AGE} WHERE age = 0 QUALIFY position <= 6"""

BRIEF_FACTS = f"""
    WITH breakdown AS ({DAY_BREAKDOWN}),
    places AS (
        SELECT CASE WHEN count(*) = 1 THEN 'single' WHEN max(incident_count) >= 2 * min(incident_count) THEN 'lopsided'
                    ELSE 'even' END AS geography, NOT bool_or(code = 'pgc') AS weekly_feed_absent
        FROM breakdown WHERE dimension = 'jurisdiction'),
    categories AS (
        SELECT latest_day, sum(incident_count)::BIGINT AS total, max(code) FILTER (position = 1) AS top_category,
               max(incident_count) AS top_count, 100 * top_count / total AS top_pct,
               max(code) FILTER (position = 2) AS second_category,
               max(incident_count) FILTER (position = 2) AS second_count,
               coalesce(max(incident_count) FILTER (code = 'homicide'), 0) AS homicides
        FROM breakdown WHERE dimension = 'category' GROUP BY latest_day)
    SELECT * FROM categories, places"""

_GEOLOCATED_INCIDENTS = f"(SELECT * FROM {RECENT_INCIDENTS} WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"

MAP_VIEWS = " UNION ALL ".join(
    f"""SELECT {view_no} AS view_no, incident_key, jurisdiction, offense_category, severity_weight, occurred_at,
               latitude, longitude
        FROM {_GEOLOCATED_INCIDENTS} WHERE occurred_at >= {NOW} - INTERVAL {days} DAY AND severity_weight >= {min_severity} AND {predicate}"""
    for view_no, days, min_severity, predicate in [
        (1, 30, 1, "true"),
        (2, 7, 4, "jurisdiction = 'dc'"),
        (3, 90, 7, "offense_category = 'violent'"),
        (4, 1, 1, "jurisdiction = 'moco' AND offense_category = 'property'"),
    ]
)

MAP_LEGENDS = f"""
    SELECT range_days, min_severity, code AS offense_category,
           count(*) FILTER (shown.offense_category = code) AS incident_count, count(incident_key) AS shown_total,
           min(latitude) AS south, max(latitude) AS north, min(longitude) AS west, max(longitude) AS east
    FROM (SELECT * FROM (SELECT unnest([1, 7, 30, 90]) AS range_days), (SELECT unnest([1, 4, 7]) AS min_severity),
                        (SELECT unnest({list(CATEGORIES)}) AS code))
    LEFT JOIN (SELECT * FROM {_GEOLOCATED_INCIDENTS} WHERE NOT isnan(latitude) AND NOT isnan(longitude)) shown
        ON occurred_at >= {NOW} - to_days(range_days) AND severity_weight >= min_severity
    GROUP BY range_days, min_severity, code"""

CATEGORY_GUIDE = f"""
    SELECT offense_category, {CATEGORY_LABEL} AS label,
           {map_by_code('offense_category', CATEGORY_DESCRIPTIONS, 'NULL')} AS description, count(*) AS incident_count,
           (row_number() OVER (ORDER BY {CATEGORY_ORDER}))::INT AS position
    FROM {RECENT_INCIDENTS} GROUP BY offense_category"""

PLAYBACK_FRAMES = f"""
    SELECT * FROM (
        SELECT incident_key, (occurred_at::DATE - (SELECT max(occurred_at)::DATE FROM {RECENT_INCIDENTS}) + 29)::INT AS frame_no,
               occurred_at::DATE AS frame_date, count(*) OVER (PARTITION BY frame_date) AS frame_total,
               offense_category, latitude, longitude
        FROM {_GEOLOCATED_INCIDENTS})
    WHERE frame_no >= 0"""

CASE_MATCHES = f"""
    SELECT query, incident_key, case_number, jurisdiction, occurred_at, latitude, longitude
    FROM {_GEOLOCATED_INCIDENTS}, (SELECT unnest(['#cr-26 1', '4-17', 'gx 2605']) AS query)
    WHERE contains({normalize_case_number('case_number')}, {normalize_case_number('query')})"""

CASE_SUGGESTIONS = f"""
    SELECT query, (row_number() OVER (PARTITION BY query ORDER BY occurred_at DESC, incident_key))::INT AS position,
           incident_key, '#' || case_number AS label, {TITLE} || ' · ' || {JURISDICTION_LABEL} AS hint
    FROM {RECENT_INCIDENTS}, (SELECT unnest(['cr2', '#26-1', '4 17', '#2 6']) AS query)
    WHERE length({normalize_case_number('query')}) >= 3 AND contains({normalize_case_number('case_number')}, {normalize_case_number('query')})
    QUALIFY position <= 8"""

SEARCH_RESULTS = f"""
    SELECT query, incident_key, occurred_at, title
    FROM (SELECT *, {TITLE} AS title, [title, offense_raw, block_address, area_name, city, case_number,
                                       {CATEGORY_LABEL}, {JURISDICTION_LABEL}] AS fields FROM {RECENT_INCIDENTS}),
         (SELECT unnest(['parked vehicle', 'ORRERY theft', 'ward 3 violent', 'café', 'george''s b & e', '100%', ''])
              AS query)
    WHERE list_bool_and([list_bool_or([contains(lower(field), term) FOR field IN fields])
                         FOR term IN string_split(lower(query), ' ')])"""

EVENT_LOG_PAGES = " UNION ALL ".join(
    f"""SELECT '{sort_name}' AS sort_order, place // 60 + 1 AS page_no, (place % 60 + 1)::INT AS position, incident_key,
               count(*) OVER () AS match_count
        FROM (SELECT incident_key, row_number() OVER (ORDER BY {order_by}, incident_key) - 1 AS place FROM {RECENT_INCIDENTS})"""
    for sort_name, order_by in [
        ("newest", "occurred_at DESC"),
        ("oldest", "occurred_at"),
        ("severity", "severity_weight DESC, occurred_at DESC"),
    ]
)

INCIDENT_CARDS = f"""
    SELECT incident_key, {TITLE} AS title, {JURISDICTION_LABEL} AS jurisdiction_label,
           {CATEGORY_LABEL} AS category_label, coalesce(nullif(block_address, ''), 'Location withheld') AS place,
           coalesce(nullif(offense_raw, ''), 'n/a') AS agency_label,
           strftime(occurred_at, '%b %-d, %Y, %-I:%M %p') AS when_text
    FROM {RECENT_INCIDENTS}"""
