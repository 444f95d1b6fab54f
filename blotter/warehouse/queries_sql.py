"""DuckDB reference SQL for the warehouse queries."""

from __future__ import annotations

from blotter.functions.duckdb_sql import (
    NOW,
    TITLE,
    map_by_rules,
    epoch,
    parse_iso_timestamp,
    parse_number,
    sql_literal,
    trim_padding,
)
from blotter.functions.labels import CATEGORIES, JURISDICTIONS
from blotter.schema import FACT_COLUMNS
from blotter.taxonomy.offense_map import DC_OFFENSES
from blotter.taxonomy.rules import TAXONOMIES

_FACT_COLUMNS_SQL = ", ".join(FACT_COLUMNS)
_TRACKED_COLUMNS_SQL = "(occurred_at, offense_raw, offense_category, severity_weight)"
_SQL_TYPES = {"timestamp_ntz": "TIMESTAMP"}

_LABEL_EXPRS = {
    "moco": "crimename2",
    "pgc": "upper(coalesce(clearance_code_inc_type, offense, inc_type))",
    "fairfax": trim_padding(
        "upper(coalesce(violationcodereference_descript, ibrdescription, eventdescription, category))"
    ),
    "pwc": trim_padding("upper(coalesce(ibrcode, crimecategory))"),
}

# Per feed: the fact column projection, the valid-ID predicate, and the sort columns for deduplication.
_TYPED_PROJECTIONS = {
    "moco": (
        f"""incident_id AS source_incident_id, case_number, {parse_iso_timestamp('start_date')} AS occurred_at,
            {parse_iso_timestamp('end_date')} AS occurred_end_at, coalesce(crimename2, crimename3) AS offense_raw,
            location AS block_address, city, zip_code, district AS area_name,
            try_cast(round_even({parse_number('victims')}, 0) AS INT) AS victims""",
        "IS NOT NULL",
        ["occurred_at"],
    ),
    "dc": (
        f"""ccn AS source_incident_id, ccn AS case_number, {epoch('start_date')} AS occurred_at,
            {epoch('end_date')} AS occurred_end_at, {epoch('report_dat')} AS reported_at, offense AS offense_raw,
            block AS block_address, 'WASHINGTON' AS city, 'Ward ' || ward AS area_name, method""",
        "IS NOT NULL",
        ["reported_at"],
    ),
    "pgc": (
        f"""coalesce(incident_case_id, id) AS source_incident_id, source_incident_id AS case_number,
            {parse_iso_timestamp('date')} AS occurred_at, {_LABEL_EXPRS['pgc']} AS offense_raw, city, zip_code,
            coalesce(street_address, location, address) AS block_address,
            coalesce(pgpd_sector, sector, pgpd_beat) AS area_name""",
        "IS NOT NULL",
        ["occurred_at"],
    ),
    "fairfax": (
        f"""{trim_padding('incidentnumber')} AS source_incident_id, source_incident_id AS case_number,
            {epoch('coalesce(datereported, reportdate)')} AS reported_at,
            coalesce({epoch('begindate')}, reported_at) AS occurred_at, {_LABEL_EXPRS['fairfax']} AS offense_raw,
            upper(district[1]) || lower(district[2:]) || ' District' AS area_name""",
        "<> ''",
        ["severity_weight", "reported_at"],
    ),
    "pwc": (
        f"""coalesce({trim_padding('caseno')}, instanceid) AS source_incident_id, source_incident_id AS case_number,
            {epoch('occurredon')} AS occurred_at, {epoch('occurredbetween')} AS occurred_end_at,
            {_LABEL_EXPRS['pwc']} AS offense_raw, blockaddress AS block_address, city, zipcode AS zip_code,
            city AS area_name""",
        "<> ''",
        ["severity_weight", "occurred_at"],
    ),
}

BUILT_IN_OFFENSES = " UNION ALL ".join(
    f"""SELECT 'dc' AS jurisdiction, {sql_literal(code)} AS source_offense, '{category}' AS unified_category,
               {weight}::TINYINT AS severity_weight"""
    for code, (category, weight) in DC_OFFENSES.items()
)

SEEDED_OFFENSE_MAP = f"""
    {BUILT_IN_OFFENSES}
    UNION ALL SELECT * FROM dim_offense_map ANTI JOIN ({BUILT_IN_OFFENSES}) USING (jurisdiction, source_offense)"""


def _classification_sql(
    source: str, label: str, offense_map: str = SEEDED_OFFENSE_MAP
) -> str:
    if source == "dc":
        lookup_clause = f"FROM ({offense_map}) entry WHERE entry.jurisdiction = 'dc' AND source_offense = {label}"
        category = f"coalesce((SELECT unified_category {lookup_clause}), 'other')"
        severity = f"coalesce((SELECT entry.severity_weight {lookup_clause}), 1)"
    else:
        category = map_by_rules(label, TAXONOMIES[source].categories, "'other'")
        severity = map_by_rules(label, TAXONOMIES[source].severities, "1")
    return f"{category} AS offense_category, {severity}::TINYINT AS severity_weight"


def normalization_sql(
    source: str, raw_table: str, offense_map: str = SEEDED_OFFENSE_MAP
) -> str:
    """Build SQL that normalizes and deduplicates one feed's raw rows into fact rows."""
    projection, id_predicate, sort_columns = _TYPED_PROJECTIONS[source]
    null_columns = ", ".join(
        f"NULL::{_SQL_TYPES.get(type_, type_)} AS {name}"
        for name, type_ in FACT_COLUMNS.items()
    )
    return f"""
        SELECT {_FACT_COLUMNS_SQL} FROM (
            SELECT {projection}, '{source}-' || source_incident_id AS incident_key, '{source}' AS jurisdiction,
                   nullif({parse_number('raw.latitude')}, 0) AS latitude, nullif({parse_number('raw.longitude')}, 0) AS longitude,
                   {_classification_sql(source, _LABEL_EXPRS.get(source, 'offense'), offense_map)}, extracted_at
            FROM {raw_table} raw
            UNION ALL BY NAME SELECT {null_columns} WHERE false)
        WHERE source_incident_id {id_predicate}
        QUALIFY row_number() OVER (
            PARTITION BY incident_key
            ORDER BY {', '.join(f'{name} DESC NULLS LAST' for name in [*sort_columns, 'extracted_at', *FACT_COLUMNS])}) = 1"""


def _rebuild_facts_sql(predicate: str = "true") -> str:
    return " UNION ALL ".join(
        normalization_sql(source, f"(SELECT * FROM raw_{source} WHERE {predicate})")
        for source in _TYPED_PROJECTIONS
    )


MOCO_FACTS = normalization_sql("moco", "raw_moco")
DC_FACTS = normalization_sql("dc", "raw_dc")
PGC_FACTS = normalization_sql("pgc", "raw_pgc")
FAIRFAX_FACTS = normalization_sql("fairfax", "raw_fairfax")
PWC_FACTS = normalization_sql("pwc", "raw_pwc")
REBUILT_FACTS = _rebuild_facts_sql()

UPSERTED_FACTS = f"""
    WITH fresh AS ({REBUILT_FACTS})
    SELECT fresh.*, coalesce(stored.loaded_at, {NOW}) AS loaded_at,
           CASE WHEN stored.loaded_at IS NULL THEN 'inserted' ELSE 'replaced' END AS load_action
    FROM fresh LEFT JOIN fct_incidents stored USING (incident_key)
    UNION ALL
    SELECT {_FACT_COLUMNS_SQL}, loaded_at, 'kept' FROM fct_incidents ANTI JOIN fresh USING (incident_key)"""

FACTS_AFTER_THREE_LOADS = f"""
    WITH after_load AS (
        SELECT 1 AS load_no, * FROM ({_rebuild_facts_sql("extract_date < DATE '2026-05-15'")})
        UNION ALL SELECT 2, * FROM ({_rebuild_facts_sql("extract_date <= DATE '2026-06-09'")})
        UNION ALL SELECT 3, * FROM ({REBUILT_FACTS})),
    compared AS (
        SELECT *, {_TRACKED_COLUMNS_SQL} IS DISTINCT FROM
                  lag({_TRACKED_COLUMNS_SQL}) OVER (PARTITION BY incident_key ORDER BY load_no) AS changed
        FROM after_load)
    SELECT {_FACT_COLUMNS_SQL}, min(load_no) OVER incident AS first_load,
           max(load_no) FILTER (changed) OVER incident AS last_changed_load
    FROM compared WINDOW incident AS (PARTITION BY incident_key) QUALIFY load_no = 3"""

DAILY_COUNTS = """
    SELECT jurisdiction, area_name, offense_category, occurred_at::DATE AS occurred_date,
           count(*) AS incident_count, sum(severity_weight)::BIGINT AS severity_sum
    FROM fct_incidents WHERE occurred_at IS NOT NULL GROUP BY ALL"""

DAILY_COUNTS_FROM_RAW = f"WITH fct_incidents AS ({REBUILT_FACTS}) {DAILY_COUNTS}"

SOURCE_COUNTS = "SELECT jurisdiction, count(*) AS fact_rows FROM fct_incidents GROUP BY ROLLUP (jurisdiction)"

_PLAUSIBILITY_CHECKS = {
    "jurisdiction": f"jurisdiction NOT IN {tuple(JURISDICTIONS)}",
    "category": f"offense_category NOT IN {tuple(CATEGORIES)}",
    "severity": "severity_weight NOT BETWEEN 1 AND 10",
    "no_time": "occurred_at IS NULL",
    "odd_time": "occurred_at::DATE NOT BETWEEN DATE '2016-01-01' AND DATE '2026-06-17'",
    "time_order": "least(occurred_end_at, reported_at) < occurred_at",
    "half_location": "(latitude IS NULL)::INT + (longitude IS NULL)::INT = 1",
    "outside_region": "latitude NOT BETWEEN 38 AND 40 OR longitude NOT BETWEEN -78 AND -76",
}
CONSTRAINT_VIOLATIONS = """
    SELECT 'fact_key' AS rule, true AS blocking, count(incident_key) - count(DISTINCT incident_key) AS violations
    FROM fct_incidents
    UNION ALL SELECT 'fact_required', true, count(*) FROM fct_incidents
    WHERE incident_key || jurisdiction || source_incident_id || offense_category || severity_weight || loaded_at IS NULL
    UNION ALL SELECT 'map_key', true, count(*) - count(DISTINCT (jurisdiction, source_offense)) FROM dim_offense_map
    UNION ALL SELECT 'map_required', true, count(*) FROM dim_offense_map
    WHERE jurisdiction || source_offense || unified_category || severity_weight IS NULL
""" + " ".join(
    f"UNION ALL SELECT '{rule}', false, count(*) FROM fct_incidents WHERE {predicate}"
    for rule, predicate in _PLAUSIBILITY_CHECKS.items()
)


def _label_classes_sql(source: str, label_column: str = "offense_raw") -> str:
    return f"""SELECT {label_column}, {_classification_sql(source, label_column)}, row_count
               FROM (SELECT {_LABEL_EXPRS[source]} AS {label_column}, count(*) AS row_count FROM raw_{source} GROUP BY 1)"""


MOCO_LABEL_CLASSES = _label_classes_sql("moco", "crimename2")
PGC_LABEL_CLASSES = _label_classes_sql("pgc")
VIRGINIA_LABEL_CLASSES = " UNION ALL ".join(
    f"SELECT '{source}' AS source, * FROM ({_label_classes_sql(source)})"
    for source in ("fairfax", "pwc")
)

OFFENSE_TITLES = f"SELECT DISTINCT offense_raw, {TITLE} AS title FROM fct_incidents"

_RECOMPUTED_CLASSES = " UNION ALL ".join(
    f"SELECT incident_key, {_classification_sql(source, 'offense_raw')} FROM fct_incidents WHERE jurisdiction = '{source}'"
    for source in _TYPED_PROJECTIONS
)
RECLASSIFIED_INCIDENTS = f"""
    SELECT incident_key, jurisdiction, offense_raw, stored.offense_category AS old_category,
           fresh.offense_category AS new_category, stored.severity_weight AS old_severity,
           fresh.severity_weight AS new_severity
    FROM fct_incidents stored JOIN ({_RECOMPUTED_CLASSES}) fresh USING (incident_key)
    WHERE old_category <> new_category OR old_severity <> new_severity"""

UNMAPPED_LABELS = """
    WITH labels AS (
        SELECT jurisdiction, coalesce(trim(upper(offense_raw), ' '), '') AS label,
               count(*) FILTER (offense_category = 'other') AS other_count, count(*) - other_count AS mapped_count,
               min(loaded_at) FILTER (offense_category = 'other') AS first_loaded_at
        FROM fct_incidents GROUP BY 1, 2)
    SELECT jurisdiction, label, other_count, mapped_count,
           other_count / sum(other_count) OVER (PARTITION BY jurisdiction) AS share_of_other, first_loaded_at,
           row_number() OVER (PARTITION BY jurisdiction ORDER BY other_count DESC, label) AS position
    FROM labels WHERE other_count > 0"""
