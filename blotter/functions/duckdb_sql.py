"""Fragments for the `queries_sql` modules.

Those modules state in plain, brute-force DuckDB SQL what the queries beside them return, over views named
after a snapshot's tables. The tests compare the two; no job runs this SQL.
"""

from __future__ import annotations

from blotter.functions.labels import CATEGORIES, JURISDICTIONS, POPULATIONS
from blotter.taxonomy.rules import TITLE_RULES, Rules


def sql_literal(value: str | int) -> str:
    """A DuckDB literal."""
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def parse_iso_timestamp(text: str) -> str:
    """An ISO time, or null."""
    form = (
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|\+00:00)?)?"
    )
    return f"(CASE WHEN regexp_full_match(trim({text}, ' '), '{form}') THEN try_cast(trim({text}) AS TIMESTAMP) END)"


def epoch(text: str) -> str:
    """An epoch time, or null."""
    millis = rf"try_cast(regexp_extract({text}, '^ *(-?\d+)(\.0)? *$', 1) AS BIGINT)"
    return f"epoch_ms(CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN {millis} END)"


def parse_number(text: str) -> str:
    """A finite number, or null."""
    value = rf"try_cast(regexp_extract({text}, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def trim_padding(text: str) -> str:
    """Text without plain and no-break spaces around it."""
    return f"trim({text}, ' ' || chr(160))"


def normalize_case_number(text: str) -> str:
    """A case number in upper case and without punctuation."""
    return rf"regexp_replace(upper({text}), '[#\s\pZ-]', '', 'g')"


def map_by_rules(label: str, rules: Rules, otherwise: str) -> str:
    """The outcome of the first keyword rule that matches."""
    cases = " ".join(
        f"WHEN regexp_matches(upper({label}), {sql_literal('|'.join(keywords))}) THEN {sql_literal(outcome)}"
        for outcome, keywords in rules
    )
    return f"(CASE {cases} ELSE {otherwise} END)"


def map_by_code(code: str, table: dict, otherwise: str) -> str:
    """The value of a constant table for a code."""
    cases = " ".join(
        f"WHEN {sql_literal(key)} THEN {sql_literal(value)}"
        for key, value in table.items()
    )
    return f"(CASE {code} {cases} ELSE {otherwise} END)"


def divide_half_even(numerator: str, denominator: str, places: int) -> str:
    """A quotient rounded half to even. Scaling before the division keeps ties exact."""
    return f"(round_even(({numerator}) * {10**places} / nullif({denominator}, 0), 0) / {10**places})"


NOW = "TIMESTAMP '2026-06-16 18:00:00'"

RECENT_INCIDENTS = f"(SELECT * FROM fct_incidents WHERE occurred_at BETWEEN {NOW} - INTERVAL 90 DAY AND {NOW} + INTERVAL 1 DAY)"

HISTORICAL_INCIDENTS = """(
    SELECT *, occurred_at::DATE AS day FROM fct_incidents
    WHERE occurred_at::DATE BETWEEN DATE '2016-01-01' AND DATE '2026-06-16')"""

LOCATED_INCIDENTS = """(
    SELECT *, 86.6 * longitude AS x, 111.2 * latitude AS y FROM fct_incidents
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"""

# The nearest center lies in one of the two rows of cells around the point.
INCIDENTS_WITH_CELLS = f"""(
    SELECT * FROM (
        SELECT *, floor(y / 0.801)::BIGINT + step AS r, round(x / (0.534 * sqrt(3)) - r / 2)::BIGINT AS q
        FROM (SELECT *, unnest([0, 1]) AS step FROM {LOCATED_INCIDENTS}))
    QUALIFY row_number() OVER (
        PARTITION BY incident_key ORDER BY (x - 0.534 * sqrt(3) * (q + r / 2)) ** 2 + (y - 0.801 * r) ** 2) = 1)"""

POPULATION = map_by_code("jurisdiction", POPULATIONS, "0")
JURISDICTION_LABEL = map_by_code(
    "jurisdiction", {**JURISDICTIONS, "": "Unknown"}, "jurisdiction"
)
CATEGORY_LABEL = map_by_code(
    "offense_category", {**CATEGORIES, "": "Unknown"}, "offense_category"
)
CATEGORY_ORDER = f"coalesce(list_position({list(CATEGORIES)}, offense_category), 99), offense_category"
TITLE = map_by_rules(
    "offense_raw",
    TITLE_RULES,
    "coalesce(upper(nullif(offense_raw, '')[1]) || lower(offense_raw[2:]), 'Unknown offense')",
)
