"""Schemas of the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

# Earlier dates are data entry errors: no agency's feed goes back further.
HISTORY_START = date(2016, 1, 1)

# Unified incident schema shared by all agencies.
FACT_COLUMNS = {
    "incident_key": "string",
    "jurisdiction": "string",
    "source_incident_id": "string",
    "case_number": "string",
    "occurred_at": "timestamp_ntz",
    "occurred_end_at": "timestamp_ntz",
    "reported_at": "timestamp_ntz",
    "offense_raw": "string",
    "offense_category": "string",
    "severity_weight": "tinyint",
    "block_address": "string",
    "city": "string",
    "zip_code": "string",
    "area_name": "string",
    "latitude": "double",
    "longitude": "double",
    "victims": "int",
    "method": "string",
}
STORED_FACT_COLUMNS = {**FACT_COLUMNS, "loaded_at": "timestamp_ntz"}

OFFENSE_MAP_COLUMNS = {
    "jurisdiction": "string",
    "source_offense": "string",
    "unified_category": "string",
    "severity_weight": "tinyint",
}

# Batch metadata stored on every raw row alongside the source columns.
BATCH_COLUMNS = {"extract_date": "date", "extracted_at": "timestamp_ntz"}

# One row per attempt to fetch a page, layer listing or field listing. The body is null if there was no response.
RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "run_id": "bigint",
    "source": "string",
    "endpoint": "string",
    "kind": "string",
    "layer_no": "int",
    "page_offset": "int",
    "page_size": "int",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

PUBLISHED_FILE_COLUMNS = {
    "file_id": "bigint",
    "published_at": "timestamp_ntz",
    "body": "string",
}

NEWS_COLUMNS = {
    "item_id": "bigint",
    "published_at": "timestamp_ntz",
    "headline": "string",
    "body": "string",
}

WATERMARK_COLUMNS = {"source": "string", "watermark_at": "string"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
