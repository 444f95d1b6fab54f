"""Ingestion of records from agency APIs into the raw zone."""
