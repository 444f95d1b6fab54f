"""Data quality audits and maintenance jobs for the raw zone and the fact table."""
