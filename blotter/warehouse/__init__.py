"""Build and maintain the fact table: one row per incident, with a unified schema and taxonomy."""
