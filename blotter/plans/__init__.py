"""End-to-end pipelines that orchestrate extraction, loading and publishing."""
