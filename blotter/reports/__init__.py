"""Reports on the fact table: headline metrics, trends, the daily brief, search and map filters."""
