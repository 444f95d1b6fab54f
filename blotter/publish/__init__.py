"""Warehouse exports: the site's JSON datasets, the daily email and the share card."""
