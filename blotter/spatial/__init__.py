"""Spatial analysis of incidents: hexagonal hotspots, clusters and repeat incidents."""
