"""Blotter: a Spark pipeline that loads police incident feeds into a warehouse and builds reports and map layers."""

__version__ = "0.2.0"
