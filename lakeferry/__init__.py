"""Spark jobs to load, catalog and query a data lake that spans multiple stores."""

__version__ = "0.1.0"
