"""Queries that merge new data into stored tables and run data quality checks."""
