"""Predefined queries that take a SparkSession and an input data directory and return a DataFrame.

Each query runs an operator or job with fixed parameters. Jobs that write output use a new directory
under ``spark.checkpoint.dir``. Queries with exact results have an equivalent DuckDB SQL file in the
same package, which the tests use as a reference.
"""
