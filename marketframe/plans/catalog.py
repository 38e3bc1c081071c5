"""Look up predefined queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_CATEGORIES = (
    "ingest",
    "upkeep",
    "calendars",
    "backtests",
    "benchmarks",
    "strategies",
    "risk",
    "estimates",
    "streams",
)


def get_category_queries(category: str) -> dict[str, Query]:
    """Return a category's queries keyed by name, in definition order."""
    module = import_module(f"{__package__}.{category}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all predefined queries keyed by name."""
    return {
        name: query
        for category in QUERY_CATEGORIES
        for name, query in get_category_queries(category).items()
    }


def load_duckdb_sql(query: Query) -> str | None:
    """Load the query's DuckDB SQL, or return None if it has no SQL file because its result is not exact.

    The SQL reads from views named after the input tables. Each ``${name}`` placeholder expands to the
    common table expressions in ``fragments/name.sql``.
    """
    sql_file = (
        resources.files(inspect.getmodule(query).__package__) / f"{query.__name__}.sql"
    )
    return _expand_sql_fragments(sql_file.read_text()) if sql_file.is_file() else None


def _expand_sql_fragments(sql: str) -> str:
    fragments_dir = resources.files(__package__) / "fragments"
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _expand_sql_fragments(
            (fragments_dir / f"{match[1]}.sql").read_text().strip()
        ),
        sql,
    )
