"""Predefined queries. Each takes a SparkSession and a shop data directory, runs a job and returns the result.

Queries write only to new working directories and never modify their input. Where a result can be specified
exactly, `sql/NAME.sql` provides a reference implementation in DuckDB SQL, independent of the Spark code.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from cartwarden.queries import analysis, learned, operations, streams, warehouse

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in (operations, warehouse, streams, analysis, learned)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str | None:
    """Load a query's reference SQL, if any, expanding each `{{other}}` to that file's SQL as a subquery."""
    sql_file = resources.files(__name__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return re.sub(
        r"\{\{([\w/]+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        sql_file.read_text("utf-8"),
    )
