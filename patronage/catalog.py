"""Discovery of named queries and their reference SQL.

A named query is a public function taking ``(spark, input_root)`` in a package's ``queries`` module. Its reference
SQL, if any, is in that package's ``sql`` directory. The SQL is written for DuckDB over views of the source
tables, independently of the Spark plan, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGE_DIR = Path(__file__).parent
_SUBPACKAGES = (
    "advertising",
    "identity",
    "jobs",
    "maintenance",
    "models",
    "plans",
    "quality",
    "reports",
    "sketches",
    "sources",
    "steps",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, keyed by name and ordered by package."""
    queries = {}
    for subpackage in _SUBPACKAGES:
        module = import_module(f"{__package__}.{subpackage}.queries")
        for name, value in vars(module).items():
            if (
                inspect.isfunction(value)
                and value.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = value
    return queries


@cache
def sql_definitions() -> dict[str, str]:
    """Return the contents of each SQL file, keyed by file stem. Definitions can reference each other by that name."""
    paths = (
        path
        for subpackage in _SUBPACKAGES
        for path in _PACKAGE_DIR.glob(f"{subpackage}/sql/*.sql")
    )
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def build_standalone_sql(statement: str) -> str:
    """Return the statement with all the definitions it depends on prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in sql_definitions() and name not in dependencies:
                collect_dependencies(sql_definitions()[name])
                dependencies[name] = sql_definitions()[name]

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS (\n{sql}\n)"
        for name, sql in {**dependencies, "answer": statement}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM answer"


def get_definition_sql(name: str) -> str:
    """Return a self-contained SQL statement for the named definition."""
    return build_standalone_sql(sql_definitions()[name])
