"""Discovery of named queries and their reference SQL.

A named query is a public function of `(spark, data_dir)` in a package's `queries` module. Its
reference SQL, if any, is `sql/<name>.sql` next to that module. The SQL is written for DuckDB and
favors simplicity over scalability; the tests compare each query's output against it.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "sources",
    "marts",
    "quality",
    "alerts",
    "web",
    "campaigns",
    "bookings",
    "models",
    "streaming",
)

# `-- uses: name` or `-- uses: name as alias` lets one SQL file read another's result as a table.
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (\w+)(?: as (\w+))?$", re.MULTILINE)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, keyed by function name."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"nightmart.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_sql(name: str) -> str | None:
    """Load a query's SQL with its dependencies inlined as CTEs, or None if it has no SQL file."""
    candidates = (
        files(f"nightmart.{package}") / "sql" / f"{name}.sql"
        for package in QUERY_PACKAGES
    )
    sql_file = next(
        (candidate for candidate in candidates if candidate.is_file()), None
    )
    if sql_file is None:
        return None
    raw_sql = sql_file.read_text(encoding="utf-8")
    statement = _USES_DIRECTIVE_PATTERN.sub("", raw_sql)
    for dependency, alias in reversed(_USES_DIRECTIVE_PATTERN.findall(raw_sql)):
        cte = f"{alias or dependency} AS (\n{load_sql(dependency)}\n)"
        statement = f"WITH {cte}\nSELECT * FROM (\n{statement}\n)"
    return statement
