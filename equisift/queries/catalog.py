"""Look up queries and their SQL statements by name."""

from __future__ import annotations

import inspect
import re
from pathlib import Path

from equisift.queries import (
    Query,
    archive,
    dashboard,
    factors,
    fundamentals,
    live,
    prices,
    screen,
    universe,
    valuation,
)

_QUERY_MODULES = (
    screen,
    universe,
    prices,
    factors,
    fundamentals,
    valuation,
    dashboard,
    archive,
    live,
)

_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?: = (\w+)\((\w+)\))?")


def get_all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name and ordered by module."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_sql_files() -> dict[str, Path]:
    """Return the paths of the SQL files for queries and shared CTEs, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_query_sql(name: str) -> str:
    """Load a query's complete DuckDB SQL, which reads from views named after the input tables."""
    return prepend_sql_dependencies(find_sql_files()[name].read_text(encoding="utf-8"))


def prepend_sql_dependencies(statement: str) -> str:
    """Prepend the files on a statement's `-- Uses:` line, and their dependencies, as CTEs.

    An entry `name = file(other)` defines CTE `name` from `file`, with `$input` replaced by `other`.
    """
    sql_files, ctes = find_sql_files(), {}

    def add_cte(entry: str) -> None:
        name, template_name, input_name = _DEPENDENCY_PATTERN.fullmatch(entry).groups()
        if name not in ctes:
            sql = sql_files[template_name or name].read_text(encoding="utf-8")
            for dependency in [input_name] if input_name else _parse_dependencies(sql):
                add_cte(dependency)
            ctes[name] = sql.replace("$input", input_name or "")

    for entry in _parse_dependencies(statement):
        add_cte(entry)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _parse_dependencies(statement: str) -> list[str]:
    return [
        entry for line in _USES_PATTERN.findall(statement) for entry in line.split(", ")
    ]
