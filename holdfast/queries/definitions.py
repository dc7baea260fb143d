"""Reference SQL for the queries, written in DuckDB's dialect for a UTC session.

The statements are deliberately naive, using range joins and whole-table windows, so they share no logic
with the Spark plans that are tested against them. Two comment directives link the files:

- ``-- uses: a, b`` declares the definitions that a statement depends on.
- ``-- with b as a`` substitutes ``b`` for ``a`` in those definitions.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBSTITUTION_PATTERN = re.compile(r"^-- with (\w+) as (\w+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for subdir in files(__package__).iterdir()
        if subdir.is_dir()
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    }


def build_standalone_sql(statement: str, existing_tables: Collection[str] = ()) -> str:
    """Inline a statement's transitive dependencies as CTEs, except those in ``existing_tables``."""
    substitutions = {
        name: replacement
        for replacement, name in _SUBSTITUTION_PATTERN.findall(statement)
    }
    ctes: dict[str, str] = {}

    def parse_dependencies(sql: str) -> list[str]:
        return [
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ]

    def add_cte(name: str) -> None:
        if name in ctes or name in existing_tables:
            return
        sql = _load_statements()[substitutions.get(name, name)]
        if _SUBSTITUTION_PATTERN.search(sql):
            ctes[name] = build_standalone_sql(sql, existing_tables)
            return
        for dependency in parse_dependencies(sql):
            add_cte(dependency)
        ctes[name] = sql

    for name in [*substitutions, *parse_dependencies(statement)]:
        add_cte(name)
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement}\n)" if cte_sql else statement


def load_sql_definition(name: str, existing_tables: Collection[str] = ()) -> str:
    """Load ``<name>.sql`` as a standalone statement with its dependencies inlined."""
    return build_standalone_sql(_load_statements()[name], existing_tables)
