"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

These statements are written for clarity rather than speed, often with self-joins or a literal replay of commands.
The tests compare each query with the statement of the same name. A SQL file declares its dependencies in a
`-- Uses: a, b` line.
"""

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    """Return the names of all SQL statements, including helpers used only as dependencies."""
    return set(_load_sql_statements())


def statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependency_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependency_order(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by `name` itself."""
    direct_deps = [
        dep
        for line in re.findall(
            r"^-- Uses: (.+)$", _load_sql_statements()[name], re.MULTILINE
        )
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    transitive_dep
                    for dep in direct_deps
                    for transitive_dep in _resolve_dependency_order(dep)
                ),
                name,
            ]
        )
    )
