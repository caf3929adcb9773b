"""Independent DuckDB SQL reference implementations for cross-checking the named queries.

A query's SQL is stored in `sql/<name>.sql` in its package. It references the tables of a data directory,
and the results of other SQL files, by name.
"""

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_sql(name: str) -> bool:
    return name in _load_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    direct_deps = [
        relation
        for relation in _RELATION.findall(_load_sql_files()[name])
        if has_sql(relation)
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for relation in direct_deps
                    for dep in _resolve_dependencies(relation)
                ),
                name,
            ]
        )
    )


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
