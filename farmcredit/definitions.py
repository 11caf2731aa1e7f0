"""Reference implementations of the jobs in plain DuckDB SQL over views of the raw tables.

The queries favour readability over scalability, using global windows, recursive tree traversal and
all-pairs joins. They share no code with the jobs, which are tested against them. A SQL file named
after a job defines its full expected output. One file can select from another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_load_sql_statements())


def _resolve_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies of statement ``name`` in topological order."""
    dependencies = []
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[name]):
        if source in _load_sql_statements():
            dependencies += [*_resolve_dependencies(source), source]
    return list(dict.fromkeys(dependencies))


def sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_statements()[cte]}\n)"
        for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
