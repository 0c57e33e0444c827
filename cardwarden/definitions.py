"""Reference SQL definitions of each job's expected output.

Each job has a ``<name>.sql`` file next to its code: a DuckDB query over the same input tables,
written for clarity with self-joins and day-by-day recursion. Tests compare job output against these
definitions. A ``-- uses: a, b`` line declares other definitions that the query reads as tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_definitions() -> list[str]:
    return sorted(_read_sql_files())


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    """Map a definition and each of its transitive dependencies to their direct dependencies."""
    declared = ", ".join(
        re.findall(r"^-- uses: (.+)$", _read_sql_files()[name], flags=re.MULTILINE)
    )
    graph = {name: re.findall(r"\w+", declared)}
    for dependency in graph[name]:
        graph = graph | _resolve_dependencies(dependency)
    return graph


def build_definition_sql(name: str) -> str:
    """Build a single query over the input tables, with the definition's dependencies as CTEs."""
    cte_names = TopologicalSorter(_resolve_dependencies(name)).static_order()
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql_files()[cte]})" for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
