"""Reference implementations of every query in plain DuckDB SQL, not tuned for speed or skew.

Each result is defined in one file, in a folder named after its query's module; ``shared`` holds
common intermediate steps. A file can select from another by name, like a view. The test suite
compares every query with its reference SQL.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Load the contents of every SQL file, keyed by result name."""
    folders = [entry for entry in files(__name__).iterdir() if entry.is_dir()]
    sql_files = [
        file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def build_standalone_sql(name: str) -> str:
    """Build a self-contained statement that computes the named result from the input tables."""
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(query: str) -> str:
    """Prepend the query's transitive dependencies as CTEs in topological order."""
    sql_by_name = definitions()
    dependencies = {}
    pending = sorted(sql_by_name.keys() & _TABLE_REFERENCE_PATTERN.findall(query))
    while pending:
        name = pending.pop()
        dependencies[name] = sorted(
            sql_by_name.keys() & _TABLE_REFERENCE_PATTERN.findall(sql_by_name[name])
        )
        pending += [
            source for source in dependencies[name] if source not in dependencies
        ]
    ctes = [
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"
