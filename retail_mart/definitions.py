"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each package stores them in its `sql` directory, one file per output. They specify what a job
computes and are not optimized for performance. The tests validate the Spark jobs against them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Load the SQL definitions by name. Each may reference source tables and other definitions."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def resolve_dependencies(sql: str) -> list[str]:
    """Return the names of all definitions that a statement depends on, in topological order."""
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
    direct_deps = [name for name in tables if name in definitions()]
    all_deps = [
        dep
        for name in direct_deps
        for dep in (*resolve_dependencies(definitions()[name]), name)
    ]
    return list(dict.fromkeys(all_deps))


def standalone_sql(query: str) -> str:
    """Prepend a query's dependencies as CTEs so that it only requires the source tables."""
    ctes = (
        f"{name} AS (\n{definitions()[name]}\n)" for name in resolve_dependencies(query)
    )
    return "WITH " + ",\n".join(ctes) + "\n" + query
