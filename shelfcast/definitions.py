"""Reference SQL for the jobs, used as executable documentation and to verify job output in tests.

A job's definition is in ``sql/<job>.sql`` next to its module. It is written for DuckDB, references
the input tables by name and assumes the job's default settings. It may also reference the shared
relations in ``plans/sql/shared`` by file name.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from pathlib import Path


def build_sql_definition(job: Callable) -> str | None:
    """Build a self-contained query equivalent to the job, or return ``None`` if it has no SQL definition."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not sql_path.is_file():
        return None
    query = sql_path.read_text(encoding="utf-8")
    relations = {**_resolve_dependencies(query), "result": query}
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in relations.items())
    return f"WITH {ctes}\nSELECT * FROM result"


def _resolve_dependencies(query: str) -> dict[str, str]:
    """Return the shared relations that a query transitively depends on, in topological order."""
    dependencies: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", query):
        if sql := _load_shared_relations().get(name):
            dependencies |= {**_resolve_dependencies(sql), name: sql}
    return dependencies


@cache
def _load_shared_relations() -> dict[str, str]:
    sql_paths = (files("shelfcast.plans") / "sql" / "shared").iterdir()
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_paths
    }
