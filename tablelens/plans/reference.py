"""Plain-SQL statements of what the jobs return, for checking them with another engine.

Each file ``sql/<job>.sql`` (beside the job's module) states one job's result over the raw tables, registered as
views under their table names. They are written for DuckDB and used by the test suite to
compare the Spark jobs against an independent formulation.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIRS = (
    Path(__file__).parent / "sql",
    Path(__file__).parent.parent / "streaming" / "sql",
)


def reference_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    for folder in _SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def reference_names() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(p.stem for folder in _SQL_DIRS for p in folder.glob("*.sql"))
