"""Plain SQL stating what each job returns, for checking the jobs against another engine.

Each `<job>.sql` file beside a module states in plain SQL what the job of that
name returns, over the input tables registered as views under their own names.
The text is portable SQL as DuckDB and most engines read it.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def query_sql_files() -> dict[str, Path]:
    """Job name to its SQL file."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def query_sql(name: str) -> str:
    """The SQL text of job `name`."""
    return query_sql_files()[name].read_text()
