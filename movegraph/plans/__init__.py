"""Jobs over the stored tables, one function per report or table.

Reference SQL for jobs whose result a plain SQL statement can state lies in
``sql/<job>.sql`` (DuckDB dialect, tables as views under their names); the
tests compare each job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    d = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
