"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the job modules computes, in DuckDB over the
stored tables registered as views under their own names, exactly what the
job returns.  The test suite compares every such job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
