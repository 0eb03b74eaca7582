"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file in this package computes the same rows as the job of
that name, over the project's tables registered as views under their own
names. The SQL is written for DuckDB and serves as an independent check of
the Spark plans; it is never used to compute results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a reference SQL file."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
