"""Expected-result SQL, one file per job, stating in plain SQL what the job returns.

Each file runs on DuckDB (or any engine with the same dialect) over views
named after the tables; the tests compare every job with its file.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have an expected-result SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The expected-result SQL of a job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
