"""Reference SQL for the jobs, one file per job, written for DuckDB over the
input tables registered as views under their names. Tests run each file and
compare its rows with the job's."""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
