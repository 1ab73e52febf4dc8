"""DuckDB reference SQL for jobs whose result SQL can state.

Each file is named after the job it checks and reads the input tables as
views of the same names. The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
