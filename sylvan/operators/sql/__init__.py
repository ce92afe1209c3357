"""DuckDB statements that state, table by table, what some jobs return.

Each file is named after the job it describes and reads the catalogue tables as
views of the same names. They serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The DuckDB statement describing job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs with a DuckDB statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
