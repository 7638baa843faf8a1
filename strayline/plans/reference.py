"""Reference SQL that states, independently of the Spark plans, what some jobs return.

Each ``<job>.sql`` file beside the job modules is written for DuckDB over the
raw tables registered as views under their own names.  The test suite runs
both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
