"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the same result as the job of that name
in :mod:`ticketflow.plans`, over views named after the store tables.  The
test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL text of one query."""
    return (_HERE / f"{name}.sql").read_text()
