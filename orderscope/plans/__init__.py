"""Pipelines: functions from input DataFrames to a result DataFrame.

Next to the modules lie ``<query>.sql`` files: the same results stated as
plain SQL over the input tables (registered as views under their table
names).  They document each query's rules in a second form and let the tests
check the Spark plans against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def check_sql(name: str) -> str:
    """The SQL statement of query ``name`` (default parameters)."""
    return (_HERE / f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
