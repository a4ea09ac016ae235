"""Plain-SQL statements of what the plans compute, for checking them with another engine.

Each ``<name>.sql`` file beside the plans states one table over the raw tables
(registered as views named members, checkins, facility_usage, retail,
cancellations, product_catalog, ...).  ``silver_tables.sql`` defines the silver
tables as common table expressions that every statement may use.  The text is
standard SQL in the DuckDB dialect and uses the default reporting day, 2025-06-30.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).resolve().parent


@cache
def _read(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")
    return re.sub(r"\$\{(\w+)\}", lambda other: f"\n{_read(other[1])}\n", text)


def available() -> list[str]:
    """Names of the tables that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "silver_tables")


def with_silver(query: str) -> str:
    """``query`` preceded by the silver definitions, so it may read the silver tables."""
    return f"{_read('silver_tables')}\nSELECT * FROM (\n{query.strip().rstrip(';')}\n) AS result"


def statement(name: str) -> str:
    """Complete SQL for table ``name``: the silver definitions, then the table's query."""
    return with_silver(_read(name))
