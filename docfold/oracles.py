"""Expected-result SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each ``docfold/operators/sql/<query>.sql`` file computes the query's result
over views named after the tables; the tests compare it with the Spark
result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def oracle_queries() -> dict[str, str]:
    """Query name to expected-result SQL."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
