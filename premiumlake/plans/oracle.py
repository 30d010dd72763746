"""DuckDB SQL that states what a query returns, used as an independent test of the Spark jobs.

Each ``sql/<query>.sql`` file reads the stored tables as views named after them
(``staged_payments``, ``extract_lines``, ``fee_rules``, ``fee_worksheet``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
