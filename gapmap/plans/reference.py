"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each file in `sql/` is named after the job it checks and reads the raw tables
as views of the same names.  Tests run it next to the Spark job and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
