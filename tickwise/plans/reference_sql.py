"""Plain-SQL statements of jobs whose results SQL can state, for DuckDB over
the stored tables registered as views under their names.  They are a second,
independent statement of each job's result, used to test the Spark jobs."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, one .sql file per job."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
