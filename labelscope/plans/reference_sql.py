"""Reference SQL for the named queries, one ``.sql`` file per query in ``sql/``.

Each file states, in plain DuckDB SQL over the raw tables (registered as
views under their table names), what its query returns. Tests run both and
compare the results; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """The reference SQL of one query, or None when its result has no exact SQL form."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_reference_sql() -> dict[str, str]:
    """Every query name that has reference SQL, with its text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
