"""DuckDB statements of what each query returns, used to test the Spark plans.

Each ``sql/<query>.sql`` file holds the final SELECT of one query; the shared
common table expressions (cleaned reports, incidents, the default view and
the offense view) live in ``sql/incidents_base.sql``. The statements read the
input tables by name, so they run against views or tables of those names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
BASE = "incidents_base"


def query_sql(name: str) -> str:
    """The full statement for one query: shared CTEs followed by its SELECT."""
    base = (SQL_DIR / f"{BASE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in base.splitlines() if not ln.startswith("--")]
    ctes = "\n".join(lines)
    stripped = body.lstrip()
    if stripped[:15].upper() == "WITH RECURSIVE ":
        return "WITH RECURSIVE " + ctes + ",\n" + stripped[15:]
    if stripped[:5].upper() == "WITH ":
        return "WITH " + ctes + ",\n" + stripped[5:]
    return "WITH " + ctes + "\n" + body


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != BASE)


def all_queries() -> dict[str, str]:
    return {name: query_sql(name) for name in names()}
