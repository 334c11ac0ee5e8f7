"""DuckDB reference SQL for queries whose result plain SQL can state.

Each statement reads only the raw tables (``click_records``,
``product_records``, ``promo_records``, ``catalog_snapshots``) and inlines
its own validation and deduplication, so it is an independent statement of
the result. The SQL files live in ``basketflow/plans/sql``: ``prelude.sql``
holds the shared cleaning steps, each other file one query's final select.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """Full DuckDB statement for one query: the shared prelude plus its select."""
    prelude = (SQL_DIR / "prelude.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH {prelude.strip().rstrip(',')}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if p.stem != "prelude"}
