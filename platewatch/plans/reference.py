"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``sql/<name>.sql`` file is the SQL of one result over views named after
the raw tables.  A first line ``-- with: a, b`` lists shared parts from
``sql/parts`` that are put in front of it as a WITH list, in that order.
The tests run these statements in DuckDB and compare the rows with the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = text.splitlines()
    if not lines or not lines[0].startswith("-- with:"):
        return text
    parts = [p.strip() for p in lines[0][len("-- with:"):].split(",") if p.strip()]
    body = "\n".join(lines[1:])
    ctes = ",\n".join(f"{p} AS (\n{(SQL_DIR / 'parts' / f'{p}.sql').read_text().strip()}\n)" for p in parts)
    return f"WITH {ctes}\n{body}"
