"""Reference SQL (DuckDB dialect) stating what each batch job returns.

The files in ``sql/`` are written against views named like the raw tables
(``sensor_bronze``, ``landing_records``, ``device_fleet``, ``remote_bronze``). Shared
definitions -- silver, the minute aggregate, anomalies and the stream's
commit-by-commit judgement -- live in ``_tables.sql`` and are prepended as
common table expressions. Used to cross-check the Spark jobs with an
independent engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def reference_sql(name: str, as_of: str) -> str:
    """Standalone SQL for one job, with the report clock ``as_of`` (UTC)."""
    query = _text(name)
    if "{ingest_validate}" in query:
        query = query.replace("{ingest_validate}", _text("ingest_validate"))
    shared = "\n".join(line for line in _text("_tables").splitlines() if not line.startswith("--"))
    statement = f"WITH {shared}\nSELECT * FROM (\n{query}\n) AS q"
    return statement.replace("{as_of}", f"TIMESTAMP '{as_of}'")
